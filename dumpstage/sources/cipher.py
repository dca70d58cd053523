"""AES-GCM using the OpenSSL library that Python itself is linked against.

An encrypted message consists of a nonce, ciphertext and tag, matching Spark's ``aes_encrypt``.
"""

from __future__ import annotations

import _hashlib
import ctypes
import os

NONCE_BYTES = 12
TAG_BYTES = 16

# OpenSSL control codes for getting and setting the authentication tag.
_GET_TAG, _SET_TAG = 0x10, 0x11


class AesGcm:
    """Authenticated encryption with a single key. Create it where it is used; never pickle it."""

    def __init__(self, key: bytes):
        if len(key) not in (16, 24, 32):
            raise ValueError("an AES key has 16, 24 or 32 bytes")
        self._key = key
        self._openssl = ctypes.CDLL(getattr(_hashlib, "__file__", None))
        cipher_fn = self._openssl[f"EVP_aes_{8 * len(key)}_gcm"]
        cipher_fn.restype = self._openssl.EVP_CIPHER_CTX_new.restype = ctypes.c_void_p
        self._cipher = ctypes.c_void_p(cipher_fn())

    def seal(self, plaintext: bytes, aad: bytes) -> bytes:
        """Encrypt ``plaintext``. Decryption requires the same associated data, ``aad``."""
        nonce = os.urandom(NONCE_BYTES)
        tag = ctypes.create_string_buffer(TAG_BYTES)
        return (
            nonce + self._apply(nonce, plaintext, tag, aad, encrypting=True) + tag.raw
        )

    def open(self, message: bytes, aad: bytes) -> bytes:
        """Decrypt ``message``. Raises ``ValueError`` unless the key, message and ``aad`` match."""
        if len(message) < NONCE_BYTES + TAG_BYTES:
            raise ValueError("the message is cut short")
        nonce = message[:NONCE_BYTES]
        tag = ctypes.create_string_buffer(message[-TAG_BYTES:])
        return self._apply(
            nonce, message[NONCE_BYTES:-TAG_BYTES], tag, aad, encrypting=False
        )

    def _apply(
        self,
        nonce: bytes,
        data: bytes,
        tag: ctypes.Array,
        aad: bytes,
        *,
        encrypting: bool,
    ) -> bytes:
        lib = self._openssl
        ctx = ctypes.c_void_p(self._openssl.EVP_CIPHER_CTX_new())
        output = ctypes.create_string_buffer(len(data))
        output_len = ctypes.byref(ctypes.c_int())
        ctrl = lib.EVP_CIPHER_CTX_ctrl
        try:
            succeeded = (
                ctx.value
                and lib.EVP_CipherInit_ex(
                    ctx, self._cipher, None, self._key, nonce, encrypting
                )
                and lib.EVP_CipherUpdate(ctx, None, output_len, aad, len(aad))
                and lib.EVP_CipherUpdate(ctx, output, output_len, data, len(data))
                and (encrypting or ctrl(ctx, _SET_TAG, TAG_BYTES, tag) == 1)
                and lib.EVP_CipherFinal_ex(ctx, output, output_len) == 1
                and (not encrypting or ctrl(ctx, _GET_TAG, TAG_BYTES, tag) == 1)
            )
        finally:
            lib.EVP_CIPHER_CTX_free(ctx)
        if not succeeded:
            raise ValueError("the message is not authentic")
        return output.raw
