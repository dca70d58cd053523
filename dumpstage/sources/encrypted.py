"""Read and write encrypted archives.

An encrypted dump is named ``<app>_<version>.zip.aes``. It starts with a 28-byte header: the magic
bytes ``DUMPAES1``, 16 random bytes and the plaintext frame size. Frames follow, each encrypted
independently with AES-GCM; only the last is shorter. A frame's associated data (AAD) is the header,
its index and a last-frame flag, so reordering, dropping or splicing in frames from another dump is
detected.

A task decrypts only the frames it reads, one at a time and in memory. Archives can therefore be of
any size, and their plaintext is never written to disk.
"""

from __future__ import annotations

import io
import itertools
import os
import struct
from collections.abc import Callable
from functools import lru_cache
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from dumpstage.sources.cipher import NONCE_BYTES, TAG_BYTES, AesGcm
from dumpstage.sources.files import list_folder
from dumpstage.sources.seekable import RandomAccessFile
from dumpstage.storage.paths import Location

SUFFIX = ".aes"
MAX_FRAME_BYTES = 1 << 26

_MAGIC_BYTES = b"DUMPAES1"
_HEADER_FORMAT = ">8s16sI"
_FRAME_OVERHEAD_BYTES = NONCE_BYTES + TAG_BYTES


def list_encrypted(spark: SparkSession, folder: Location) -> DataFrame:
    """List a folder's encrypted dumps, with the ``.aes`` suffix stripped from ``path``."""
    return list_folder(spark, folder, f"*.zip{SUFFIX}").selectExpr(
        f"left(path, length(path) - {len(SUFFIX)}) AS path", "* EXCEPT (path)"
    )


def _build_associated_data(header: bytes, frame_no: int, is_last: bool) -> bytes:
    return header + struct.pack(">Q?", frame_no, is_last)


def encrypt(
    source: BinaryIO, target: BinaryIO, key: bytes, frame_bytes: int = 1 << 18
) -> None:
    """Write the buffered stream ``source`` to ``target`` as an encrypted dump (sender side)."""
    if not 0 < frame_bytes <= MAX_FRAME_BYTES:
        raise ValueError(f"a frame has between 1 and {MAX_FRAME_BYTES} bytes")
    cipher = AesGcm(key)
    header = struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, os.urandom(16), frame_bytes)
    target.write(header)
    for frame_no in itertools.count():
        frame = source.read(frame_bytes)
        target.write(
            cipher.seal(
                frame,
                _build_associated_data(header, frame_no, len(frame) < frame_bytes),
            )
        )
        if len(frame) < frame_bytes:
            return


def _open_decrypted(source: BinaryIO, cipher: AesGcm) -> BinaryIO:
    header = source.read(struct.calcsize(_HEADER_FORMAT))
    magic, _, frame_bytes = struct.unpack(_HEADER_FORMAT, header)
    if magic != _MAGIC_BYTES or not 0 < frame_bytes <= MAX_FRAME_BYTES:
        raise ValueError("not an encrypted dump")
    stride = frame_bytes + _FRAME_OVERHEAD_BYTES
    last_frame_no = (source.seek(0, io.SEEK_END) - len(header)) // stride

    @lru_cache(maxsize=2)
    def decrypt_frame(frame_no: int) -> bytes:
        source.seek(len(header) + frame_no * stride)
        return cipher.open(
            source.read(stride),
            _build_associated_data(header, frame_no, frame_no == last_frame_no),
        )

    def read_at(position: int, max_bytes: int) -> bytes:
        frame_no, offset = divmod(position, frame_bytes)
        return decrypt_frame(frame_no)[offset : offset + max_bytes]

    return io.BufferedReader(
        RandomAccessFile(
            last_frame_no * frame_bytes + len(decrypt_frame(last_frame_no)), read_at
        )
    )


def make_decryptor(key: bytes) -> Callable[[BinaryIO], BinaryIO]:
    """Return a function that opens an encrypted dump as a plaintext archive.

    The archive is empty if the last frame fails authentication. Reading any other frame that fails
    authentication raises ``ValueError``. The key is shipped in the task closure, because a literal
    would expose it in query plans and event logs.
    """
    AesGcm(key)

    def decrypt(source: BinaryIO) -> BinaryIO:
        try:
            return _open_decrypted(source, AesGcm(key))
        except (ValueError, struct.error):
            return io.BytesIO()

    return decrypt
