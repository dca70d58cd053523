"""Adapt a positional read function into a seekable, read-only file for ``zipfile``."""

from __future__ import annotations

import io
from collections.abc import Callable


class RandomAccessFile(io.RawIOBase):
    """A file of ``size`` bytes. ``read_at(position, max_bytes)`` must return at least one byte."""

    def __init__(self, size: int, read_at: Callable[[int, int], bytes]):
        self._size = size
        self._read_at = read_at
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        data = self._read_at(
            self._position, min(len(buffer), self._size - self._position)
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
