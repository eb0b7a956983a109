"""Stream files and gzip members of any size through a small buffer.

Cursors are forward-only. To look ahead or resume from a position later, use `fork` to get an independent copy.
"""

import re
import sys
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import Self

import pyarrow as pa

CHUNK_BYTES = 2**20
# Upper bound on the match length of any pattern passed to `seek`.
_MAX_MATCH_BYTES = 16
_INFLATE_CHUNK_BYTES = 2**14


class ByteCursor(ABC):
    """A buffered, forward-only reader that tracks its `position` in a byte stream."""

    def __init__(self) -> None:
        self.position, self._ahead = 0, memoryview(b"")

    def fork(self) -> Self:
        clone = object.__new__(type(self))
        vars(clone).update(vars(self))
        return clone

    def peek(self, size: int) -> memoryview:
        """Return the next `size` bytes without advancing. Fewer are returned only at the end of the stream."""
        parts = [self._ahead]
        remaining = size - len(self._ahead)
        while remaining > 0 and (
            chunk := self._more(self.position + size - remaining, remaining)
        ):
            parts.append(chunk)
            remaining -= len(chunk)
        if len(parts) > 1:
            self._ahead = memoryview(b"".join(parts))
        return self._ahead[:size]

    def chunks(self, size: int) -> Iterator[memoryview]:
        """Consume `size` bytes, or the rest of the stream if it is shorter, and yield them in chunks."""
        while chunk := self.peek(min(size, CHUNK_BYTES)):
            self.position, self._ahead, size = (
                self.position + len(chunk),
                self._ahead[len(chunk) :],
                size - len(chunk),
            )
            yield chunk

    def read(self, size: int) -> bytes:
        return b"".join(self.chunks(size))

    def skip(self, size: int) -> Self:
        for _ in self.chunks(size):
            pass
        return self

    def seek(self, pattern: re.Pattern[bytes], stop: int = sys.maxsize) -> bytes | None:
        """Advance to the start of the next match and return it. If there is none, advance to EOF or slightly past `stop`."""
        while not (match := pattern.search(self._ahead)):
            overlap_size = len(
                self.skip(max(len(self._ahead) - _MAX_MATCH_BYTES, 0))._ahead
            )
            if self.position >= stop or len(self.peek(CHUNK_BYTES)) == overlap_size:
                self.skip(overlap_size)
                return None
        self.skip(match.start())
        return bytes(match[0])

    @abstractmethod
    def _more(self, offset: int, size_hint: int) -> bytes:
        """Read the next chunk from `offset`, where the previous call ended. The result is empty only at EOF."""


class FileCursor(ByteCursor):
    """A cursor over the raw bytes of a file."""

    def __init__(self, file: pa.NativeFile):
        super().__init__()
        self._file, self._size = file, file.size()

    def skip(self, size: int) -> Self:
        self.position, self._ahead = (
            min(self.position + size, self._size),
            self._ahead[size:],
        )
        return self

    def _more(self, offset: int, size_hint: int) -> bytes:
        return self._file.read_at(
            min(max(size_hint, CHUNK_BYTES), self._size - offset), offset
        )


class GzipMemberCursor(ByteCursor):
    """A cursor over the decompressed content of a gzip member, up to the first error. zlib verifies the CRC and length.

    `compressed` points just past the input consumed so far, and `problem` holds the reason if the content ended early.
    """

    def __init__(self, start: ByteCursor):
        super().__init__()
        self.compressed, self.problem = start.fork(), None
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._step = _INFLATE_CHUNK_BYTES

    def _more(self, offset: int, size_hint: int) -> bytes:
        while not (self._inflater.eof or self.problem):
            # Forks share the decompressor and its input cursor, so each step works on copies.
            inflater = self._inflater.copy()
            input_chunk = self.compressed.peek(self._step)
            try:
                content = inflater.decompress(input_chunk, size_hint)
            except zlib.error:
                # A failed call returns no output, so retry with smaller chunks to recover the data before the corruption.
                self._step //= 2
                self.problem = None if self._step else "corrupt gzip member"
                continue
            unconsumed = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self._inflater, self.compressed = inflater, self.compressed.fork().skip(
                len(input_chunk) - len(unconsumed)
            )
            if content:
                return content
            if not input_chunk and not inflater.eof:
                self.problem = "truncated gzip member"
        return b""
