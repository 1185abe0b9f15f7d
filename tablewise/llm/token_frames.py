"""The token file format, which follows the Zstandard seekable format. All numbers are little-endian.

1. One independent Zstandard frame per document, containing its token ids as 2- or 4-byte unsigned integers.
2. A skippable frame with the token id width (1 byte) and the document ids in ascending order (8 bytes each).
3. A skippable frame with the seek table: the compressed size, decompressed size and checksum (low 32 bits of the
   content's XXH64) of each preceding frame, followed by the frame count, a checksum flag, and a magic number.

Any Zstandard tool can decompress the file to a raw stream of token ids.
"""

import struct
from array import array

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tablewise.llm.arrays import sizes_to_offsets

# Magic numbers for the two skippable frames and the footer, plus the footer's checksum flag.
_DOCUMENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class FrameWriter:
    """Token file writer. Documents must be added in ascending ``doc_id`` order."""

    def __init__(self, stream: pa.NativeFile, width: int, level: int) -> None:
        self._stream, self._width = stream, width
        self._compressor = zstandard.ZstdCompressor(level)
        self._seek_table = bytearray()
        self.doc_ids, self.n_tokens = array("q"), 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as a compressed frame."""
        content = token_ids.astype(f"<u{self._width}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document index and the seek table."""
        doc_index = bytes([self._width]) + np.asarray(self.doc_ids, "<i8").tobytes()
        self._write_frame(_build_skippable_frame(_DOCUMENTS_MAGIC, doc_index), b"")
        footer = struct.pack(
            _FOOTER_FORMAT, len(self.doc_ids) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._seek_table + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._seek_table += struct.pack(
            _ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Random-access token file reader. ``starts`` holds each document's token offset. Corruption raises ``OSError``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, file.size())
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise OSError("The token file does not end in a seek table.")
        entries = self._read(
            footer_offset - n_frames * struct.calcsize(_ENTRY_FORMAT), footer_offset
        )
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(entries, "<u4").reshape(n_frames, 3).T
        )
        self._offsets = sizes_to_offsets(compressed_sizes)
        doc_index = self._read(*self._offsets[-2:])[
            struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
        ]
        self._width = doc_index[0]
        self.doc_ids = np.frombuffer(doc_index[1:], "<i8")
        self.starts = sizes_to_offsets(content_sizes[:-1]) // self._width
        self._decompressor = zstandard.ZstdDecompressor()

    def documents(self, start: int, stop: int) -> list[np.ndarray]:
        """Return the token ids of each frame in ``[start, stop)``, fetched in a single read."""
        compressed = self._read(self._offsets[start], self._offsets[stop])
        offsets = (self._offsets[start : stop + 1] - self._offsets[start]).tolist()
        return [
            self._unpack(start + i, compressed[offsets[i] : offsets[i + 1]])
            for i in range(stop - start)
        ]

    def _unpack(self, frame_index: int, frame: bytes) -> np.ndarray:
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise OSError(
                f"The frame of document {self.doc_ids[frame_index]} is damaged."
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise OSError(
                f"The frame of document {self.doc_ids[frame_index]} is damaged: its checksum differs."
            )
        return np.frombuffer(content, f"<u{self._width}")

    def _read(self, start: int, end: int) -> bytes:
        if start < 0 or end > self._file.size():
            raise OSError("The token file is cut short.")
        return self._file.read_at(int(end - start), int(start))
