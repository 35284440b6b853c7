"""Read and write token files, which conform to the Zstandard Seekable Format.

    data frames     independent zstandard frames, each with the token ids of one or more complete documents
    document index  a skippable frame: the token id width, a checksum, and one `DOCUMENT_ENTRY` per document
    seek table      a skippable frame: one `SEEK_ENTRY` per frame above, then the format's footer

Any zstandard tool decompresses the file to raw little-endian token ids, because it skips the last two frames.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from clickloom.llm.arrays import lengths_to_offsets, find_run_offsets

# Constants of the Zstandard and Zstandard Seekable formats.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SEEK_ENTRY = np.dtype(
    [("stored_bytes", "<u4"), ("plain_bytes", "<u4"), ("checksum", "<u4")]
)
_FRAME_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")

DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_INDEX_HEADER = struct.Struct("<BI")


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class TokenFileWriter:
    """Appends documents to a stream, buffering one frame, the document index and the seek table in memory."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_bytes: int) -> None:
        self.n_tokens = 0
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, bool, int]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        self._documents.append((doc_id or 0, doc_id is not None, len(token_ids)))
        self._frame += token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self.n_tokens += len(token_ids)
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()

    def finish(self) -> None:
        """Flush the last data frame, then write the document index and seek table."""
        self._end_frame()
        entries = np.array(self._documents, DOCUMENT_ENTRY).tobytes()
        index = _build_skippable_frame(
            INDEX_MAGIC,
            _INDEX_HEADER.pack(self._id_bytes, _checksum(entries)) + entries,
        )
        self._write_frame(index, b"")
        footer = _FOOTER.pack(len(self._frames), HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                SEEK_TABLE_MAGIC, np.array(self._frames, SEEK_ENTRY).tobytes() + footer
            )
        )

    def _end_frame(self) -> None:
        if self._frame:
            self._write_frame(self._compressor.compress(self._frame), self._frame)
            self._frame = bytearray()

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Loads the document index and seek table from the end of a seekable stream, then reads frames on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        stream.seek(0, 2)
        footer_start = stream.tell() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_start, _FOOTER.size))
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC) or not n_frames:
            raise CorruptTokenFile("the file does not end in a seek table")
        table_bytes = n_frames * SEEK_ENTRY.itemsize
        self._frames = np.frombuffer(
            self._read(footer_start - table_bytes, table_bytes), SEEK_ENTRY
        )
        self._frame_positions = lengths_to_offsets(self._frames["stored_bytes"])
        if self._frame_positions[-1] + _FRAME_HEADER.size + table_bytes != footer_start:
            raise CorruptTokenFile(
                "the seek table does not match the length of the file"
            )

        index = self._stored_frame(n_frames - 1)[_FRAME_HEADER.size :]
        id_bytes, checksum = _INDEX_HEADER.unpack_from(index)
        if id_bytes not in (2, 4) or _checksum(index[_INDEX_HEADER.size :]) != checksum:
            raise CorruptTokenFile("the document index does not match its checksum")
        self.documents = np.frombuffer(index, DOCUMENT_ENTRY, offset=_INDEX_HEADER.size)
        self.document_starts = lengths_to_offsets(self.documents["n_tokens"])
        self._frame_starts = lengths_to_offsets(self._frames["plain_bytes"]) // id_bytes
        self._id_type = np.dtype(f"<u{id_bytes}")

    def read(self, doc_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids of each requested document. `doc_indices` are ascending indices into `documents`."""
        frame_indices = (
            np.searchsorted(
                self._frame_starts, self.document_starts[doc_indices], side="right"
            )
            - 1
        )
        run_offsets = find_run_offsets(frame_indices)
        for start, end in zip(run_offsets[:-1], run_offsets[1:]):
            token_ids = self._frame_ids(frame_indices[start])
            base = self._frame_starts[frame_indices[start]]
            for doc_index in doc_indices[start:end]:
                yield token_ids[
                    self.document_starts[doc_index]
                    - base : self.document_starts[doc_index + 1]
                    - base
                ]

    def _frame_ids(self, frame_index: int) -> np.ndarray:
        try:
            uncompressed = zstandard.decompress(self._stored_frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(uncompressed), _checksum(uncompressed)) != self._frames[
            frame_index
        ].item()[1:]:
            raise CorruptTokenFile(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def _stored_frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._frame_positions[frame_index]),
            int(self._frames["stored_bytes"][frame_index]),
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFile("the file is cut short")
        self._stream.seek(offset)
        return self._stream.read(length)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
