"""Token shard file format: token ids bit-packed at the minimum width for the vocabulary.

All numbers are little-endian::

    blocks         ``block_size`` ids each, ``width`` bits per id, least significant bit first
    block offsets  int64 start byte offset of each block, plus the end offset of the last
    documents      int64 id, int64 token end offset, one-byte flag (1 if the id is null)
    footer         magic, uint32 width, uint32 block size, int64 block count, int64 document count

The metadata tables come last so that a shard can be written as a stream.
"""

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tonewatch.llm.batches import Ragged
from tonewatch.llm.tokenizing import TOKEN_ID_DTYPE

_MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<8sIIqq")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("end", "<i8"), ("anonymous", "?")])


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} does not fit in {width} bits")
    ids_per_group = 8 // math.gcd(width, 8)
    groups = np.pad(ids.astype(np.uint32), (0, -len(ids) % ids_per_group)).reshape(
        -1, ids_per_group
    )
    packed = np.zeros((len(groups), ids_per_group * width // 8), np.uint8)
    for id_index, byte_index, shift in _overlaps(width, ids_per_group):
        bits = (
            groups[:, id_index] >> shift
            if shift >= 0
            else groups[:, id_index] << -shift
        )
        packed[:, byte_index] |= bits.astype(np.uint8)
    return packed.tobytes()[: -(-len(ids) * width // 8)]


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    ids_per_group = 8 // math.gcd(width, 8)
    bytes_per_group = ids_per_group * width // 8
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % bytes_per_group))
    packed = packed.reshape(-1, bytes_per_group)
    groups = np.zeros((len(packed), ids_per_group), TOKEN_ID_DTYPE)
    for id_index, byte_index, shift in _overlaps(width, ids_per_group):
        bits = packed[:, byte_index].astype(np.uint32)
        groups[:, id_index] |= bits << shift if shift >= 0 else bits >> -shift
    return groups.ravel()[:count] & np.uint32((1 << width) - 1)


def _overlaps(width: int, ids_per_group: int) -> Iterator[tuple[int, int, int]]:
    """Yield (id index, byte index, bit shift) for each id/byte overlap in a byte-aligned group."""
    for id_index in range(ids_per_group):
        for byte_index in range(id_index * width // 8, -(-(id_index + 1) * width // 8)):
            yield id_index, byte_index, byte_index * 8 - id_index * width


class ShardWriter:
    def __init__(self, file: pa.NativeFile, width: int, block_size: int) -> None:
        self._file = file
        self._width = width
        self._block_size = block_size
        self._unwritten = np.empty(0, TOKEN_ID_DTYPE)
        self._tables: list[bytes] = []
        self.documents = 0
        self.tokens = 0

    def append(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        doc_table = np.empty(len(token_ids), _DOCUMENT_DTYPE)
        doc_table["id"] = doc_ids.fill_null(0).to_numpy()
        doc_table["end"] = self.tokens + token_ids.offsets[1:]
        doc_table["anonymous"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._tables.append(doc_table.tobytes())
        self.documents += len(token_ids)
        self.tokens += len(token_ids.values)

        buffered_ids = np.concatenate([self._unwritten, token_ids.values])
        flush_count = len(buffered_ids) - len(buffered_ids) % self._block_size
        self._file.write(pack_bits(buffered_ids[:flush_count], self._width))
        self._unwritten = buffered_ids[flush_count:]

    def finish(self) -> None:
        self._file.write(pack_bits(self._unwritten, self._width))
        block_starts = np.arange(0, self.tokens, self._block_size) * self._width // 8
        self._file.write(
            np.append(block_starts, self._file.tell()).astype("<i8").tobytes()
        )
        self._file.write(b"".join(self._tables))
        self._file.write(
            _FOOTER.pack(
                _MAGIC, self._width, self._block_size, len(block_starts), self.documents
            )
        )


class ShardReader:
    """Shard reader that loads the metadata tables eagerly and reads token blocks on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = max(0, file.size() - _FOOTER.size)
        footer = file.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.startswith(_MAGIC):
            raise ValueError("not a complete token shard")
        _, self.width, self._block_size, num_blocks, num_docs = _FOOTER.unpack(footer)
        metadata_size = (num_blocks + 1) * 8 + num_docs * _DOCUMENT_DTYPE.itemsize
        metadata = file.read_at(metadata_size, footer_offset - metadata_size)
        self._block_offsets = np.frombuffer(metadata, "<i8", num_blocks + 1)
        doc_table = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, num_docs, (num_blocks + 1) * 8
        )
        self.doc_ids = pa.array(
            doc_table["id"].copy(), mask=doc_table["anonymous"].copy()
        )
        self.doc_offsets = np.concatenate([[0], doc_table["end"]])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        start_block = start // self._block_size
        end_block = -(-end // self._block_size)
        start_byte, end_byte = self._block_offsets[[start_block, end_block]].tolist()
        data = self._file.read_at(end_byte - start_byte, start_byte)
        token_offset = start_block * self._block_size
        return unpack_bits(data, self.width, end - token_offset)[start - token_offset :]
