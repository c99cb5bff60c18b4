import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tonewatch.llm.batches import Ragged
from tonewatch.llm.storage import create_file
from tonewatch.llm.token_shards import ShardReader, ShardWriter, pack_bits, unpack_bits
from tonewatch.llm.token_store import TokenStore
from tonewatch.session import configured

ROWS = [
    *make_edge_case_documents(),
    *((n, generate_text(n, 30)) for n in range(50, 10, -1)),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, vocabulary):
    store_dir = str(tmp_path_factory.mktemp("stores") / "with space")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        TokenStore.write(
            documents(ROWS), store_dir, vocabulary, block_size=16, shard_tokens=1000
        )
    return TokenStore(spark, store_dir)


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_round_trips_at_exact_width(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 21, dtype=np.uint32)
    expected_bits = sum(int(token_id) << (i * width) for i, token_id in enumerate(ids))
    packed = pack_bits(ids, width)
    assert packed == expected_bits.to_bytes(-(-21 * width // 8), "little")
    assert unpack_bits(packed, width, 21).tolist() == ids.tolist()


def test_pack_bits_rejects_id_exceeding_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_shard_reader_reads_any_range():
    ids = np.arange(37, dtype=np.uint32) * 211
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, width=13, block_size=8)
    writer.append(pa.array([None, 4]), Ragged(ids[:11], np.array([0, 3, 11])))
    writer.append(pa.array([9]), Ragged(ids[11:], np.array([0, 26])))
    writer.finish()
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.doc_offsets.tolist()) == (
        [None, 4, 9],
        [0, 3, 11, 37],
    )
    for start in range(37):
        for end in range(start + 1, 38):
            assert reader.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_documents_round_trip_in_doc_id_order(store, plain_ids):
    stored_rows = collect_rows(store.documents().orderBy("start"))
    expected = [
        (doc_id, np.array(plain_ids(text), "<u4").tobytes()) for doc_id, text in ROWS
    ]
    assert_same_rows([(doc_id, ids) for doc_id, _, _, ids in stored_rows], expected)
    doc_ids, starts, lengths, _ = zip(*stored_rows)
    assert doc_ids == (None, *sorted(doc_ids[1:]))
    assert starts == (0, *np.cumsum(lengths)[:-1])
    assert store.shards().count() > 2


def test_windows_span_document_and_shard_boundaries(store):
    token_bytes = b"".join(
        ids for (ids,) in collect_rows(store.documents().orderBy("start")[["ids"]])
    )
    token_count = len(token_bytes) // 4
    valid_windows = [(0, 1), (5, 40), (token_count - 4000, 3500), (token_count - 3, 10)]
    invalid_windows = [(token_count, 5), (7, 0), (None, 3)]
    assert_same_rows(
        store.windows(
            make_df("start long, length long", valid_windows * 2 + invalid_windows)
        ),
        [
            (start, length, token_bytes[4 * start : 4 * (start + length)])
            for start, length in valid_windows
        ],
    )


def test_empty_input_creates_empty_store_that_is_not_overwritten(tmp_path, vocabulary):
    store_dir = str(tmp_path / "store")
    assert TokenStore.write(documents([]), store_dir, vocabulary).documents().isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(documents([]), store_dir, vocabulary)


def test_failed_write_leaves_no_target_file_and_retry_succeeds(tmp_path):
    target = tmp_path / "shard"
    with pytest.raises(ConnectionError), create_file(str(target)) as file:
        file.write(b"half")
        raise ConnectionError
    assert not target.exists()
    for _ in range(2):
        with create_file(target.as_uri()) as file:
            file.write(b"whole")
    assert target.read_bytes() == b"whole"
