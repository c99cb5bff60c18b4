"""Store a tokenized corpus as a directory of bit-packed shards with a Parquet index."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonewatch.llm.batches import (
    Batches,
    Ragged,
    map_batches,
    map_records,
    slice_by_size,
)
from tonewatch.llm.rows import coalesce_empty
from tonewatch.llm.storage import create_file, create_output_dir, open_file
from tonewatch.llm.token_shards import ShardReader, ShardWriter
from tonewatch.llm.tokenizing import Vocabulary
from tonewatch.sources.files import Location
from tonewatch.sources.scratch import materialize

_WRITE_BYTES = 1 << 23
_READ_TOKENS = 1 << 20
_LOOKUP_TOKENS = 1 << 24


@dataclass(frozen=True)
class TokenStore:
    """Sharded token storage. Token ids are returned as binary columns of little-endian uint32."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        block_size: int = 4096,
        shard_tokens: int = 1 << 27,
    ) -> "TokenStore":
        """Tokenize (doc_id, text) rows and write them to a new directory, ascending by doc_id.

        A shard rolls over soon after reaching ``shard_tokens`` tokens, always at a document
        boundary. The index is written last and lists only shards from successful tasks.

        Null or empty text is stored as a single end-of-document token. Null doc_ids sort first,
        ties on doc_id are broken by text hash, and duplicate rows are kept. Other columns are
        ignored, and empty input produces an empty store.
        """
        if block_size < 8 or block_size % 8:
            raise ValueError(
                "block_size must be a multiple of 8, so that blocks start on a byte"
            )
        folder = create_output_dir(docs_df.sparkSession, folder)
        width = max(1, vocabulary.largest_id().bit_length())

        def write_shards(batches: Batches) -> Batches:
            encoded_chunks = (
                (
                    batch["doc_id"][row_slice],
                    vocabulary.encode(batch["text"][row_slice]),
                )
                for batch in batches
                for row_slice in slice_by_size(
                    batch["text"], min(_WRITE_BYTES, shard_tokens)
                )
            )
            for shard_index, first_chunk in enumerate(encoded_chunks):
                filename = f"shard-{TaskContext.get().partitionId():08}-{shard_index:06}.tokens"
                with create_file(f"{folder}/{filename}") as file:
                    writer = ShardWriter(file, width, block_size)
                    for doc_ids, token_ids in chain([first_chunk], encoded_chunks):
                        writer.append(doc_ids, token_ids)
                        if writer.tokens >= shard_tokens:
                            break
                    writer.finish()
                yield pa.record_batch(
                    {"shard": [filename], "n_tokens": [writer.tokens]}
                )

        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), coalesce_empty("text").alias("text")
        )
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards_df = map_batches(sorted_df, write_shards, "shard string, n_tokens long")
        # This unpartitioned window runs in a single task, but has only one small row per shard.
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        shards_df.withColumn("start", start).write.parquet(f"{folder}/index")
        return cls(docs_df.sparkSession, folder)

    def shards(self) -> DataFrame:
        """Return (path, start, n_tokens) per shard, where ``start`` is its global token offset."""
        folder = Location(self.spark, self.folder).qualified()
        index_reader = self.spark.read.schema("shard string, n_tokens long, start long")
        return index_reader.parquet(f"{folder}/index").select(
            F.concat(F.lit(f"{folder}/"), "shard").alias("path"), "start", "n_tokens"
        )

    def documents(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for every stored document."""
        shards_df = self.shards()
        repartitioned_df = shards_df.repartition(max(1, shards_df.count()))
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(repartitioned_df, _read_documents, schema)

    def windows(self, requests_df: DataFrame) -> DataFrame:
        """Return (start, length, ids) per distinct (start, length), reading only required blocks.

        A window may span documents and shards, and is clipped to the bounds of the store.
        Windows that are null, empty or entirely out of range are dropped.
        """
        shards_df = self.shards().toDF("path", "base", "size")
        shards_df = materialize(
            _explode_range_bins(shards_df, "base", "size"), "shard-stretches"
        )
        windows_df = requests_df.select(
            F.col("start").cast("long"), F.col("length").cast("long")
        )
        windows_df = _explode_range_bins(
            windows_df.filter("length > 0").distinct(), "start", "length"
        )
        parts_df = windows_df.join(shards_df, "stretch").select(
            "path",
            F.greatest(F.col("start") - F.col("base"), F.lit(0)).alias("first"),
            F.least(F.col("start") + F.col("length") - F.col("base"), "size").alias(
                "last"
            ),
            "start",
            "length",
        )
        parts_df = parts_df.filter("first < last").distinct().orderBy("path", "first")
        tokens_df = map_records(
            parts_df, _read_parts, "start long, length long, path string, ids binary"
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("path", "ids")))["ids"]
        token_ids = F.aggregate(
            sorted_parts, F.lit(b""), lambda acc, part: F.concat(acc, part)
        )
        return tokens_df.groupBy("start", "length").agg(token_ids.alias("ids"))


def _explode_range_bins(
    ranges_df: DataFrame, start_col: str, length_col: str
) -> DataFrame:
    """Explode each range into the fixed-size bins it overlaps, so ranges can be equi-joined."""
    first_bin = F.expr(f"{start_col} div {_LOOKUP_TOKENS}")
    last_bin = F.expr(f"({start_col} + {length_col} - 1) div {_LOOKUP_TOKENS}")
    return ranges_df.withColumn("stretch", F.explode(F.sequence(first_bin, last_bin)))


def _read_documents(batches: Batches) -> Batches:
    for shard_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(shard_row["path"]) as file:
            reader = ShardReader(file)
            batch_starts = np.flatnonzero(
                np.diff(reader.doc_offsets[:-1] // _READ_TOKENS, prepend=-1)
            )
            for start_doc, end_doc in pairwise(
                [*batch_starts.tolist(), len(reader.doc_ids)]
            ):
                offsets = reader.doc_offsets[start_doc : end_doc + 1]
                token_ids = Ragged(
                    reader.read(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start_doc:end_doc],
                        "start": shard_row["start"] + offsets[:-1],
                        "n_tokens": token_ids.lengths,
                        "ids": token_ids.to_arrow(),
                    }
                )


def _read_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
    for path, shard_parts in groupby(parts, itemgetter(0)):
        with open_file(path) as file:
            reader = ShardReader(file)
            for _, local_start, local_end, window_start, window_length in shard_parts:
                yield window_start, window_length, path, reader.read(
                    local_start, local_end
                ).tobytes()
