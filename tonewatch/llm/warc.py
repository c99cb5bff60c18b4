"""Convert legacy ARC archives to WARC 1.1, and read WARC archives.

Payloads are never shuffled. A first pass indexes the ARC records. Spark then parses their header
lines, finds duplicate payloads and builds the WARC headers. A second pass streams each ARC file
and merges it with its sorted headers into one WARC file.
"""

import gzip
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.llm.archive_streams import (
    iter_arc_records,
    sha1_base32,
    split_http_response,
    iter_warc_records,
)
from tonewatch.llm.batches import map_records
from tonewatch.llm.storage import create_file, create_output_dir
from tonewatch.sources.scratch import materialize

# Version 1 has URL, IP address, date, content type and length. Version 2 adds result code,
# checksum, location, offset and filename before the length. URLs and content types written by
# old crawlers may contain spaces.
_ARC_HEADER_PATTERNS = {
    1: r"(?s)^(.*?) (\S++) (\d{8,14}) (.*) \d+\z",
    2: r"(?s)^(.*?) (\S++) (\d{8,14}) (.*) (?:\d{3}|-) \S+ \S+ \d+ \S+ \d+\z",
}
_INDEX_SCHEMA = (
    "archive string, offset long, version int, header string, problem string, http_head string,"
    " head_bytes long, payload_bytes long, head_digest string, payload_digest string,"
    " block_digest string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The RFC 4122 namespace for URLs.
_UUID_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file in a directory or matching a glob, without opening it."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def index_arc(archives_df: DataFrame) -> DataFrame:
    """Return the header fields, sizes and digests of each record in the ARC files at ``path``.

    ``date`` is an ISO 8601 string in UTC. ``problem`` is the reason a record cannot be converted,
    or null if it is valid.
    """
    records_df = map_records(
        _repartition_per_file(archives_df), _iter_index_records, _INDEX_SCHEMA
    )

    def extract_field(group: int) -> Column:
        version_cases = (
            F.when(
                F.col("version") == version, F.regexp_extract("header", pattern, group)
            )
            for version, pattern in _ARC_HEADER_PATTERNS.items()
        )
        return F.coalesce(*version_cases)

    date_digits = F.rpad(extract_field(3), 14, "0")
    date = F.regexp_replace(
        date_digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    parsed_df = records_df.withColumns(
        {
            "url": extract_field(1),
            "ip_address": extract_field(2),
            "date": F.when(F.isnotnull(F.try_to_timestamp(date)), date),
            "content_type": extract_field(4),
        }
    )
    reject_reason = F.nvl("problem", F.when(F.isnull("date"), "malformed header"))
    return parsed_df.withColumn("problem", reject_reason).drop("header")


def convert_arc(
    archives_df: DataFrame,
    folder: str,
    min_revisit_bytes: int | None = 0,
    order_by: Sequence[Column | str] = ("date",),
    compression_level: int = 3,
) -> DataFrame:
    """Convert each ARC file at ``path`` to a WARC file in a new directory; return (path, records).

    A version block becomes a ``warcinfo`` record, an HTTP or DNS capture a ``response``, and
    anything else a ``resource``. Record ids derive from the ARC path and offset, so the output is
    deterministic. Responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first by ``order_by`` (over the columns of ``index_arc``) keeps its payload
    and the rest become ``revisit`` records. Nulls sort last, and ties are broken by path and
    offset. Set ``min_revisit_bytes`` to ``None`` to disable deduplication.

    Payloads are never truncated, and empty payloads get no special handling. Corrupt records are
    listed in the directory's ``rejects`` table. The result is saved to ``manifest``, which is
    written last. Null and duplicate paths are skipped, other columns are ignored, and empty input
    produces no WARC files.
    """
    folder = create_output_dir(archives_df.sparkSession, folder)
    index_df = materialize(index_arc(archives_df), "arc-index")
    rejects_df = index_df.filter("problem IS NOT NULL").select(
        "archive", "offset", "problem"
    )
    rejects_df.write.parquet(f"{folder}/rejects")
    records_df = _with_warc_identifiers(index_df.filter("problem IS NULL"))
    records_df = _with_originals(records_df, min_revisit_bytes, order_by)

    def write_partition(header_rows: Iterator[tuple]) -> Iterator[tuple]:
        for (archive, filename), archive_rows in groupby(header_rows, itemgetter(0, 1)):
            arc_records, num_written = iter_arc_records(archive), 0
            with create_file(f"{folder}/{filename}") as file:
                for _, _, offset, is_revisit, header in archive_rows:
                    content = next(
                        record for record in arc_records if record.offset == offset
                    ).content
                    block = split_http_response(content)[0] if is_revisit else content
                    file.write(
                        gzip.compress(
                            header + block + b"\r\n\r\n", compression_level, mtime=0
                        )
                    )
                    num_written += 1
            arc_records.close()
            yield f"{folder}/{filename}", num_written

    headers_df = records_df.select(
        "archive",
        _build_warc_filename().alias("name"),
        "offset",
        F.isnotnull("original").alias("is_revisit"),
        _build_warc_header().cast("binary").alias("header"),
    )
    headers_df = headers_df.repartition(max(1, archives_df.count()), "archive")
    manifest_df = map_records(
        headers_df.sortWithinPartitions("archive", "offset"),
        write_partition,
        "path string, records long",
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return archives_df.sparkSession.read.schema(manifest_df.schema).parquet(
        f"{folder}/manifest"
    )


def read_warc(archives_df: DataFrame, include_payloads: bool = True) -> DataFrame:
    """Read the WARC files at ``path`` into one row per record, optionally including payloads.

    Size and digest are computed from the stored payload. A revisit record has its declared digest
    and a null size. ``intact`` indicates whether the block matches its declared SHA-1 digest, and
    is null if none is declared.
    """

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            for warc_headers, block in iter_warc_records(path):
                http_head, payload = split_http_response(block)
                decoded_headers = warc_headers.decode(
                    errors="replace"
                ), http_head.decode("latin-1")
                digests = sha1_base32(block), sha1_base32(payload)
                yield path, *decoded_headers, *digests, len(payload), (
                    payload if include_payloads else None
                )

    schema = (
        "archive string, fields string, http_head string, block_digest string,"
        " payload_digest string, payload_bytes long, payload binary"
    )
    records_df = map_records(_repartition_per_file(archives_df), read_partition, schema)

    def extract_field(name: str) -> Column:
        return extract_header_value(F.col("fields"), f"WARC-{name}")

    def extract_digest(name: str) -> Column:
        return F.upper(
            F.nullif(
                F.regexp_extract(extract_field(name), "(?i)^sha1:(.*)", 1), F.lit("")
            )
        )

    has_payload = extract_field("Type") != "revisit"
    digest = F.when(has_payload, F.col("payload_digest")).otherwise(
        extract_digest("Payload-Digest")
    )
    return records_df.select(
        "archive",
        extract_field("Record-ID").alias("record_id"),
        extract_field("Type").alias("record_type"),
        F.try_to_timestamp(extract_field("Date")).alias("date"),
        extract_field("Target-URI").alias("url"),
        extract_field("Refers-To").alias("refers_to"),
        "http_head",
        digest.alias("payload_digest"),
        F.when(has_payload, F.col("payload_bytes")).alias("payload_bytes"),
        F.when(has_payload, F.col("payload")).alias("payload"),
        (F.col("block_digest") == extract_digest("Block-Digest")).alias("intact"),
    )


def resolve_revisits(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the record a revisit refers to, or null."""
    records_df = materialize(records_df, "warc-records")
    originals_df = records_df.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits_df = records_df.filter("refers_to IS NOT NULL").join(
        originals_df, "refers_to", "left"
    )
    return records_df.filter("refers_to IS NULL").unionByName(
        revisits_df, allowMissingColumns=True
    )


def extract_header_value(headers: Column, name: str) -> Column:
    """Return the value of the first ``name: value`` line, or null if it is missing or empty."""
    value = F.regexp_extract(headers, rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def _repartition_per_file(archives_df: DataFrame) -> DataFrame:
    paths_df = archives_df.select("path").dropna().distinct()
    return paths_df.repartition(max(1, archives_df.count()))


def _iter_index_records(paths: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in paths:
        for record in iter_arc_records(path):
            http_head, payload = split_http_response(record.content)
            yield (
                *(
                    path,
                    record.offset,
                    record.version,
                    record.header.decode(errors="replace"),
                ),
                *(
                    record.problem,
                    http_head.decode("latin-1"),
                    len(http_head),
                    len(payload),
                ),
                *map(sha1_base32, (http_head, payload, record.content)),
            )


def _with_warc_identifiers(records_df: DataFrame) -> DataFrame:
    """Add the WARC record type, record id and target URI."""
    is_capture = (F.col("head_bytes") > 0) | F.col("url").startswith("dns:")
    record_type = F.when(
        F.col("url").startswith("filedesc://") & ~is_capture, "warcinfo"
    )
    return records_df.withColumns(
        {
            "kind": record_type.when(is_capture, "response").otherwise("resource"),
            "record_id": _uuid5_record_id(F.concat_ws("#", "archive", "offset")),
            "target": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        }
    )


def _uuid5_record_id(name: Column) -> Column:
    """Build a version 5 UUID in the WARC record id format, ``<urn:uuid:...>``."""
    hex_digest = F.sha1(F.concat(F.lit(_UUID_NAMESPACE), name.cast("binary")))
    variant = F.translate(
        F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
    )
    pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(
        F.overlay(hex_digest, variant, 17), pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _with_originals(
    records_df: DataFrame, min_bytes: int | None, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the ``original`` for each revisit. Duplicates are aggregated before the shuffle."""
    is_eligible = (F.col("kind") == "response") & (
        F.col("payload_bytes") >= F.lit(min_bytes)
    )
    sort_keys = [key for column in order_by for key in (F.isnull(column), column)]
    original = F.struct("record_id", "target", "date")
    originals_df = (
        records_df.filter(is_eligible)
        .groupBy("payload_digest")
        .agg(
            F.min_by(original, F.struct(*sort_keys, "archive", "offset")).alias(
                "original"
            ),
            F.count("*").alias("copies"),
        )
    )
    originals_df = materialize(
        originals_df.filter("copies > 1").drop("copies"), "originals"
    )
    is_revisit = is_eligible & (F.col("original.record_id") != F.col("record_id"))
    joined_df = records_df.join(originals_df, "payload_digest", "left")
    return joined_df.withColumn("original", F.when(is_revisit, F.col("original")))


def _build_warc_filename() -> Column:
    """Build a filename from the ARC stem and a path hash to avoid collisions across directories."""
    stem = F.regexp_replace(
        F.substring_index("archive", "/", -1), r"(\.arc)?(\.gz)?\z", ""
    )
    return F.format_string("%s-%016x.warc.gz", stem, F.xxhash64("archive"))


def _build_warc_header() -> Column:
    is_revisit = F.isnotnull("original")
    is_warcinfo = F.col("kind") == "warcinfo"

    def format_digest(digest: Column) -> Column:
        return F.concat(F.lit("sha1:"), digest)

    arc_content_type = F.when(
        F.col("content_type").rlike(r"^[!-~]+/[ -~]+\z"), F.col("content_type")
    )
    block_digest = F.when(is_revisit, F.col("head_digest")).otherwise(
        F.col("block_digest")
    )
    payload_bytes = F.when(is_revisit, 0).otherwise(F.col("payload_bytes"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("kind")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Filename": F.when(is_warcinfo, _build_warc_filename()),
        "WARC-Target-URI": F.when(~is_warcinfo, F.col("target")),
        "WARC-IP-Address": F.when(
            ~F.col("ip_address").isin("-", "0.0.0.0"), F.col("ip_address")
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.target"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Block-Digest": format_digest(block_digest),
        "WARC-Payload-Digest": F.when(
            ~is_warcinfo, format_digest(F.col("payload_digest"))
        ),
        "Content-Type": F.when(
            F.col("head_bytes") > 0, "application/http;msgtype=response"
        ).otherwise(arc_content_type.otherwise("application/octet-stream")),
        "Content-Length": (F.col("head_bytes") + payload_bytes).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
