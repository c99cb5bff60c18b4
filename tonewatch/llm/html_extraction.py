"""Main-text extraction using content paths learned by voting across each host's pages.

Scoring a single page is unreliable, for example when its comments are longer than its article.
Sites use only a few templates, so the container selected on most pages is taken as the content.
"""

from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.batches import map_records
from tonewatch.llm.html_scoring import Page
from tonewatch.llm.rows import coalesce_empty, aggregate_for_skew_join
from tonewatch.llm.urls import extract_host
from tonewatch.sources.scratch import materialize


def learn_content_paths(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    min_boilerplate_pages: int = 5,
) -> DataFrame:
    """Return a materialized (host, winners, fixtures) table from (url, html) rows.

    Each page votes for the tag-class path of its top-scoring container. ``winners`` are the paths
    with at least ``min_votes`` and ``min_share`` of the host's votes, ordered by descending votes
    and then by hash. ``fixtures`` are boilerplate paths inside articles: their text is constant
    across differing articles, on at least that share of pages and ``min_boilerplate_pages`` pages.

    Votes are aggregated map-side before the shuffle, so large hosts do not cause skew. Pages
    without a host are excluded.
    """
    host_pages = (
        _select_host_and_html(pages).filter("host != ''").select("host", "html")
    )
    schema = "host string, path long, insert long, article long"
    counts = map_records(host_pages, _generate_path_votes, schema).groupBy(
        "host", "path", F.isnull("insert").alias("is_vote")
    )
    is_boilerplate = (F.min("insert") == F.max("insert")) & (
        F.min("article") != F.max("article")
    )
    counts = counts.agg(F.count("*").alias("pages"), is_boilerplate.alias("is_fixed"))
    counts = materialize(counts.filter("is_vote OR is_fixed"), "path-votes")
    host_totals = aggregate_for_skew_join(
        counts.filter("is_vote"), "host", F.sum("pages").alias("turnout")
    )

    min_pages = F.when(F.col("is_vote"), min_votes).otherwise(min_boilerplate_pages)
    selected_paths = counts.join(host_totals, "host").filter(
        F.col("pages") >= F.greatest(min_pages, min_share * F.col("turnout"))
    )
    ranking = F.collect_list(
        F.when(F.col("is_vote"), F.struct(-F.col("pages"), "path"))
    )
    host_paths = selected_paths.groupBy("host").agg(
        F.sort_array(ranking)["path"].alias("winners"),
        F.collect_list(F.when(F.col("is_fixed"), F.col("path"))).alias("fixtures"),
    )
    return materialize(host_paths, "host-paths")


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each (page_id, url, html) row.

    ``paths`` is the output of ``learn_content_paths``, computed from ``pages`` by default. A page
    with no host, or none of its host's content paths, falls back to its top-scoring container.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments. Character references are decoded, whitespace within a block is collapsed
    to single spaces, and blocks are joined with newlines.

    Pages are parsed in full, however long or malformed. Null html or a page without prose yields
    empty text. Every input row produces an output row, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    paths = learn_content_paths(pages) if paths is None else paths
    pages_with_paths = _select_host_and_html(pages, "page_id", "url").join(
        paths, "host", "left"
    )
    pages_with_paths = pages_with_paths.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        "html",
        "winners",
        "fixtures",
    )
    texts = map_records(
        pages_with_paths, _extract_texts, "page_id long, url binary, text string"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", F.col("url").cast("string"), "text", n_chars)


def _select_host_and_html(pages: DataFrame, *extra_cols: str) -> DataFrame:
    host = extract_host(coalesce_empty("url"))
    html = coalesce_empty("html")
    return pages.select(
        *extra_cols,
        F.make_valid_utf8(host).alias("host"),
        F.make_valid_utf8(html).alias("html")
    )


def _generate_path_votes(pages: Iterator[tuple]) -> Iterator[tuple]:
    for host, html in pages:
        page = Page(html)
        if page.best is not None:
            article_hash = _fingerprint(page.text())
            yield host, page.best.path, None, article_hash
            for path, text in page.inserts().items():
                yield host, path, _fingerprint(text), article_hash


def _extract_texts(pages: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, html, content_paths, boilerplate_paths in pages:
        yield page_id, url, Page(html).text(
            content_paths or (), set(boilerplate_paths or ())
        )


def _fingerprint(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1
