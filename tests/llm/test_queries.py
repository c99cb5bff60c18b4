"""Test the built-in queries on the supplied tables against SQL and Python references."""

import html
import re
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tonewatch.llm import queries, queries_sql


@pytest.fixture(scope="module")
def sql(data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, text FROM documents ORDER BY doc_id"))


@pytest.fixture(scope="module")
def ids(texts, plain_ids):
    return {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts.items()}


def shingles(text, size):
    words = re.findall(r"\w+", text.lower())
    return set(zip(*(words[shift:] for shift in range(size))))


def test_predicts_language_of_holdout_documents(spark, data_dir, sql):
    true_langs = dict(sql("SELECT doc_id, lang FROM documents"))
    rows = queries.detect_document_languages(spark, data_dir).collect()
    holdout_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(true_langs)
    assert {row.doc_id for row in holdout_rows} == {
        n for n in true_langs if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == true_langs[row.doc_id] for row in holdout_rows])
        >= 0.98
    )
    assert np.mean([row.rejected for row in holdout_rows]) <= 0.01


def test_quality_counts_match_sql_and_predictions_match_labels(spark, data_dir, sql):
    rows = queries.evaluate_document_quality(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], sql(queries_sql.TEXT_COUNTS_SQL))
    assert not any(row.kept and row.base_failed for row in rows)
    labels = dict(sql("SELECT doc_id, quality FROM labels"))
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) >= 0.99


def test_stored_tokens_match_tokenizer(spark, data_dir, ids):
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (n, start, len(ids[n]), zlib.crc32(ids[n])) for n, start in zip(ids, starts)
    ]
    assert_same_rows(queries.build_and_summarise_token_store(spark, data_dir), expected)


def test_packed_pieces_match_tokenizer_with_little_padding(spark, data_dir, ids):
    pieces = queries.pack_document_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    token_count = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == token_count
    assert len({piece.sequence_id for piece in pieces}) * 2048 < 1.01 * token_count


def test_near_duplicate_clusters_agree_with_jaccard_similarity(spark, data_dir, texts):
    cluster_ids = dict(
        collect_rows(queries.find_near_duplicate_clusters(spark, data_dir))
    )
    doc_shingles = {
        doc_id: shingles(text, 5) or {text} for doc_id, text in texts.items()
    }
    assert cluster_ids.keys() == texts.keys()
    inverted_index = defaultdict(list)
    for doc_id, shingle_set in doc_shingles.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    similar_doc_ids = set()
    for pair in {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }:
        left, right = (doc_shingles[doc_id] for doc_id in pair)
        jaccard = len(left & right) / len(left | right)
        assert jaccard < 0.8 or cluster_ids[pair[0]] == cluster_ids[pair[1]]
        similar_doc_ids.update(pair if jaccard > 0.6 else ())
    assert {
        doc_id for doc_id in texts if cluster_ids[doc_id] != doc_id
    } <= similar_doc_ids


def test_detects_documents_quoting_benchmark_items(spark, data_dir, sql, texts):
    def find_overlapping_docs(size):
        items = sql("SELECT text FROM benchmark")
        benchmark_shingles = set().union(*(shingles(text, size) for (text,) in items))
        return {
            doc_id
            for doc_id, text in texts.items()
            if shingles(text, size) & benchmark_shingles
        }

    rows = queries.detect_benchmark_contamination(spark, data_dir).collect()
    assert len(rows) == len(texts)
    assert (
        set()
        < find_overlapping_docs(10)
        <= {row.doc_id for row in rows if row.contaminated}
        <= find_overlapping_docs(5)
    )


def test_extracted_page_text_matches_article_blocks(spark, data_dir, sql):
    expected = []
    for page_id, url, page in sql("SELECT page_id, url, html FROM pages"):
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        cleaned = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, cleaned))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.extract_page_texts(spark, data_dir), expected)


def test_rule_based_url_verdicts_match_sql(spark, data_dir, sql):
    classified_df = (
        queries.classify_urls(spark, data_dir)
        .drop("block_score")
        .fillna("none", "verdict")
    )
    is_model_verdict = F.isnull("rule") & F.col("verdict").isin("allow", "block")
    rule_matches_df = classified_df.withColumn(
        "verdict", F.when(~is_model_verdict, F.col("verdict"))
    )
    assert_same_rows(rule_matches_df, sql(queries_sql.URL_RULE_MATCHES_SQL))
