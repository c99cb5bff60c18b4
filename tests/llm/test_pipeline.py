import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = generate_text("question", 30)


@pytest.fixture
def tables(tmp_path):
    benchmark_df = documents(
        [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(spark, tables, plain_ids):
    clean_rows = [
        (n, generate_text(n, 40, lang), lang, "s")
        for n, lang in enumerate(["aa", "bb"] * 100, 100)
    ]
    edge_cases = [(*row, None, None) for row in make_edge_case_documents()]
    # Synthetic texts, deliberately corrupted for this test.
    removed_by_stage = {
        "language_id": [*edge_cases[:3], (10, generate_text(10, 40, "cc"), None, "s")],
        "quality_rules": [
            (11, generate_text(11, 5), "aa", "s"),
            (12, generate_text(12).upper(), "aa", "s"),
        ],
        "near_dedup": [
            edge_cases[5],
            (900, *clean_rows[0][1:]),
            (901, replace_words(clean_rows[1][1], 0), "bb", "s"),
        ],
        "decontamination": [
            (
                13,
                f"{generate_text(13)} {replace_words(BENCHMARK_ITEM, 5, 12, 19, 26)}",
                "aa",
                "s",
            )
        ],
    }
    retained_rows = [*clean_rows, *edge_cases[3:5], *edge_cases[6:]]
    rows = retained_rows + [
        row for removed in removed_by_stage.values() for row in removed
    ]

    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        docs_df = documents(rows, SCHEMA)
        for row in removed_by_stage[name]:
            rows.remove(row)
        filtered_df = stage(spark, docs_df, tables)
        assert filtered_df.columns == docs_df.columns
        assert_same_rows(filtered_df, documents(rows, SCHEMA))

    token_counts = {doc_id: 0 for doc_id, *_ in retained_rows}
    for doc_id, text, *_ in retained_rows:
        token_counts[doc_id] += len(plain_ids(text))
    pieces_df = pack(spark, documents(rows, SCHEMA), tables)
    assert_same_rows(pieces_df.groupBy("doc_id").sum("length"), token_counts.items())


def test_pipeline_handles_empty_input(spark, tables):
    documents([], SCHEMA).write.parquet(f"{tables}/documents.parquet")
    pieces_df = corpus_pipeline.run(spark, tables)
    assert "sequence_id" in pieces_df.columns
    assert pieces_df.isEmpty()
