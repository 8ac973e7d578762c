"""Tests for the built-in queries and the pipeline against the sample corpus."""

import html
import os
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tendertrace.llm import queries
from tendertrace.workspace import stage
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.made_up import make_edge_case_documents, table

SQL_DEFINITIONS = queries.sql_definitions()


def assert_held_out_fold(rows: list, n_folds: int, fold: int) -> None:
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        for row in rows
    )


@pytest.fixture(scope="module")
def documents(spark, medium_dir):
    return queries.read_table(spark, medium_dir, "documents")


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, medium_dir, name):
    assert_same_table(
        getattr(queries, name)(spark, medium_dir),
        run_sql(SQL_DEFINITIONS[name], medium_dir),
    )


def test_page_texts_extracts_article_text(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read_table(spark, medium_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, medium_dir).collect()
    } == expected


def test_language_id_accuracy_on_held_out_fold(spark, medium_dir, documents):
    rows = (
        queries.document_languages(spark, medium_dir)
        .join(documents, "doc_id")
        .collect()
    )
    assert_held_out_fold(rows, 4, 2)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_toxicity_per_class_recall_on_held_out_fold(spark):
    # The smaller samples hold out only a handful of toxic texts, some with no term that occurs in training.
    large_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels = queries.read_table(spark, large_dir, "labels")
    rows = queries.toxicity_scores(spark, large_dir).join(labels, "doc_id").collect()
    assert_held_out_fold(rows, 5, 0)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert sum(is_correct) / len(is_correct) > 0.9


def test_class_model_outperforms_unigram_baseline_on_held_out_fold(spark, medium_dir):
    rows = queries.language_model_scores(spark, medium_dir).collect()
    assert_held_out_fold(rows, 7, 2)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_fingerprints_are_sixteen_hex_digits(spark, small_dir):
    rows = queries.near_duplicates(spark, small_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)


def test_license_families_match_notices_without_python_udfs(
    spark, medium_dir, documents, capsys
):
    license_markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "Proprietary": "All rights reserved",
    }
    licenses_df = queries.document_licenses(spark, medium_dir)
    for row in licenses_df.join(documents, "doc_id").collect():
        assert row.families == [
            family for family, marker in license_markers.items() if marker in row.text
        ]
    licenses_df.explain()
    assert not re.search("Python|Pandas|Arrow|UDF", capsys.readouterr().out)


def test_each_stage_drops_only_expected_documents(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    longest_text, *other_texts = (
        row.text for row in docs.orderBy(F.desc("n_chars")).take(6)
    )
    base_text = " ".join(reversed(" ".join([longest_text, *other_texts]).split()))
    benchmark_text = queries.read_table(spark, small_dir, "benchmark").first().text
    # Each synthetic document should be dropped by one stage, except ID 1002, which is clean.
    injected_rows = [
        (1000, "0 1 2 3"),
        (1001, base_text),
        (1002, base_text),
        (1003, f"{base_text} end"),
        (1004, benchmark_text.upper()),
    ]
    docs = docs.unionByName(table(spark, injected_rows), allowMissingColumns=True)
    remaining_ids = {doc_id for doc_id, _ in injected_rows}
    for (name, apply), dropped_id in zip(
        corpus_pipeline.STAGES, (1000, 1001, 1003, 1004)
    ):
        input_df, docs = docs, stage(apply(spark, docs, small_dir), name)
        remaining_ids.remove(dropped_id)
        assert docs.dtypes == input_df.dtypes and docs.exceptAll(input_df).isEmpty()
        assert {
            row.doc_id for row in docs.where("doc_id >= 1000").collect()
        } == remaining_ids
        assert docs.count() > 0.85 * input_df.count()


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_without_modifying_them(
    spark, small_dir, odd_docs, name, apply
):
    output_df = stage(apply(spark, odd_docs, small_dir), name).drop("epoch")
    input_rows = odd_docs.collect()
    output_rows = output_df.collect()
    assert (
        output_df.dtypes == odd_docs.dtypes
        and output_rows
        and all(row in input_rows for row in output_rows)
    )


@pytest.mark.parametrize(
    "fixture, survivors", [("odd_docs", {6, 8, 9, -10, None}), ("no_docs", set())]
)
def test_pipeline_handles_edge_case_and_empty_inputs(
    spark, request, tmp_path, fixture, survivors
):
    docs = request.getfixturevalue(fixture)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = table(
        spark,
        [row for row in make_edge_case_documents() if row[0] == 7],
        "item_id long, text string",
    )
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    output_df = corpus_pipeline.run(spark, str(tmp_path))
    assert output_df.columns == [*docs.columns, "epoch"]
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(output_df.select("doc_id"))
    } == survivors
