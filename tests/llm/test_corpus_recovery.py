"""Tests that corpus jobs produce the same rows after shuffle file loss or after resuming an interrupted run."""

import logging
import re

import pytest

import corpus_pipeline
from tendertrace.llm import queries
from tests.comparing import assert_same_table
from tests.failures import losing_shuffle_files

SHUFFLING_QUERIES = [
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.source_mix,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.benchmark_contamination,
]


@pytest.fixture(scope="module")
def undisturbed_mix(spark, small_dir):
    return corpus_pipeline.run(spark, small_dir).toArrow()


def test_operators_recover_from_shuffle_file_loss(
    spark, small_dir, without_broadcasts, plain_shuffles
):
    with losing_shuffle_files(spark) as retried_stages:
        results = [query(spark, small_dir).toArrow() for query in SHUFFLING_QUERIES]
    assert retried_stages
    for query, actual in zip(SHUFFLING_QUERIES, results):
        assert_same_table(actual, query(spark, small_dir))


def test_pipeline_recovers_from_shuffle_file_loss(spark, small_dir, undisturbed_mix):
    with losing_shuffle_files(spark) as retried_stages:
        actual = corpus_pipeline.run(spark, small_dir).toArrow()
    assert retried_stages
    assert_same_table(actual, undisturbed_mix)


def test_resumed_pipeline_runs_only_incomplete_or_stale_stages(
    spark, small_dir, undisturbed_mix, tmp_path, monkeypatch, caplog
):
    corpus_dir = str(tmp_path / "corpus")
    output_dir = str(tmp_path / "output")
    for name in ("documents", "benchmark"):
        queries.read_table(spark, small_dir, name).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )

    def run_and_list_executed_stages() -> list[str]:
        caplog.clear()
        with caplog.at_level(logging.INFO):
            assert_same_table(
                corpus_pipeline.run_and_save_stages(spark, corpus_dir, output_dir),
                undisturbed_mix,
            )
        return re.findall(r"stage (\w+) done", caplog.text)

    def raise_interrupt(*_, **__) -> None:
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(corpus_pipeline, "drop_near_duplicates", raise_interrupt)
        run_and_list_executed_stages()
    assert run_and_list_executed_stages() == [
        "simhash_near_dedup",
        "benchmark_decontamination",
        "source_mixing",
    ]
    assert run_and_list_executed_stages() == []
    queries.read_table(spark, small_dir, "benchmark").write.parquet(
        f"{corpus_dir}/benchmark.parquet", mode="append"
    )
    assert run_and_list_executed_stages() == [
        "benchmark_decontamination",
        "source_mixing",
    ]
