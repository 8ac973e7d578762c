import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tendertrace.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    tokenize_ascii,
    sorted_rows,
    make_edge_case_documents,
    table,
)

MIX = MixConfig((5, 2, 1), total_share=1.5, max_epochs=2)


def compute_expected_targets(rows: list[tuple]) -> dict[str | None, float]:
    token_counts = Counter()
    for _, text, _, source in rows:
        token_counts[source] += len(tokenize_ascii(text))
    sorted_sources = sorted(token_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * token_counts.total() - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * token_counts[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * token_counts[source]
            del weights[source]


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "A", "b", "c", "é", "small", None], [12, 6, 5, 4, 4, 1, 4], k=900
    )
    return [
        (doc_id, "word " * rng.randint(1, 80), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def test_sources_reach_targets_using_full_epochs_first(spark, uneven_rows):
    rows_by_source = defaultdict(list)
    for row in plan_mix(table(spark, uneven_rows), MIX).collect():
        rows_by_source[row.source].append(row)
    targets = {source: rows[0].target for source, rows in rows_by_source.items()}
    assert targets == pytest.approx(compute_expected_targets(uneven_rows))
    for rows in rows_by_source.values():
        epochs = rows[0].target // rows[0].source_size
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 2)}
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 40


def test_targets_are_correct_when_sources_span_multiple_tasks(
    spark, without_broadcasts
):
    rows = [
        (doc_id, "word " * (doc_id % 17), "en", f"site{doc_id}" if doc_id > 3 else None)
        for doc_id in range(300)
    ]
    plan = plan_mix(table(spark, rows), MIX).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        compute_expected_targets(rows)
    )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(
    spark, uneven_rows, without_broadcasts
):
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    plan = collect_sorted_rows(plan_mix(table(spark, uneven_rows), MIX))
    assert (
        collect_sorted_rows(
            plan_mix(table(single_partition_session, uneven_rows[::-1]), MIX)
        )
        == plan
    )
    assert (
        collect_sorted_rows(
            plan_mix(
                table(single_partition_session, uneven_rows),
                MixConfig((5, 2, 1), 1.5, seed=1),
            )
        )
        != plan
    )


def test_document_sampling_is_weighted_by_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "IF(id < 30000, 'web', 'other') AS source"
    )
    quality = F.expr("element_at(array(1, 4, NULL), int(doc_id % 3 + 1))")
    config = MixConfig({"web": 1}, total_share=0.05, quality=lambda: quality)
    sample_counts = (
        plan_mix(docs, config)
        .where("copies > 0")
        .groupBy("source", F.col("doc_id") % 3)
        .count()
    )
    (_, _, n_low_quality), (_, _, n_high_quality) = collect_sorted_rows(sample_counts)
    assert (
        n_low_quality + n_high_quality == 2000
        and 3.2 < n_high_quality / n_low_quality < 4.4
    )


def test_edge_case_documents_are_replicated_according_to_plan(odd_docs):
    plan = plan_mix(odd_docs, MIX).collect()
    token_counts = (
        (doc_id, len(tokenize_ascii(text)))
        for doc_id, text, *_ in make_edge_case_documents()
    )
    assert sorted_rows((row.doc_id, row.size) for row in plan) == sorted_rows(
        token_counts
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        compute_expected_targets(make_edge_case_documents())
    )
    mixed_df = mix_sources(odd_docs.withColumn("epoch", F.lit("earlier")), MIX)
    assert mixed_df.dtypes == [*odd_docs.dtypes, ("epoch", "int")]
    expected = ((row.doc_id, epoch + 1) for row in plan for epoch in range(row.copies))
    assert collect_sorted_rows(mixed_df.select("doc_id", "epoch")) == sorted_rows(
        expected
    )


def test_samples_nothing_from_empty_or_blank_input(spark, no_docs):
    assert plan_mix(no_docs, MIX).collect() == []
    assert collect_sorted_rows(plan_mix(table(spark, [(1, " ")]), MIX)) == [
        (1, 0, 0, 0.0, 0, 0, None)
    ]


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "max_epochs": 0}],
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
