"""Check that batch jobs push down filters, limit input scans and honour their options."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tendertrace.config import ConfigError
from tendertrace.operators import extraction, skew
from tendertrace.plans import catalog, logs
from tendertrace.plans.definitions import load_sql_definitions
from tendertrace.procurement import PROCUREMENT, REGISTERS
from tendertrace.sources.catalog import Catalog
from tests.comparing import assert_same_table, read_parts, run_sql
from tests.made_up import make_edge_case_tables, write_tables

SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture
def saved_plans(spark, monkeypatch, capsys):
    """Capture the physical plan of every checkpointed DataFrame."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan_and_checkpoint(df, original=dataframe_cls.checkpoint):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return original(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan_and_checkpoint)
    return plans


@pytest.mark.parametrize(
    "split", [logs.split_log_by_threshold, logs.split_log_by_own_type]
)
def test_splits_push_down_region_filter(spark, odd_dir, saved_plans, split):
    split(spark, odd_dir)
    (plan,) = saved_plans
    assert re.search(r"PushedFilters: .*In\(sezione_regionale", plan)


def test_repair_with_skewed_case_scans_log_twice(
    spark, odd_dir, eager_slicing, saved_plans
):
    repaired_df = logs.repair_saved_log(spark, odd_dir)
    (plan,) = saved_plans
    assert (
        plan.count("Location: InMemoryFileIndex") == 2
        and repaired_df.inputFiles() == []
    )


def test_small_cohort_filters_before_sort_and_large_cohort_produces_same_log(
    spark, odd_dir, monkeypatch
):
    tables = Catalog(spark, odd_dir).mapped_tables()
    filtered_df = extraction.stage_candidate_events(tables, PROCUREMENT)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    unfiltered_df = extraction.stage_candidate_events(tables, PROCUREMENT)
    assert filtered_df.count() < unfiltered_df.count()
    assert_same_table(
        *(
            extraction.assemble_log(df, PROCUREMENT.log)
            for df in (filtered_df, unfiltered_df)
        )
    )


def test_build_with_excluded_columns_and_endpoints_matches_three_step_pipeline(
    spark, tmp_path
):
    tables = make_edge_case_tables(seed=1)
    completion_fields = {"data_effettiva_ultimazione": "2100-01-01"}
    tables["contract_end"] += [
        {"cig": row["cig"], **completion_fields} for row in tables["awards"][:40]
    ]
    tables["progress_states"] += [
        row | {"importo_sal": 1.0} for row in tables["progress_states"]
    ]
    nulled_tables = {
        name: [row | dict.fromkeys(logs.INCIDENTAL_COLUMNS) for row in rows]
        for name, rows in tables.items()
    }
    stepwise_dir = write_tables(tmp_path / "stepwise", nulled_tables)
    for step in (
        "build_event_log",
        "restrict_log_to_listed_cases",
        "filter_completed_cases",
    ):
        expected = run_sql(SQL_DEFINITIONS[step], stepwise_dir)
        pq.write_table(expected, f"{stepwise_dir}/saved_log.parquet")
    actual = logs.build_completed_listed_log(
        spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
    )
    assert_same_table(actual, expected)
    assert (
        len(read_parts(tmp_path / "out" / "restricted_log.csv"))
        == expected.num_rows
        > 0
    )


@pytest.mark.parametrize(
    "column",
    ["cig", "data_guce", "cod_cpv", "cig_accordo_quadro", "settore", "importo_lotto"],
)
def test_required_column_cannot_be_excluded(column):
    with pytest.raises(ConfigError, match=column):
        replace(PROCUREMENT, log=replace(PROCUREMENT.log, exclude=[column]))


def test_writes_distinct_and_missing_reports_for_available_registers(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        {name: make_edge_case_tables(seed=1)[name] for name in REGISTERS[:2]},
    )
    catalog.profile_operators_and_authorities(spark, input_dir, str(tmp_path / "out"))
    reports = {
        f"{name}_stats_{kind}.csv"
        for name in REGISTERS[:2]
        for kind in ("distinct", "missing")
    }
    assert {path.name for path in (tmp_path / "out").iterdir()} == reports
