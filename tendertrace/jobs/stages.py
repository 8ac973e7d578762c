"""Run all three pipeline stages in order, resuming after an interruption."""

from pyspark.sql import DataFrame

from tendertrace.config import TextFormat
from tendertrace.jobs.build import CASE_IDS, EVENT_LOG, INVALID_DATES, build_log
from tendertrace.jobs.receipts import CountedRows, ResumableRun
from tendertrace.jobs.report import DURATION_REPORT, THRESHOLD_SPLITS, split_and_report
from tendertrace.jobs.restrict import REGIONS, RESTRICTED_LOG, restrict_and_count
from tendertrace.operators.cases import count_cases
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.delimited import read_delimited
from tendertrace.sources.logs import read_id_list, read_log

_REPORT_TYPES = {
    "case_len": "bigint",
    "mean_duration": "double",
    "median_duration": "double",
    "std_dev_duration": "double",
}


def run_stages(
    catalog: Catalog, listed_ids: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Build, restrict, split and report; return the saved duration report.

    Each stage passes its log directly to the next. The saved log files are parsed only when resuming.
    """
    spark, config = catalog.spark, catalog.config
    run = ResumableRun(spark, output_dir, rules=repr((config, strict)))
    event_log_path = f"{output_dir}/{EVENT_LOG}"
    restricted_path = f"{output_dir}/{RESTRICTED_LOG}"

    def run_build() -> CountedRows:
        log = build_log(catalog, output_dir, strict)
        return log, count_cases(log).first().asDict()

    def run_restrict() -> CountedRows:
        log = (
            read_log(spark, event_log_path, config) if event_log is None else event_log
        )
        return restrict_and_count(
            log, read_id_list(spark, listed_ids), output_dir, config
        )

    def run_report() -> CountedRows:
        log = (
            read_log(spark, restricted_path, config)
            if restricted_log is None
            else restricted_log
        )
        split_and_report(log, output_dir, config)
        return log, restricted_counts

    source_paths = [catalog.path(name) for name in config.log.tables if name in catalog]
    event_log, _ = run.stage(
        "build", source_paths, [EVENT_LOG, CASE_IDS, INVALID_DATES], run_build
    )
    restricted_log, restricted_counts = run.stage(
        "restrict",
        [event_log_path, listed_ids],
        [RESTRICTED_LOG, REGIONS],
        run_restrict,
    )
    run.stage(
        "report", [restricted_path], [THRESHOLD_SPLITS, DURATION_REPORT], run_report
    )
    report_format = TextFormat(config.text.separator, column_types=_REPORT_TYPES)
    return read_delimited(spark, f"{output_dir}/{DURATION_REPORT}", report_format)
