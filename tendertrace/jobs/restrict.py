"""Stage two: filter the log to the cases found by an external search."""

import logging

from pyspark.sql import DataFrame

from tendertrace.columns import CASE
from tendertrace.config import Config
from tendertrace.functions.missing import missing_as_null
from tendertrace.operators.cases import (
    count_cases,
    find_case_ids_by_endpoints,
    semi_join_cases,
    find_sort_ranges,
)
from tendertrace.procurement import REGION
from tendertrace.sources.delimited import write_delimited
from tendertrace.workspace import checkpoint, run_concurrently

RESTRICTED_LOG = "restricted_log.csv"
REGIONS = "regions.csv"

logger = logging.getLogger(__name__)


def restrict_and_count(
    log: DataFrame,
    case_ids: DataFrame,
    output_dir: str,
    config: Config,
    first: str | None = None,
    last: str | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Write the deduplicated rows for ``case_ids`` and the full log's regions; return the rows and their counts.

    If ``first`` or ``last`` is given, a case must also start or end with that activity.
    """
    log, lifecycle, separator = (
        missing_as_null(log),
        config.log.lifecycle,
        config.text.separator,
    )
    if first is not None or last is not None:
        case_ids = find_case_ids_by_endpoints(log, first, last, lifecycle).join(
            case_ids.select(CASE).distinct(), CASE, "left_semi"
        )
    sort_ranges = find_sort_ranges(log, lifecycle)
    restricted_log = checkpoint(
        sort_ranges.scan(
            semi_join_cases(log, case_ids, sort_ranges.heavy), {}, distinct=True
        )
    )
    counts, *_ = run_concurrently(
        log.sparkSession,
        [
            count_cases(restricted_log).first,
            lambda: write_delimited(
                restricted_log, f"{output_dir}/{RESTRICTED_LOG}", separator
            ),
            lambda: write_delimited(
                log.select(REGION).distinct().orderBy(REGION),
                f"{output_dir}/{REGIONS}",
                separator,
            ),
        ],
    )
    logger.info("the log's regions are listed in %s/%s", output_dir, REGIONS)
    logger.info("kept %d cases with %d rows", counts.n_cases, counts.n_rows)
    return restricted_log, counts.asDict()


def restrict_log(
    log: DataFrame,
    case_ids: DataFrame,
    output_dir: str,
    config: Config,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Run ``restrict_and_count`` and return only the restricted log."""
    return restrict_and_count(log, case_ids, output_dir, config, first, last)[0]
