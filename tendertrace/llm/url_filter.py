"""Match URLs against any number of allow and block rules using a sort-merge range join.

A host and path form a canonical key with the host labels reversed, such as ``net.example#/en/a``. A rule
matches all keys that have its own key as a prefix, and these form one interval in sort order.
A URL gets one key per parent domain whose depth occurs in the rules. Rules and URL keys are sorted
together, and a single scan maintains a stack of nested active rules, with the longest match on top.

The key space is split into balanced range partitions, splitting a skewed host or URL if necessary. Each rule
is replicated to every partition that its interval overlaps, so tasks can scan independently.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.llm.tables import create_literal_df, uniform
from tendertrace.llm.text import ascii_lower, or_empty
from tendertrace.workspace import checkpoint_with_count

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 20
# Any string is a valid range boundary, so sampled keys can be truncated before they are collected.
_BOUNDARY_KEY_CHARS = 512
_RULE_ROW = -1

RangeBoundary = tuple[str, int]


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rows = [dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules]
    return create_literal_df(spark, rows, "verdict string, host string, path string")


def _reversed_host_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _url_sort_key(host_labels: Column) -> Column:
    return F.concat(F.array_join(host_labels, "."), F.lit("#"), F.col("path")).alias(
        "key"
    )


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    is_valid = F.col("verdict").isin(ALLOW, BLOCK) & F.col("host").rlike("^[^/?#]+$")
    invalid_rule_error = F.raise_error(
        F.concat(F.lit("not a rule: "), F.to_json(F.struct("verdict", "host", "path")))
    )
    is_block_rule = F.when(is_valid, F.col("verdict") == BLOCK).otherwise(
        invalid_rule_error
    )
    grouped_rules = rules_df.groupBy(
        ascii_lower(F.col("host")).alias("host"), or_empty("path").alias("path")
    )
    return grouped_rules.agg(F.bool_or(is_block_rule).alias("blocks")).select(
        _url_sort_key(_reversed_host_labels()),
        F.concat("host", "path").alias("rule"),
        F.size(_reversed_host_labels()).alias("depth"),
        "blocks",
    )


def _compute_range_boundaries(
    entries_df: DataFrame, n_entries: int
) -> list[RangeBoundary]:
    """Sample sorted (key, row) boundaries that divide the entries evenly across the shuffle partitions."""
    n_samples = _SAMPLES_PER_RANGE * int(
        entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = entries_df.where(uniform("key", "row") * n_entries < n_samples)
    sample_keys_df = sample_df.select(F.substring("key", 1, _BOUNDARY_KEY_CHARS), "row")
    return sorted(map(tuple, sample_keys_df.collect()))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _range_partition_and_sort(
    entries_df: DataFrame, boundaries: Sequence[RangeBoundary]
) -> DataFrame:
    """Build one sorted partition per range. Rules have the lowest ``row``, so they sort before equal URL keys."""

    def get_partition_ids(key: str, row_id: int) -> list[int]:
        first = bisect_left(boundaries, (key, row_id))
        last = (
            bisect_right(boundaries, key, key=lambda boundary: boundary[0][: len(key)])
            if row_id == _RULE_ROW
            else first
        )
        return list(range(first, last + 1))

    def assign_partitions(keys: pd.Series, row_ids: pd.Series) -> pd.Series:
        return pd.Series(map(get_partition_ids, keys, row_ids))

    assigned_df = entries_df.withColumn(
        "range", F.explode(F.pandas_udf(assign_partitions, "array<int>")("key", "row"))
    )
    return assigned_df.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("key", "row")


def _match_prefix_rules(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    active_rules = []
    for batch in batches:
        matches = []
        for entry in batch.itertuples():
            while active_rules and not entry.key.startswith(active_rules[-1].key):
                active_rules.pop()
            if entry.row == _RULE_ROW:
                active_rules.append(entry)
            elif active_rules:
                longest_match = active_rules[-1]
                matches.append(
                    (
                        entry.row,
                        longest_match.rule,
                        longest_match.depth,
                        longest_match.blocks,
                    )
                )
        if matches:
            yield pd.DataFrame(matches, columns=["row", "rule", "depth", "blocks"])


def judge_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best ``rule`` and the ``verdict`` per row, including duplicates.

    ``rules_df`` has ``verdict``, ``host`` and ``path`` (null means empty); an invalid rule fails the job. A rule
    matches its host and all subdomains when its path is a prefix of the URL's. Host matching ignores ASCII case.
    The longest rule takes precedence, then the deeper host; for otherwise identical rules, block overrides allow.
    If none matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``, has an
    empty host and path. URLs may have any length. Other columns are ignored. Empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_df = pages_df.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    urls_df, n_urls = checkpoint_with_count(
        parsed_df.withColumn("row", F.monotonically_increasing_id())
    )
    rules_df, n_rules = checkpoint_with_count(_normalize_rules(rules_df))
    depths = rules_df.agg(F.collect_set("depth")).first()[0]

    domains_df = urls_df.withColumn(
        "depth", F.explode(F.lit(depths).cast("array<int>"))
    )
    key = _url_sort_key(F.slice(_reversed_host_labels(), 1, "depth"))
    url_keys_df = domains_df.where(
        F.col("depth") <= F.size(_reversed_host_labels())
    ).select(key, "row", "depth")
    entries_df = url_keys_df.unionByName(
        rules_df.withColumn("row", F.lit(_RULE_ROW)), allowMissingColumns=True
    )
    partitioned_df = _range_partition_and_sort(
        entries_df,
        _compute_range_boundaries(entries_df, n_urls * len(depths) + n_rules),
    )
    matches_df = partitioned_df.mapInPandas(
        _match_prefix_rules, "row long, rule string, depth int, blocks boolean"
    )

    best_match_df = matches_df.groupBy("row").agg(
        F.max(F.struct(F.length("rule"), "depth", "rule", "blocks")).alias("best")
    )
    verdict = F.when(
        F.coalesce("best.blocks", F.lit(default == BLOCK)), BLOCK
    ).otherwise(ALLOW)
    return urls_df.join(best_match_df, "row", "left").select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )
