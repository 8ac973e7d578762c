"""Detect heavy (skewed) keys that have too many rows for one task, and spread their joins across tasks.

A single umbrella tender can account for a third of a log. Such keys are detected from a bounded sample.
The sample only affects partitioning: results are exact and complete regardless of which keys it finds.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tendertrace.columns import quoted
from tendertrace.functions.ordering import Order, sort_key
from tendertrace.functions.text import to_exact_json
from tendertrace.sizing import (
    repartition_by_keys,
    shuffle_partitions,
    rows_per_task,
    estimate_task_count,
    max_unbuffered_partitions,
)

HEAVY_ROWS_SETTING = "spark.tendertrace.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 100_000
MAX_BROADCAST_ROWS = 200_000

_SAMPLES_PER_HEAVY_KEY = 32
_SAMPLES_PER_SLICE = 8
_SAMPLE_ROWS_SOFT_LIMIT = 100_000
# At the default sampling rate, a task that merges samples reads 1/30 of an average shuffle partition.
_PARTITIONS_PER_MERGE_TASK = 100
_SALT = "_lane"


def _hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes a key of any type, including null. A collision only treats a non-heavy key as heavy."""
    return f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps, so they are serialized to JSON first."""
    return F.xxhash64(
        *(
            F.to_json(quoted(name)) if "map<" in dtype else quoted(name)
            for name, dtype in rows.dtypes
        )
    )


def row_sort_key(keys: Sequence[str], order: Order) -> Column:
    """Build a row's global sort key from ``keys`` followed by ``order``."""
    return sort_key([*map(F.col, keys), *order])


def _sort_key_hash(keys: Sequence[str], order: Order) -> Column:
    return (
        F.xxhash64(F.expr(_hash_sql(keys)), sort_key(order))
        if order
        else F.expr(_hash_sql(keys))
    )


def _merge_duplicates(rows: DataFrame, summed: Sequence[str]) -> DataFrame:
    if not summed:
        return rows.distinct()
    grouped = rows.groupBy(*map(quoted, rows.drop(*summed).columns))
    return grouped.agg(*(F.sum(name).alias(name) for name in summed))


@dataclass(frozen=True)
class HeavyKeys:
    """A table's heavy keys and the boundaries that split them into slices of similar size.

    ``slices`` maps each heavy key's hash to its target slice count. ``cuts`` holds the sorted boundaries,
    each a JSON-encoded ``row_sort_key`` for the ``cut_by`` order. Both are derived from at most
    ``sample_size`` rows, regardless of table size. ``crowded`` holds the hashes of sort keys with too many
    tied rows for a boundary to split. ``n_tasks`` is ``estimate_task_count`` for the row count estimated
    from the sample.
    """

    keys: Sequence[str]
    slices: Mapping[int, int] = field(default_factory=dict)
    cuts: Sequence[str] = ()
    cut_by: Order = ()
    crowded: Sequence[int] = ()
    n_tasks: int | None = None

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def has_copies(self) -> bool:
        return bool(self.crowded)

    def thinned(self, rows: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
        """Merge heavily duplicated rows, summing their ``summed`` columns.

        All other rows, including less frequent duplicates, pass through without a shuffle.
        """
        if not self.crowded:
            return rows
        is_hot_sort_key = _sort_key_hash(self.keys, self.cut_by).isin(*self.crowded)
        return rows.where(~is_hot_sort_key).unionByName(
            _merge_duplicates(rows.where(is_hot_sort_key), summed)
        )

    def contain_row(self) -> Column:
        return F.expr(
            f"{_hash_sql(self.keys)} IN ({', '.join(f'{key}L' for key in self.slices)})"
        )

    def slices_of_row(self) -> Column:
        entries = ", ".join(f"{key}L, {count}" for key, count in self.slices.items())
        return F.when(
            self.contain_row(), F.expr(f"map({entries})[{_hash_sql(self.keys)}]")
        ).otherwise(1)


def _heavy_rows_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))


def _sampling_rate(rows: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_HEAVY_KEY / _heavy_rows_threshold(rows))


def sample_size(n_partitions: int) -> int:
    """Return the sample size needed to detect a key that fills half a partition, subject to a soft limit.

    The result is always large enough to define one range per partition.
    """
    return max(
        min(2 * n_partitions * _SAMPLES_PER_HEAVY_KEY, _SAMPLE_ROWS_SOFT_LIMIT),
        n_partitions * _SAMPLES_PER_SLICE,
    )


def _collect_sorted_sample(
    rows: DataFrame, keys: Sequence[str], order: Order, n_partitions: int
) -> list[Row]:
    """Collect a sorted uniform sample in one scan of the key and order columns, without counting the table first."""
    # Without an order only the hash is needed, and the key itself, such as a whole trace, may be large.
    key_lower_bound = row_sort_key(keys if order else (), [F.lit(None)])
    sort_col = row_sort_key(keys, order) if order else key_lower_bound
    return (
        rows.sample(_sampling_rate(rows), seed=1)
        .select(
            F.expr(_hash_sql(keys)),
            sort_col,
            _sort_key_hash(keys, order),
            to_exact_json(key_lower_bound),
            F.rand(2),
        )
        .toDF("key", "place", "place_hash", "start_of_key", "draw")
        .withColumn("split", F.spark_partition_id())
        .repartition(n_partitions // _PARTITIONS_PER_MERGE_TASK + 1, "draw")
        .orderBy("draw")
        .limit(sample_size(n_partitions))
        .orderBy("place")
        .withColumn("place", to_exact_json(F.col("place")))
        .collect()
    )


def _sample_weight(rows: DataFrame, sample: Sequence[Row]) -> float:
    """Estimate how many table rows each row of a large sample represents."""
    return 1 / max(row.draw for row in sample) / _sampling_rate(rows)


def _sample_and_estimate_tasks(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> tuple[list[Row], int | None]:
    """Sample the table and estimate its task count, resampling if it needs more tasks than shuffle partitions."""
    n_partitions = shuffle_partitions(rows.sparkSession)
    sample = _collect_sorted_sample(rows, keys, order, n_partitions)
    # A full sample keeps the smallest random draws, so their maximum estimates the fraction of sampled rows retained.
    retained_fraction = (
        max(row.draw for row in sample)
        if len(sample) == sample_size(n_partitions)
        else 1.0
    )
    n_tasks = estimate_task_count(
        rows.sparkSession, len(sample) / retained_fraction / _sampling_rate(rows)
    )
    if n_tasks and n_tasks > n_partitions and retained_fraction < 1:
        sample = _collect_sorted_sample(rows, keys, order, n_tasks)
    return sample, n_tasks


def _analyze_skew_by(
    rows: DataFrame, keys: Sequence[str], boundary_order: Order
) -> tuple[list[Row], HeavyKeys]:
    sample, n_tasks = _sample_and_estimate_tasks(rows, keys, boundary_order)
    key_counts = Counter(row.key for row in sample)
    slices = {
        key: count // _SAMPLES_PER_SLICE
        for key, count in key_counts.items()
        if count >= _SAMPLES_PER_HEAVY_KEY
    }
    boundary_rows = [
        row
        for row in sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        if row.key in slices
    ]
    hot_sort_hashes = [
        sort_hash
        for sort_hash, count in Counter(row.place_hash for row in boundary_rows).items()
        if count > 1
    ]
    return sample, HeavyKeys(
        keys,
        slices,
        [row.place for row in boundary_rows],
        boundary_order,
        hot_sort_hashes,
        n_tasks,
    )


def _analyze_skew(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> tuple[list[Row], HeavyKeys]:
    """Analyze skew on a prefix of the sort key, reading the remaining order columns only if too many rows tie.

    The first two columns, such as case and time, are nearly always enough to split the rows.
    """
    order_prefix = order[: max(1, 2 - len(keys))]
    sample, heavy = _analyze_skew_by(rows, keys, order_prefix)
    if heavy.has_copies and len(order_prefix) < len(order):
        return _analyze_skew_by(rows, keys, order)
    return sample, heavy


def find_heavy_keys(
    rows: DataFrame, keys: Sequence[str], order: Order = (), n_rows: int | None = None
) -> HeavyKeys:
    """Detect heavy keys by sampling, unless ``n_rows`` shows that the table is too small to have any.

    A key is heavy if its row count roughly reaches both half an average shuffle partition and
    the session's ``spark.tendertrace.heavyKeyRows`` threshold.
    """
    if n_rows is not None and n_rows < _heavy_rows_threshold(rows):
        return HeavyKeys(keys)
    return _analyze_skew(rows, keys, order)[1]


def _samples_per_range(
    rows: DataFrame, sample: Sequence[Row], n_tasks: int | None
) -> int:
    """Size each range to fit one task, unless wider ranges keep a map task from buffering even more rows.

    A Parquet row group is not splittable, so one input split can hold many tasks' worth of rows.
    """
    spark = rows.sparkSession
    default_stride = max(
        _SAMPLES_PER_SLICE,
        len(sample) // max(2 * shuffle_partitions(spark), n_tasks or 0),
    )
    unbuffered_stride = math.ceil(len(sample) / max_unbuffered_partitions(spark))
    largest_split = max(Counter(row.split for row in sample).values(), default=0)
    if (
        default_stride < unbuffered_stride < largest_split
        and largest_split * _sample_weight(rows, sample) > 2 * rows_per_task(spark)
    ):
        return unbuffered_stride
    return default_stride


def find_ranges(rows: DataFrame, keys: Sequence[str], order: Order) -> HeavyKeys:
    """Find heavy keys and range boundaries that partition the whole table evenly. Only heavy keys span ranges."""
    sample, heavy = _analyze_skew(rows, keys, order)
    stride = _samples_per_range(rows, sample, heavy.n_tasks)
    boundaries = (
        row.place if row.key in heavy.slices else row.start_of_key
        for row in sample[stride::stride]
    )
    return replace(heavy, cuts=list(dict.fromkeys(boundaries)))


def _row_salt(rows: DataFrame, heavy: HeavyKeys) -> Column:
    return F.pmod(row_hash(rows), heavy.slices_of_row()).cast("int")


def salted_distinct(
    rows: DataFrame, heavy: HeavyKeys, summed: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows, summing the ``summed`` columns instead of comparing them.

    Rows of a non-heavy key stay colocated, so they compress far better than after a shuffle on all columns.
    Heavy keys are salted, and heavily duplicated rows are merged before the shuffle.
    """
    rows = heavy.thinned(rows, summed)
    salt_cols = {_SALT: _row_salt(rows.drop(*summed), heavy)} if heavy else {}
    return _merge_duplicates(
        repartition_by_keys(
            rows.withColumns(salt_cols), heavy.n_tasks, *heavy.keys, *salt_cols
        ),
        summed,
    ).drop(_SALT)


def salted_min_max(
    rows: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    agg_funcs: Mapping[str, Callable],
) -> DataFrame:
    """Group by ``keys`` and ``label_cols`` and apply each column's ``F.min`` or ``F.max`` from ``agg_funcs``.

    Heavy keys are pre-aggregated. The one large shuffle is sized by row count and leaves each key in
    a single partition, so a subsequent window can reuse the partitioning.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, *label_cols).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    rows, heavy = rows.select(*keys, *label_cols, *agg_funcs), find_heavy_keys(
        rows, keys
    )
    if heavy:
        rows = rows.where(~heavy.contain_row()).union(
            aggregate(rows.where(heavy.contain_row()))
        )
    return aggregate(repartition_by_keys(rows, heavy.n_tasks, *keys))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
    distinct: bool = False,
    short_rows: bool = False,
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting heavy keys. Supports inner, left, semi and anti joins.

    The salt is derived from each row's content, so it is deterministic across task retries, and a heavy
    key's lookup rows are replicated for every salt value. Pass ``heavy`` if the heavy keys are already
    known or are cheaper to detect upstream of ``rows``. Spark still chooses the join strategy.
    ``distinct`` deduplicates within the join's own shuffle; only heavily duplicated rows are merged before it.
    Set ``short_rows`` for narrow rows, such as a log's, to size that shuffle by row count instead of bytes.
    """
    heavy = find_heavy_keys(rows, keys) if heavy is None else heavy
    columns = rows.columns
    if distinct:
        rows = heavy.thinned(rows)
    if heavy:
        keys = [*keys, _SALT]
        rows = rows.withColumn(_SALT, _row_salt(rows, heavy))
        lookup = lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), heavy.slices_of_row() - 1))
        )
    if short_rows and heavy.n_tasks and distinct:
        rows = repartition_by_keys(rows, heavy.n_tasks, *keys).distinct()
        distinct = False
    elif short_rows and heavy.n_tasks:
        # The left side is shuffled to match the lookup's partitioning, or not at all if the lookup is broadcast.
        lookup = repartition_by_keys(
            lookup, max(heavy.n_tasks, shuffle_partitions(rows.sparkSession)), *keys
        )
    joined = rows.join(lookup, list(keys), how)
    joined = (joined.distinct() if distinct else joined).drop(_SALT)
    return joined.selectExpr(*map(quoted, dict.fromkeys(columns + joined.columns)))


def fits_broadcast(n_short_rows: int) -> bool:
    return n_short_rows <= MAX_BROADCAST_ROWS


def join_counted(
    rows: DataFrame,
    lookup: DataFrame,
    n_lookup_rows: int,
    keys: Sequence[str],
    how: str,
    find_heavy: Callable[[], HeavyKeys | None] = lambda: None,
) -> DataFrame:
    """Broadcast-join a narrow lookup table if its row count is small enough; otherwise use ``salted_join``.

    ``find_heavy`` is called only for the salted join. By default, heavy keys are detected by sampling ``rows``.
    """
    if fits_broadcast(n_lookup_rows):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, find_heavy())
