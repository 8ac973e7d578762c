"""Mix sources to target weights: full epochs first, then Efraimidis-Spirakis sampling for the remainder.

Each document's sampling key is an exponential variate divided by its quality. A source's documents are
selected in key order until their cumulative word count reaches the budget left after the full epochs.
This is equivalent to weighted sampling without replacement.

To avoid sorting a whole source in one task, keys are binned on a log scale and the cumulative sum is
computed over the bins. Only the bin that reaches the budget is sorted by key. This gives one cutoff key
per source, so documents can be selected with a filter, without shuffling their text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.llm.tables import create_literal_df, join_materialized_lookup, uniform
from tendertrace.llm.text import or_empty, word_count
from tendertrace.operators.ordered import (
    group_aggregate,
    position,
    running_sum,
    materialize_and_scan,
)
from tendertrace.workspace import checkpoint

MIN_QUALITY = 1e-6

_NON_PROSE_PATTERN = r"""[^\p{L}\s.,;:!?'"()\p{M}-]"""


def prose_quality() -> Column:
    """Return a weight from 0 to 1 that drops steeply as the fraction of digits and symbols in the text grows."""
    text = or_empty("text")
    return F.pow(
        1
        - F.regexp_count(text, F.lit(_NON_PROSE_PATTERN))
        / F.greatest(F.length(text), F.lit(1)),
        8,
    )


@dataclass(frozen=True)
class MixConfig:
    """Settings for per-source word targets and per-document sampling weights.

    ``weights`` maps each source to its weight; unlisted sources are excluded. A sequence of weights is assigned
    cyclically to the sources in code-point order, nulls last. The overall target, ``total_share`` times the
    corpus word count, is split between sources by weight. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. ``quality`` builds the sampling
    weight column, in which null, NaN and non-positive values are replaced with ``MIN_QUALITY``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 2
    quality: Callable[[], Column] = field(default=prose_quality, repr=False)
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.total_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a total share that are not negative, and at least one epoch"
            )


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return the source, wrapped in a struct as a null-safe join key, and the log of the sampling key."""
    quality = F.greatest(
        F.nanvl(config.quality().cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    exponential = -F.log(uniform("doc_id", "text", F.lit(config.seed)))
    return [
        F.struct("source").alias("pool"),
        (F.log(exponential) - F.log(quality)).alias("key"),
    ]


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [{"name": name, "weight": weight} for name, weight in weights.items()]
        weight_lookup = create_literal_df(
            sources.sparkSession, rows, "name string, weight double"
        )
        return (
            sources.join(weight_lookup, F.expr("source <=> name"), "left")
            .drop("name")
            .fillna({"weight": 0.0})
        )
    numbered = materialize_and_scan(sources, [], ["source"], {"number": position()})
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("number") - 1) % len(weights)).cast("int"),
    )
    return numbered.withColumn("weight", weight).drop("number")


def _compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remaining word ``budget``.

    Uses water-filling: sources reach their cap in order of size per weight. Each source gives a candidate level
    (words per unit of weight) by assuming that all earlier sources are capped. The true level is the maximum.
    """
    weighted = _with_weights(
        sources.withColumn("source", F.col("pool.source")), config.weights
    )
    sources = checkpoint(
        weighted.withColumn("size_per_weight", F.try_divide("source_size", "weight"))
    )
    aggregates = {
        "size_so_far": running_sum("source_size"),
        "weight_so_far": running_sum("weight"),
        "all_size": group_aggregate(F.sum, "source_size"),
        "all_weight": group_aggregate(F.sum, "weight"),
    }
    running_totals = materialize_and_scan(
        sources, [], ["size_per_weight", "source"], aggregates
    )
    remaining_words = (
        F.col("all_size") * float(config.total_share)
        - F.expr("size_so_far - source_size") * config.max_epochs
    )
    words_per_weight = F.try_divide(
        remaining_words, F.expr("all_weight - weight_so_far + weight")
    )
    level = (
        running_totals.where("weight > 0").agg(F.max(words_per_weight)).first()[0]
        or 0.0
    )
    return (
        sources.withColumn(
            "target",
            F.least(
                F.col("source_size") * float(config.max_epochs), F.col("weight") * level
            ),
        )
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .selectExpr(
            "pool",
            "source_size",
            "target",
            "epochs",
            "target - epochs * source_size AS budget",
        )
    )


def _words_before(order_by: str) -> Column:
    window = (
        Window.partitionBy("pool")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("words").over(window) - F.col("words")


def _compute_quotas(sampling_keys: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, its cutoff key (``last_key``), and whether the cutoff is inclusive."""
    # The log key's density is below 1 / e for any qualities, so a bin is much smaller than a shuffle partition.
    bins_per_unit = int(
        sampling_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampling_keys = sampling_keys.withColumn(
        "bin", F.rint(F.col("key") * bins_per_unit)
    )
    bins = checkpoint(
        sampling_keys.groupBy("pool", "bin").agg(F.sum("size").alias("words"))
    )
    targets = checkpoint(
        _compute_targets(
            bins.groupBy("pool").agg(F.sum("words").alias("source_size")), config
        )
    )

    def find_cutoff(word_counts: DataFrame, order_by: str) -> DataFrame:
        remaining_budgets = word_counts.withColumn(
            "budget", F.col("budget") - _words_before(order_by)
        )
        return remaining_budgets.where("0 < budget AND budget <= words")

    cutoff_bins = find_cutoff(bins.join(targets, "pool"), "bin").select(
        "pool", "bin", "budget"
    )
    candidates = join_materialized_lookup(sampling_keys, cutoff_bins, ["pool", "bin"])
    cutoff_rows = find_cutoff(
        candidates.groupBy("pool", "key", "budget").agg(F.sum("size").alias("words")),
        "key",
    )
    cutoffs = cutoff_rows.selectExpr(
        "pool", "key AS last_key", "2 * budget >= words AS takes_last"
    )
    return targets.drop("budget").join(cutoffs, "pool", "left")


def _with_copies(df: DataFrame, quotas: DataFrame) -> DataFrame:
    copies = F.expr(
        "epochs + IF(key < last_key OR key = last_key AND takes_last, 1, 0)"
    )
    return join_materialized_lookup(df, quotas, ["pool"]).withColumn("copies", copies)


def _compute_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    return checkpoint(
        docs.select(
            "doc_id", word_count("text").alias("size"), *_sampling_columns(config)
        )
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``copies`` and ``source``.
    Documents are never split, so a source misses its target by at most half a document. Null is treated as a
    separate source. A null or blank text has size 0, and a source with only such texts contributes nothing.
    Duplicate rows each count, and rows with the same sampling key are included or excluded together.
    Other columns are ignored, and empty input produces empty output.
    """
    sampling_keys = _compute_sampling_keys(docs, config)
    return _with_copies(
        sampling_keys, _compute_quotas(sampling_keys, config)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "pool.source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows according to ``plan_mix``, numbering copies from 1 in ``epoch`` (overwritten if present)."""
    planned = _with_copies(
        docs.select(F.struct("*").alias("row"), *_sampling_columns(config)),
        _compute_quotas(_compute_sampling_keys(docs, config), config),
    )
    replicated = planned.where("copies > 0").selectExpr(
        "row", "explode(sequence(1, int(copies))) AS epoch"
    )
    return replicated.select(
        F.col("row").withField("epoch", F.col("epoch")).alias("row")
    ).select("row.*")
