"""Score texts with a Brown class-based bigram model: P(word | prev word) = P(class | prev class) P(word | class).

Counts for all training words are kept in a distributed table. The most frequent words form a bounded lexicon
that is shipped to each task, which keeps hot keys out of the joins. Out-of-lexicon words are clustered by the
same rule and get their classes and exact counts from a join. The lexicon size therefore affects only
performance, not the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.ragged import RaggedArray, replace_schema_column, summarize_lists
from tendertrace.llm.tables import limit_batch_bytes
from tendertrace.llm.text import words
from tendertrace.llm.word_classes import (
    END,
    FIRST_WORD,
    RARE,
    bigram_matrix,
    exchange_in_parallel,
    exchange_out_of_lexicon,
    initialize_classes,
    with_placeholder_tokens,
)
from tendertrace.operators.skew import salted_join
from tendertrace.workspace import stage

# A word is never empty or a space, so these are safe sentinels for the two special tokens.
_END_WORD, _RARE_WORD = "", " "
# Weight, in bigrams, of the prior that smooths class transitions towards the overall class frequencies.
_PRIOR_BIGRAMS = 50.0


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for clustering the words that occur at least ``min_count`` times.

    The top ``n_leading`` words are clustered sequentially, and the rest in ``n_passes`` parallel passes.
    The lexicon holds the ``lexicon_size`` most frequent clustered words and always includes the leading words.
    """

    n_classes: int = 32
    lexicon_size: int = 1 << 17
    min_count: int = 5
    n_leading: int = 512
    n_passes: int = 1

    def __post_init__(self) -> None:
        if self.n_classes <= FIRST_WORD:
            raise ValueError(
                "there must be a class besides those of the end and of rare words"
            )


def _tokens() -> Column:
    return F.concat(words("text"), F.array(F.lit(_END_WORD)))


def _get_top_words(counts: DataFrame, n_words: int) -> pa.Table:
    """Return the ``n_words`` most frequent words.

    The count threshold is computed first; otherwise every partition would send its own top words to a single task.
    """
    histogram = (
        counts.groupBy("n").count().orderBy(F.desc("n")).limit(n_words).toArrow()
    )
    thresholds = (
        histogram["n"].filter(np.cumsum(histogram["count"]) >= n_words).to_pylist()
    )
    return (
        counts.where(F.col("n") >= max(thresholds, default=0))
        .orderBy(F.desc("n"), "word")
        .limit(n_words)
        .toArrow()
    )


@dataclass(frozen=True)
class Vocabulary:
    """Training word counts (``word``, ``n``), the lexicon indexed by token ID, and corpus totals."""

    counts: DataFrame
    lexicon: pa.Array
    lexicon_counts: np.ndarray
    n_tokens: int
    n_words: int
    n_seen_once: int
    n_clustered: int

    @classmethod
    def of(cls, docs: DataFrame, config: ClusteringConfig) -> Vocabulary:
        occurrences = docs.select(F.explode(_tokens()).alias("word"))
        counts = stage(
            occurrences.groupBy("word").agg(F.count("*").alias("n")), "word-counts"
        )
        is_end = F.col("word") == _END_WORD
        is_clustered = ~is_end & (F.col("n") >= config.min_count)
        word_totals = (
            F.count("*"),
            F.count_if(F.col("n") == 1),
            F.count_if(is_clustered),
        )
        totals = counts.agg(F.sum(F.when(is_end, F.col("n"))), F.sum("n"), *word_totals)
        n_texts, *totals = (total or 0 for total in totals.first())
        top_words = _get_top_words(
            counts.where(is_clustered), max(config.lexicon_size, config.n_leading)
        )
        lexicon = pa.array([_END_WORD, _RARE_WORD, *top_words["word"].to_pylist()])
        return cls(
            counts,
            lexicon,
            np.concatenate([[n_texts, 0], top_words["n"].to_numpy()]),
            *totals,
        )

    def encode(self, docs: DataFrame, held_out: Column) -> DataFrame:
        """Stage each text as token IDs (``tokens``) and ``rare_words``, so later passes need not tokenize it again."""
        lexicon = self.lexicon

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flat_words = batch["words"].flatten()
                lengths = batch["words"].value_lengths().to_numpy()
                texts = RaggedArray(
                    pc.index_in(flat_words, lexicon).fill_null(RARE).to_numpy(), lengths
                )
                is_rare = texts.values == RARE
                lists = [
                    texts.as_lists(pa.array(texts.values)),
                    texts.where(is_rare).as_lists(flat_words.filter(is_rare)),
                ]
                yield pa.record_batch(
                    [batch["doc_id"], batch["held_out"], *lists], names=schema.names
                )

        limit_batch_bytes(docs.sparkSession)
        tokenized = docs.select(
            "doc_id", held_out.alias("held_out"), _tokens().alias("words")
        )
        schema = replace_schema_column(
            tokenized, "words", "tokens array<int>, rare_words array<string>"
        )
        return stage(
            tokenized.mapInArrow(encode_batches, schema).withColumn(
                "row", F.monotonically_increasing_id()
            ),
            "tokens",
        )

    def look_up(
        self, encoded: DataFrame, rare_word_classes: DataFrame, keep_words: bool = False
    ) -> DataFrame:
        """Map each text's ``rare_words`` to the placeholder tokens of their classes and aggregate their counts."""
        placeholder_offset = len(self.lexicon)

        def replace_rare_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = RaggedArray.of(batch["tokens"])
                updates = RaggedArray.of(batch["moves"])
                tokens = texts.values.copy()
                is_rare = texts.values == RARE
                positions = np.repeat(texts.where(is_rare).starts, updates.lengths) + (
                    updates.values >> 32
                )
                tokens[np.flatnonzero(is_rare)[positions]] = placeholder_offset + (
                    updates.values & 0xFFFFFFFF
                )
                other_columns = batch.drop_columns(["tokens", "moves"]).columns
                yield pa.record_batch(
                    [*other_columns, texts.as_lists(pa.array(tokens))],
                    names=schema.names,
                )

        rare_words = encoded.select(
            "row", F.posexplode("rare_words").alias("place", "word")
        )
        known_words = salted_join(
            rare_words, self.counts.join(rare_word_classes, "word", "left"), ["word"]
        )
        packed_update = F.expr(
            f"IF(word_class != {RARE}, shiftleft(bigint(place), 32) + word_class, NULL) AS move"
        )
        agg_exprs = [
            "count(*) AS n_rare",
            "sum(log10(n + 1)) AS rare_log_counts",
            "sum(log10(n)) AS rare_score",
        ]
        # The join spreads a text's words across all partitions, so map-side aggregation would gain little.
        by_text = (
            known_words.select("row", "n", packed_update)
            .repartition("row")
            .groupBy("row")
        )
        rare_stats = by_text.agg(
            F.collect_list("move").alias("moves"), *map(F.expr, agg_exprs)
        )
        joined = (encoded if keep_words else encoded.drop("rare_words")).join(
            rare_stats, "row", "left"
        )
        joined = joined.fillna(0, ["n_rare", "rare_log_counts", "rare_score"])
        joined = joined.withColumn("moves", F.coalesce("moves", F.array()))
        schema = replace_schema_column(
            joined.drop("moves"), "tokens", "tokens array<int>"
        )
        return joined.mapInArrow(replace_rare_tokens, schema)


def _cluster_words(
    vocabulary: Vocabulary, train_texts: DataFrame, config: ClusteringConfig
) -> tuple[np.ndarray, DataFrame]:
    """Return the class of each token ID and the ``word_class`` of each clustered out-of-lexicon ``word``."""
    n_classes = config.n_classes
    n_lexicon = len(vocabulary.lexicon)
    n_leading = min(n_lexicon, FIRST_WORD + config.n_leading)
    n_total = FIRST_WORD + vocabulary.n_clustered
    n_rare_tokens = vocabulary.n_tokens - int(vocabulary.lexicon_counts.sum())
    classes = initialize_classes(train_texts, n_lexicon, n_classes, n_leading)
    rare_word_classes = vocabulary.counts.select(
        "word", F.lit(RARE).alias("word_class")
    ).limit(0)
    for pass_index in range(config.n_passes if n_leading < n_total else 0):
        texts = train_texts
        if pass_index and n_lexicon < n_total:
            texts = stage(
                vocabulary.look_up(train_texts, rare_word_classes, keep_words=True),
                "classed-tokens",
            )
        matrix = bigram_matrix(
            texts, with_placeholder_tokens(classes, n_classes), n_classes
        )
        if n_lexicon < n_total:
            reassigned = exchange_out_of_lexicon(
                texts, classes, matrix, config.min_count, n_rare_tokens
            )
            rare_word_classes = stage(reassigned, "word-classes")
        classes = exchange_in_parallel(texts, classes, matrix, n_leading)
    return classes, rare_word_classes


@dataclass(frozen=True)
class ClassModel:
    """Class assignments for token IDs and out-of-lexicon words, with the class bigram counts from training.

    ``texts`` holds the input to ``fit`` after the rare-word lookup, so scoring it does not repeat the join.
    """

    vocabulary: Vocabulary
    classes: np.ndarray
    spelled_classes: DataFrame
    class_bigrams: np.ndarray
    texts: DataFrame

    @classmethod
    def fit(
        cls, vocabulary: Vocabulary, encoded: DataFrame, config: ClusteringConfig
    ) -> ClassModel:
        """Fit on the encoded texts that are not held out. The vocabulary must be built from those same texts."""
        n_classes = config.n_classes
        classes, rare_word_classes = _cluster_words(
            vocabulary, encoded.where("NOT held_out"), config
        )
        texts = stage(vocabulary.look_up(encoded, rare_word_classes), "classed-tokens")
        bigrams = bigram_matrix(
            texts.where("NOT held_out"),
            with_placeholder_tokens(classes, n_classes),
            n_classes,
        )
        return cls(vocabulary, classes, rare_word_classes, bigrams, texts)

    @property
    def unseen_count(self) -> int:
        """The total pseudo-count for out-of-vocabulary words, estimated from the number of words seen once."""
        return self.vocabulary.n_seen_once + 1

    @property
    def class_counts(self) -> np.ndarray:
        counts = self.class_bigrams.sum(axis=0)
        counts[END] = max(counts[END], 1)
        counts[RARE] += self.unseen_count
        return counts

    @property
    def log_transitions(self) -> np.ndarray:
        smoothed = (
            self.class_bigrams
            + _PRIOR_BIGRAMS * self.class_counts / self.class_counts.sum()
        )
        return np.log10(
            np.maximum(
                smoothed / smoothed.sum(axis=1, keepdims=True), np.finfo(float).tiny
            )
        )

    def _lexicon_sums(self, resolved_texts: DataFrame) -> DataFrame:
        """Sum token statistics per text, excluding the terms that depend on rare-word counts."""
        n_classes = len(self.class_bigrams)
        transitions = self.log_transitions
        classes = with_placeholder_tokens(self.classes, n_classes)
        counts = np.pad(self.vocabulary.lexicon_counts, (0, n_classes))
        emissions = np.log10(
            np.maximum(counts, 1) / np.maximum(self.class_counts[classes], 1)
        )
        log_counts = np.log10(counts + 1)

        def sum_token_stats(texts: RaggedArray) -> list[np.ndarray]:
            tokens = texts.values
            token_classes = classes[texts.values]
            scores = texts.sums(
                transitions[np.roll(token_classes, 1), token_classes]
                + emissions[tokens]
            )
            return [
                texts.lengths,
                texts.sums(counts[tokens] > 0, np.int64),
                texts.sums(log_counts[tokens]),
                scores,
            ]

        stats_schema = "n_tokens long, n_known long, log_counts double, score double"
        return summarize_lists(resolved_texts, "tokens", sum_token_stats, stats_schema)

    def score(self, encoded: DataFrame | None = None) -> DataFrame:
        """Score texts encoded with this model's vocabulary (default: ``self.texts``). See ``score_documents``."""
        n_train = self.vocabulary.n_tokens
        texts = (
            self.texts
            if encoded is None
            else self.vocabulary.look_up(encoded, self.spelled_classes)
        )
        log_total = float(np.log10(n_train + self.vocabulary.n_words + 1))
        scored = self._lexicon_sums(texts).select(
            "doc_id",
            "held_out",
            "n_tokens",
            F.expr("n_known + n_rare AS n_known"),
            F.lit(n_train).cast("long").alias("train_tokens"),
            (
                F.expr("log_counts + rare_log_counts") - F.col("n_tokens") * log_total
            ).alias("base_score"),
            F.expr("score + rare_score AS score"),
        )
        return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def score_documents(
    docs: DataFrame, held_out: Column, config: ClusteringConfig = ClusteringConfig()
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score the full text of every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus one end token), ``n_known``, ``train_tokens``,
    ``base_score`` (the log10 probability under an add-one unigram baseline), the model's log10 probability
    ``score``, and its ``perplexity``. An unknown word has the same probability as a rare word seen once.
    A null or blank text contains only the end token. Duplicate rows are each counted and scored. Frequency ties
    are broken lexicographically. With no training data, the end token and any word each have probability 0.5.
    Null IDs are preserved. Other columns are ignored, and empty input produces empty output.
    """
    held_out = held_out.eqNullSafe(True)
    vocabulary = Vocabulary.of(docs.where(~held_out), config)
    encoded = vocabulary.encode(docs, held_out)
    return ClassModel.fit(vocabulary, encoded, config).score()
