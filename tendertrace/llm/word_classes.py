"""Exchange clustering: assign each word to the class that maximizes a class bigram model's likelihood.

Texts are lists of frequency-ranked token ids, each list terminated by ``END``. Spark counts bigrams
across all texts. The most frequent words are reassigned sequentially until convergence, since moving
several at once would make the classes oscillate. All other words are then reassigned in parallel
tasks, each using the class counts from the start of the pass.

An out-of-lexicon word is stored as a string in its text's ``rare_words``, and its class is kept in a table. Its token
is ``RARE`` or, once reassigned, the placeholder token for its new class. See ``with_placeholder_tokens``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.ragged import RaggedArray
from tendertrace.llm.tables import limit_batch_bytes

# Reserved tokens whose class ids equal their token ids. END also precedes the first word of a text.
END, RARE = 0, 1
FIRST_WORD = 2

_MAX_SWEEPS = 20
_WORDS_PER_GROUP = 128
_OCCURRENCES_PER_GROUP = 1 << 13
_GROUPS_PER_PARTITION = 8

Cells = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]


def with_placeholder_tokens(classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Extend the token-to-class mapping with one placeholder token per class for its out-of-lexicon words."""
    return np.append(classes, np.arange(n_classes))


def _partial_counts(texts_df: DataFrame, get_cells: Cells, n_cells: int) -> DataFrame:
    """Pre-aggregate bigram counts into the cells returned by ``get_cells``, with one row per ``cell`` and task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            for chunk in RaggedArray.of(batch["tokens"]).pieces():
                tokens = chunk.values.astype(np.int64)
                for cells in get_cells(np.roll(tokens, 1), tokens):
                    np.add.at(counts, cells, 1)
        cells = np.flatnonzero(counts)
        yield from pa.table({"cell": cells, "n": counts[cells]}).to_batches(1 << 16)

    return texts_df.select("tokens").mapInArrow(count_partition, "cell long, n long")


def bigram_matrix(
    texts_df: DataFrame, token_to_group: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the bigrams for each ordered pair of token groups across all texts."""
    partial_counts_df = _partial_counts(
        texts_df,
        lambda left, right: [token_to_group[left] * n_groups + token_to_group[right]],
        n_groups**2,
    )
    totals = partial_counts_df.groupBy("cell").sum("n").toArrow()
    matrix = np.zeros((n_groups, n_groups))
    matrix.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return matrix


def _nlogn_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in n log n when ``increments`` is added to ``counts``."""
    return (counts + increments) * np.log(
        np.maximum(counts + increments, 1)
    ) - counts * np.log(np.maximum(counts, 1))


def _incoming_nlogn_delta(
    class_bigrams: np.ndarray,
    current_classes: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the n log n change in each class's incoming bigrams if a word joins it. Only preceding classes count."""
    word_idx, source_class = np.nonzero(left_counts)
    increments = left_counts[word_idx, source_class]
    is_current_class = source_class == current_classes[word_idx]
    counts_without_word = class_bigrams[source_class]
    counts_without_word[is_current_class] -= right_counts[word_idx[is_current_class]]
    counts_without_word[np.arange(len(word_idx)), current_classes[word_idx]] -= (
        increments + is_current_class * self_counts[word_idx]
    )
    return RaggedArray(source_class, np.count_nonzero(left_counts, axis=1)).sums(
        _nlogn_delta(counts_without_word, increments[:, None])
    )


def best_classes(
    class_bigrams: np.ndarray,
    current_classes: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return each word's maximum-likelihood class with all other words fixed. Ties go to the lowest class id.

    ``left_counts`` and ``right_counts`` count each word's neighbours by class, excluding itself. ``self_counts`` is
    how often it follows itself. ``class_bigrams`` holds the class bigram counts under ``current_classes``.
    """
    membership = np.eye(len(class_bigrams))[current_classes]
    word_counts = (right_counts.sum(axis=1) + self_counts)[:, None]
    class_counts = class_bigrams.sum(axis=1) - word_counts * membership
    intra_class_counts = (
        class_bigrams.diagonal()
        - (left_counts + right_counts + self_counts[:, None]) * membership
    )
    gains = (
        _incoming_nlogn_delta(
            class_bigrams, current_classes, left_counts, right_counts, self_counts
        )
        + _incoming_nlogn_delta(
            class_bigrams.T, current_classes, right_counts, left_counts, self_counts
        )
        + _nlogn_delta(
            intra_class_counts, left_counts + right_counts + self_counts[:, None]
        )
        - _nlogn_delta(intra_class_counts, left_counts)
        - _nlogn_delta(intra_class_counts, right_counts)
        - 2 * _nlogn_delta(class_counts, word_counts)
    )
    gains[:, END] = -np.inf
    return gains.argmax(axis=1)


def exchange_sequentially(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster the tokens of a small bigram matrix, moving one word at a time until convergence or the sweep limit."""
    initial_classes = FIRST_WORD + np.arange(len(bigrams) - FIRST_WORD) % (
        n_classes - FIRST_WORD
    )
    classes = np.concatenate([[END, RARE], initial_classes])
    self_counts = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_counts)
    membership = np.eye(n_classes)[classes]
    class_bigrams = membership.T @ bigrams @ membership
    for _ in range(_MAX_SWEEPS):
        previous_classes = classes.copy()
        for word in range(FIRST_WORD, len(bigrams)):
            left_counts, right_counts = (
                np.bincount(classes, counts, n_classes)
                for counts in (off_diagonal[:, word], off_diagonal[word])
            )
            new_class = best_classes(
                class_bigrams,
                classes[[word]],
                left_counts[None],
                right_counts[None],
                self_counts[[word]],
            )[0]
            for class_id, sign in ((classes[word], -1), (new_class, 1)):
                class_bigrams[:, class_id] += sign * left_counts
                class_bigrams[class_id, :] += sign * right_counts
                class_bigrams[class_id, class_id] += sign * self_counts[word]
            classes[word] = new_class
        if (classes == previous_classes).all():
            break
    return classes


def exchange_in_parallel(
    texts_df: DataFrame,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    first_movable: int,
) -> np.ndarray:
    """Run one parallel exchange pass over token ids from ``first_movable`` onward and return the updated classes."""
    n_classes = len(class_bigrams)
    token_to_class = with_placeholder_tokens(classes, n_classes)
    width = 2 * n_classes + 1

    def get_context_cells(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        is_distinct = left != right
        left_context_cells = right * width + np.where(
            is_distinct, token_to_class[left], width - 1
        )
        return [
            left_context_cells,
            (left * width + n_classes + token_to_class[right])[is_distinct],
        ]

    def reassign_group(cells: pd.DataFrame) -> pd.DataFrame:
        tokens, row_idx = np.unique(cells.cell // width, return_inverse=True)
        context_counts = np.zeros((len(tokens), width))
        context_counts[row_idx, cells.cell % width] = cells.n
        new_classes = best_classes(
            class_bigrams,
            classes[tokens],
            *np.hsplit(context_counts[:, :-1], 2),
            context_counts[:, -1],
        )
        return pd.DataFrame({"token": tokens, "best": new_classes})

    assignments = (
        _partial_counts(texts_df, get_context_cells, len(token_to_class) * width)
        .where(F.col("cell").between(first_movable * width, len(classes) * width - 1))
        .withColumn(
            "group",
            F.expr(f"cell DIV {width} % {len(classes) // _WORDS_PER_GROUP + 1}"),
        )
        .repartition("group")
        .groupBy("group", "cell")
        .agg(F.sum("n").alias("n"))
        .groupBy("group")
        .applyInPandas(reassign_group, "token long, best long")
        .toArrow()
    )
    updated_classes = classes.copy()
    updated_classes[assignments["token"].to_numpy()] = assignments["best"].to_numpy()
    return updated_classes


def exchange_out_of_lexicon(
    texts_df: DataFrame,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    min_count: int,
    n_occurrences: int,
) -> DataFrame:
    """Assign a ``word_class`` to each out-of-lexicon ``word`` seen at least ``min_count`` times, in one exchange pass.

    ``n_occurrences`` is the total count of out-of-lexicon words in the texts, and sets the number of hash buckets.
    """
    n_classes = len(class_bigrams)
    token_to_class = with_placeholder_tokens(classes, n_classes)
    # A context holds the classes of a word and its two neighbours. A sentinel marks a neighbour that is the same word.
    self_sentinel = n_classes
    shape = (n_classes, n_classes + 1, n_classes + 1)

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, rare_words = (
                batch["tokens"].flatten().to_numpy().copy(),
                batch["rare_words"].flatten(),
            )
            token_classes = token_to_class[tokens]
            rare_idx = np.flatnonzero((tokens == RARE) | (tokens >= len(classes)))
            tokens[rare_idx] = (
                len(classes) + rare_words.dictionary_encode().indices.to_numpy()
            )
            neighbour_classes = (
                np.where(
                    tokens[idx] == tokens[rare_idx], self_sentinel, token_classes[idx]
                )
                for idx in (rare_idx - 1, rare_idx + 1)
            )
            yield pa.record_batch(
                {
                    "word": rare_words,
                    "context": np.ravel_multi_index(
                        (token_classes[rare_idx], *neighbour_classes), shape
                    ),
                }
            )

    def reassign_group(group: pa.Table) -> pa.Table:
        encoded_words = group["word"].combine_chunks().dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        is_movable = np.bincount(word_ids) >= min_count
        word_idx = (np.cumsum(is_movable) - 1)[word_ids[is_movable[word_ids]]]
        n_words = is_movable.sum()
        word_classes, left_classes, right_classes = np.unravel_index(
            group["context"].to_numpy()[is_movable[word_ids]], shape
        )
        current_classes, (left_counts, right_counts) = np.zeros(
            n_words, np.int64
        ), np.zeros((2, n_words, n_classes + 1))
        current_classes[word_idx] = word_classes
        np.add.at(left_counts, (word_idx, left_classes), 1.0)
        np.add.at(right_counts, (word_idx, right_classes), 1.0)
        new_classes = best_classes(
            class_bigrams,
            current_classes,
            left_counts[:, :self_sentinel],
            right_counts[:, :self_sentinel],
            left_counts[:, self_sentinel],
        )
        return pa.table(
            {
                "word": encoded_words.dictionary.filter(is_movable),
                "word_class": new_classes,
            }
        )

    limit_batch_bytes(texts_df.sparkSession)
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(
        n_occurrences // _OCCURRENCES_PER_GROUP, n_partitions * _GROUPS_PER_PARTITION
    )
    return (
        texts_df.select("tokens", "rare_words")
        .mapInArrow(extract_contexts, "word string, context long")
        .withColumn("group", F.pmod(F.xxhash64("word"), F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(reassign_group, "word string, word_class long")
    )


def initialize_classes(
    texts_df: DataFrame, n_tokens: int, n_classes: int, n_frequent: int
) -> np.ndarray:
    """Return each token's class, clustering the first ``n_frequent`` sequentially and leaving the rest in ``RARE``."""
    token_ids = np.arange(n_tokens)
    classes = np.full(n_tokens, RARE)
    frequent_bigrams = bigram_matrix(
        texts_df, np.where(token_ids < n_frequent, token_ids, RARE), n_frequent
    )
    classes[:n_frequent] = exchange_sequentially(frequent_bigrams, n_classes)
    return classes
