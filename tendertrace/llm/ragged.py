"""Ragged arrays: batches of numeric lists stored as two flat arrays for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tendertrace.llm.tables import limit_batch_bytes

_VALUES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored as concatenated ``values`` and per-list ``lengths``."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, which must not contain nulls."""
        return cls(
            lists.flatten().to_numpy(),
            lists.value_lengths().to_numpy().astype(np.int64),
        )

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def as_lists(self, values: pa.Array) -> pa.Array:
        """Wrap ``values`` in an Arrow list array with this array's list lengths."""
        return pa.ListArray.from_arrays(
            np.append(self.starts, len(values)).astype(np.int32), values
        )

    def sums(self, per_value: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Compute per-list sums of an array with one entry or row per value. Empty lists sum to zero."""
        totals = np.zeros(
            (len(self.lengths), *per_value.shape[1:]), dtype or per_value.dtype
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.starts[non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list using a boolean mask over ``values``."""
        return RaggedArray(self.values[mask], self.sums(mask, np.int64))

    def runs(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Return one list per slice of ``values``. Slices may overlap."""
        shifts = starts - (np.cumsum(lengths) - lengths)
        return RaggedArray(
            self.values[np.arange(lengths.sum()) + np.repeat(shifts, lengths)], lengths
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        return self.runs(self.starts[indices], self.lengths[indices])

    def parts(self, most: int, overlap: int) -> tuple[RaggedArray, np.ndarray]:
        """Split each list evenly into chunks of up to ``most`` values, each extended by the next ``overlap`` values.

        Returns the chunks and the index of each list's first chunk.
        """
        n_chunks = np.maximum(-(-self.lengths // most), 1)
        chunk_offsets = np.cumsum(n_chunks) - n_chunks
        list_index = np.repeat(np.arange(len(n_chunks)), n_chunks)
        chunk_index = np.arange(len(list_index)) - chunk_offsets[list_index]
        length = self.lengths[list_index]
        start = chunk_index * length // n_chunks[list_index]
        end = np.minimum(
            (chunk_index + 1) * length // n_chunks[list_index] + overlap, length
        )
        return self.runs(self.starts[list_index] + start, end - start), chunk_offsets

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate each list. Values must be integers in [0, 2 ** 32)."""
        keys = np.sort(
            np.repeat(np.arange(len(self.lengths)), self.lengths) << 32 | self.values
        )
        return RaggedArray(keys & 0xFFFFFFFF, self.lengths).where(
            np.diff(keys, prepend=-1) > 0
        )

    def pieces(self, batch_size: int = _VALUES_PER_BATCH) -> Iterator[RaggedArray]:
        """Yield consecutive batches of whole lists, each with fewer than ``batch_size`` values before its last list."""
        starts = self.starts
        split_indices = np.flatnonzero(np.diff(starts // batch_size)) + 1
        return map(
            RaggedArray,
            np.split(self.values, starts[split_indices]),
            np.split(self.lengths, split_indices),
        )


def replace_schema_column(df: DataFrame, column: str, schema: str) -> StructType:
    """Return the schema of ``df`` with ``column`` dropped and the fields of ``schema`` appended."""
    return StructType([*df.drop(column).schema, *StructType.fromDDL(schema)])


def summarize_lists(
    df: DataFrame,
    column: str,
    summarize: Callable[[RaggedArray], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Replace an array column with the columns in ``schema``, computed by ``summarize`` in small batches."""
    output_schema = replace_schema_column(df, column, schema)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = map(
                summarize, RaggedArray.of(batch[column]).pieces(_VALUES_PER_BATCH)
            )
            summary_columns = [
                pa.array(np.concatenate(parts)) for parts in zip(*summaries)
            ]
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *summary_columns],
                names=output_schema.names,
            )

    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(summarize_batches, output_schema)
