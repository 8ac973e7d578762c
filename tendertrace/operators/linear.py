"""Solve a sparse linear system without collecting the matrix to the driver."""

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWNS_PER_TASK = 1024

_TOLERANCE = 1e-13
_ANDERSON_HISTORY_SIZE = 50
_MAX_ITERATIONS = 10_000


def _block_jacobi_step(
    entries: DataFrame, rhs: np.ndarray, estimate: np.ndarray
) -> np.ndarray:
    """Solve each block of consecutive equations for its own unknowns, holding the others fixed at ``estimate``."""
    block_size = UNKNOWNS_PER_TASK

    def solve_block(block_entries: pd.DataFrame) -> pd.DataFrame:
        row, column, value = (
            block_entries[name].to_numpy() for name in ("row", "column", "value")
        )
        offset = row[0] // block_size * block_size
        block_rhs = rhs[offset : offset + block_size].copy()
        in_block = column // block_size == row // block_size
        np.subtract.at(
            block_rhs,
            row[~in_block] - offset,
            value[~in_block, None] * estimate[column[~in_block]],
        )
        block = np.zeros((len(block_rhs), len(block_rhs)))
        np.add.at(
            block, (row[in_block] - offset, column[in_block] - offset), value[in_block]
        )
        return pd.DataFrame(
            {"first": [offset], "solution": [np.linalg.solve(block, block_rhs).ravel()]}
        )

    blocks = entries.groupBy(F.expr(f"row DIV {block_size} AS block"))
    solutions = (
        blocks.applyInPandas(solve_block, "first long, solution array<double>")
        .toArrow()
        .sort_by("first")
    )
    return (
        solutions["solution"].combine_chunks().flatten().to_numpy().reshape(rhs.shape)
    )


def solve_sparse(entries: DataFrame, rhs: np.ndarray) -> np.ndarray:
    """Solve A X = ``rhs`` for a diagonally dominant A in zero-based COO format (``row``, ``column``, ``value``).

    Runs block Jacobi iterations with Anderson acceleration until convergence. Only vectors are collected
    to the driver. Convergence is fast when coupled unknowns have nearby indices.
    """
    estimate = _block_jacobi_step(entries, rhs, np.zeros_like(rhs))
    scale = np.abs(estimate).max(axis=0, initial=np.finfo(float).tiny)
    iterates = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    residuals = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        updated = _block_jacobi_step(entries, rhs, estimate)
        if (
            np.abs(updated - estimate)
            <= _TOLERANCE * np.abs(updated).max(axis=0, initial=0)
        ).all():
            return updated
        iterates.append(updated.ravel())
        residuals.append(((updated - estimate) / scale).ravel())
        weights = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=1e-15
        )[0]
        estimate = updated - (weights @ np.diff(iterates, axis=0)).reshape(
            updated.shape
        )
    raise ArithmeticError(f"the system did not converge in {_MAX_ITERATIONS} sweeps")
