"""Sparse matrices of counts in compressed rows, and their product, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Row ``i`` holds ``values[starts[i]:starts[i + 1]]`` in the columns ``columns`` at the same
    places, in ascending order."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, sizes: np.ndarray) -> SparseRows:
        """Items that follow each other, of the given sizes, against the places they take."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64), int(starts[-1]))

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return SparseRows(np.concatenate([[0], np.cumsum(counts)]), self.row_numbers()[order], self.values[order],
                          len(self.starts) - 1)

    def row_numbers(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def __matmul__(self, other: SparseRows) -> SparseRows:
        """The product, row by row: each value of a row of this matrix brings in the row of
        ``other`` that its column names, and what meets in a column is summed."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        place = np.repeat(other.starts[self.columns] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        rows, columns = np.repeat(self.row_numbers(), sizes), other.columns[place]
        values = np.repeat(self.values, sizes) * other.values[place]
        key = rows * other.width + columns
        if (key[1:] < key[:-1]).any():
            order = np.argsort(key, kind="stable")
            key, values = key[order], values[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        key, sums = key[first], np.add.reduceat(values, first) if len(first) else values
        starts = np.searchsorted(key, np.arange(len(self.starts)) * other.width)
        return SparseRows(starts, key % max(other.width, 1), sums, other.width)
