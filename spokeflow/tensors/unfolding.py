"""Task-local Gram matrix operations on a sparse matrix.

The matrix is a chunk of the tensor's unfolding along a station axis. It has one row per station and one
column per (time, opposite station) pair, and is stored as three parallel arrays in COO format.
"""

from typing import NamedTuple

import numpy as np

# Columns with a density above this threshold are multiplied as dense vectors.
_DENSITY_THRESHOLD = 1 / 16


class Unfolding(NamedTuple):
    """A sparse COO matrix M with ``size`` rows, whose ``values`` are indexed by ``rows`` and ``columns``."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def _split(self, max_entries: float) -> tuple["Unfolding", "Unfolding"]:
        """Split into columns with at most ``max_entries`` entries and the rest, each sorted by column and reindexed."""
        order = np.argsort(self.columns, kind="stable")
        entry_counts = np.unique(self.columns[order], return_counts=True)[1]

        def select_columns(mask: np.ndarray) -> Unfolding:
            indices = order[np.repeat(mask, entry_counts)]
            columns = np.repeat(np.arange(mask.sum()), entry_counts[mask])
            return Unfolding(
                self.size,
                self.rows[indices].astype(np.intp),
                columns,
                self.values[indices],
            )

        return select_columns(entry_counts <= max_entries), select_columns(
            entry_counts > max_entries
        )

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix ``M @ M.T``."""
        sparse_part, dense_part = self._split(self.size * _DENSITY_THRESHOLD)
        dense_matrix = np.zeros((dense_part.columns.max(initial=0) + 1, self.size))
        dense_matrix[dense_part.columns, dense_part.rows] = dense_part.values

        half_gram = np.zeros(self.size**2)
        columns = np.append(sparse_part.columns, -1)
        indices = np.arange(len(sparse_part.columns))
        offset = 0
        while len(indices):
            flat_indices = (
                sparse_part.rows[indices] * self.size
                + sparse_part.rows[indices + offset]
            )
            np.add.at(
                half_gram,
                flat_indices,
                sparse_part.values[indices]
                * sparse_part.values[indices + offset]
                * (1 if offset else 0.5),
            )
            offset += 1
            indices = indices[columns[indices + offset] == columns[indices]]
        half_gram = half_gram.reshape(self.size, self.size)
        return dense_matrix.T @ dense_matrix + half_gram + half_gram.T

    def gram_times(self, vectors: np.ndarray) -> np.ndarray:
        """Compute ``vectors @ M @ M.T`` without materializing ``M @ M.T``."""
        single_entry, multi_entry = self._split(1)
        # Single-entry columns only contribute to the diagonal, which is computed once for all vectors.
        products = vectors * np.bincount(
            single_entry.rows, single_entry.values**2, self.size
        )
        for vector, product in zip(vectors, products):
            column_weights = np.bincount(
                multi_entry.columns, multi_entry.values * vector[multi_entry.rows]
            )
            product += np.bincount(
                multi_entry.rows,
                multi_entry.values * column_weights[multi_entry.columns],
                self.size,
            )
        return products
