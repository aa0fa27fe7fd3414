"""Sparse matrices by rows, and their product."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Rows(NamedTuple):
    """A matrix in compressed rows: row i has ``columns`` and ``values`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def row_of(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    @property
    def row_sums(self) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(self.values)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The product with a vector of whole numbers."""
        return self._replace(values=self.values * vector[self.columns]).row_sums


def from_entries(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, size: int) -> Rows:
    """A matrix of ``size`` rows from its entries in any order; equal places are added up."""
    width = int(columns.max(initial=0)) + 1
    places = rows.astype(np.int64) * width + columns
    order = np.argsort(places, kind="stable")
    places = places[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    sums = np.add.reduceat(values[order], first) if len(first) else values[:0]
    starts = np.searchsorted(places[first], np.arange(size + 1) * width)
    return Rows(starts, places[first] % width, sums)


def product(left: Rows, right: Rows) -> Rows:
    """The matrix product, row by row: each entry of a left row adds a multiple of a right row."""
    begin = right.starts[left.columns]
    sizes = right.starts[left.columns + 1] - begin
    ends = np.cumsum(sizes)
    at = np.repeat(begin - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    values = np.repeat(left.values, sizes) * right.values[at]
    return from_entries(np.repeat(left.row_of, sizes), right.columns[at], values, len(left.starts) - 1)
