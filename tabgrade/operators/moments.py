"""Means and covariances of columns, and what follows from them: how far a row lies
from the others, and what its missing values probably are.

Two aggregations over the table give the few numbers needed; all algebra is on
matrices as wide as the list of columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEAST_SHARE = 1e-9  # of a column's variance that earlier columns must leave unexplained


@dataclass(frozen=True)
class Moments:
    """Row count, means and sample covariance (n - 1) of ``columns``."""

    columns: tuple[str, ...]
    n: int
    means: np.ndarray
    covariance: np.ndarray


def moments(rows: DataFrame, columns) -> Moments:
    """Moments of columns without nulls or NaN. Products are taken of distances to the
    mean, so that large values with a small spread lose no digits."""
    first = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in columns]).first()
    if not first["n"]:
        raise ValueError("no complete rows to learn from")
    means = np.array([first[c] for c in columns])
    away = [F.col(c) - F.lit(float(m)) for c, m in zip(columns, means)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = rows.agg(*[F.sum(away[i] * away[j]) for i, j in pairs]).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        covariance[i, j] = covariance[j, i] = value / max(1, first["n"] - 1)
    return Moments(tuple(columns), first["n"], means, covariance)


def _spread(known: Moments) -> np.ndarray:
    """Standard deviations; a spread that is only rounding counts as none."""
    spread = np.sqrt(np.diag(known.covariance))
    return np.where(spread > 1e-12 * np.maximum(1, np.abs(known.means)), spread, 0)


def independent_columns(known: Moments) -> list[int]:
    """Columns that vary and aren't linear functions of columns before them."""
    spread, chosen = _spread(known), []
    for i in np.flatnonzero(spread):
        correlation = known.covariance / np.outer(np.where(spread > 0, spread, 1), np.where(spread > 0, spread, 1))
        before = correlation[np.ix_(chosen, chosen)]
        left = 1 - correlation[i, chosen] @ np.linalg.solve(before, correlation[chosen, i]) if chosen else 1
        if left > _LEAST_SHARE:
            chosen.append(int(i))
    return chosen


def mahalanobis(known: Moments) -> Column:
    """Distance of a row from the means, in which columns that vary together count once
    and units don't matter. Columns that add nothing are left out."""
    chosen = independent_columns(known)
    if not chosen:
        return F.lit(0.0)
    spread = _spread(known)[chosen]
    correlation = known.covariance[np.ix_(chosen, chosen)] / np.outer(spread, spread)
    weights = np.linalg.inv(np.linalg.cholesky(correlation))
    scaled = [(F.col(known.columns[i]) - F.lit(float(known.means[i]))) / F.lit(float(s)) for i, s in zip(chosen, spread)]
    total = F.lit(0.0)
    for k, row in enumerate(weights):
        part = F.lit(0.0)
        for weight, value in zip(row[:k + 1], scaled):
            part = part + F.lit(float(weight)) * value
        total = total + part * part
    return F.sqrt(total)


def _gap_weights(known: Moments, present: np.ndarray) -> np.ndarray:
    """Least-squares weights of the present columns (rows) for each column, in
    standard deviations."""
    spread = _spread(known)
    scale = np.where(spread > 0, spread, 1)
    correlation = known.covariance / np.outer(scale, scale)
    used = np.flatnonzero(present & (spread > 0))
    weights = np.zeros_like(correlation)
    if len(used):
        weights[used] = np.linalg.lstsq(correlation[np.ix_(used, used)], correlation[used], rcond=1e-9)[0]
    return weights / scale[:, None] * spread


def fill_gaps(rows: DataFrame, known: Moments) -> DataFrame:
    """``rows`` with each null or NaN among the columns replaced by its least-squares
    prediction from those that the row has, or by the mean if it has none that varies."""
    columns = list(known.columns)

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_gaps: dict[bytes, np.ndarray] = {}
        for frame in frames:
            values = frame[columns].to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(values)
            away = np.where(present, values - known.means, 0)
            patterns, which = np.unique(present, axis=0, return_inverse=True)
            for k, pattern in enumerate(patterns):
                weights = by_gaps.setdefault(pattern.tobytes(), _gap_weights(known, pattern))
                at = np.flatnonzero(which.ravel() == k)
                for gap in np.flatnonzero(~pattern):
                    filled = np.full(len(at), known.means[gap])
                    for i in np.flatnonzero(pattern):  # in a fixed order, so that equal rows get equal values
                        filled += away[at, i] * weights[i, gap]
                    values[at, gap] = filled
            yield frame.assign(**dict(zip(columns, values.T)))

    return rows.mapInPandas(fill, rows.schema)
