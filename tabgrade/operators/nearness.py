"""Pairs of rows whose values differ by no more than given amounts.

Space is cut into cells, column by column, and only where a cell is crowded. A row on
one side goes to its own cell, one on the other side to every cell within its reach, so
each pair meets in exactly one cell and far rows never meet.

Only the crowded cells are kept between cuts. They are few, one for a thousand rows at
most, so every task gets them all, and rows move once, when the pairs are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import shared_root

CROWD = 1000
WIDTH = 8  # of a cell, in reaches: wide cells have few rows near their borders, which go to both sides
_CELL, _ROWS, _SHARE = "_cell", "_rows", "_share"
_COLUMNS_A_STEP = 2
_ROUNDING = 1.000001  # cells are looked up a little too far, the pairs are then compared exactly


def _deeper(number: Column) -> Column:
    return F.concat(F.col(_CELL), F.array(number))


def near_pairs(left: DataFrame, right: DataFrame, reach: dict[str, float], crowd: int = CROWD) -> DataFrame:
    """Rows of ``left``, each beside every row of ``right`` (as struct ``near``) that
    differs from it by at most ``reach[column]`` in each column of ``reach``. Rows that
    lack one of these values have no pair.

    A cell with more than ``crowd`` rows of ``right`` is cut along the next columns.
    One still crowded after the last column is dealt out in shares, by a hash of the
    row; count equal rows beforehand, since they stay together."""
    shared_root(left.sparkSession)
    # A row's cell is crowded if it has a number of rows. At first all are in one.
    start = [F.array().cast("array<bigint>").alias(_CELL), F.lit(0).cast("bigint").alias(_ROWS)]
    left, right = left.select("*", *start), right.select(F.struct("*").alias("near")).checkpoint().select("near", *start)
    names, crowded = list(reach), F.col(_ROWS).isNotNull()
    for step in range(0, len(names), _COLUMNS_A_STEP):
        for name in names[step:step + _COLUMNS_A_STEP]:
            width, far = WIDTH * reach[name] or 1.0, reach[name] * _ROUNDING
            number = lambda value: F.floor(value / F.lit(width))
            within = F.sequence(number(F.col(name) - far), number(F.col(name) + far))
            right = right.withColumn(_CELL, F.when(crowded, _deeper(number(F.col(f"near.{name}")))).otherwise(F.col(_CELL)))
            left = left.withColumn(_CELL, F.explode(F.when(crowded, F.transform(within, _deeper)).otherwise(F.array(_CELL))))
        cells = right.where(crowded).groupBy(_CELL).agg(F.count("*").alias(_ROWS)).where(F.col(_ROWS) > crowd).checkpoint()
        left, right = (side.drop(_ROWS).join(F.broadcast(cells), _CELL, "left") for side in (left, right))
        if cells.isEmpty():
            break
    shares = F.coalesce(F.ceil(F.col(_ROWS) / crowd), F.lit(1).cast("bigint"))
    left = left.withColumn(_SHARE, F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1)))
    right = right.select("near", _CELL, F.pmod(F.xxhash64("near"), shares).alias(_SHARE))
    pairs = left.join(right, [_CELL, _SHARE])
    for name, far in reach.items():
        pairs = pairs.where(F.abs(F.col(name) - F.col(f"near.{name}")) <= far)
    return pairs.drop(_CELL, _SHARE, _ROWS)
