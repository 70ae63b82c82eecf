"""Totals over everything that comes earlier in an order, for groups of any size.

A window puts each of its groups into one task. Here the order itself is spread
over tasks: rows are sorted into ranges, each range adds up its own rows, and only
one row per range and group is needed to add what came in earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import shared_root

_RANGE = "_range"


def totals_before(rows: DataFrame, by, order, sums=(), lasts=(), lows=()) -> DataFrame:
    """``rows`` with, for each column of ``sums``, ``before_<column>``: its sum over
    the rows of the same group (``by``) that come earlier in ``order``; for each
    column of ``lasts`` the last value there that is not null, or null; and for each of
    ``lows`` the least value there, or null. Sums over no rows are 0. ``order`` must tell the rows of a group apart, or they come in any
    order. The sorted rows are checkpointed, since ranges are drawn anew each time."""
    shared_root(rows.sparkSession)
    keys, group = [*by, *order], [_RANGE, *by]
    sorted_rows = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn(_RANGE, F.spark_partition_id()).checkpoint())
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    last = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order)))
    per_range = sorted_rows.groupBy(*group).agg(*[F.sum(c).alias(c) for c in sums], *[last(c).alias(c) for c in lasts],
                                                  *[F.min(c).alias(c) for c in lows])
    ranges = earlier(Window.partitionBy(*by).orderBy(_RANGE))
    offsets = per_range.select(*group, *[F.sum(c).over(ranges).alias(f"offset_{c}") for c in sums],
                               *[F.last(c, ignorenulls=True).over(ranges).alias(f"offset_{c}") for c in lasts],
                               *[F.min(c).over(ranges).alias(f"offset_{c}") for c in lows])
    within = earlier(Window.partitionBy(*group).orderBy(*order))
    here = sorted_rows.select("*", *[F.sum(c).over(within).alias(f"before_{c}") for c in sums],
                              *[F.last(c, ignorenulls=True).over(within).alias(f"before_{c}") for c in lasts],
                              *[F.min(c).over(within).alias(f"before_{c}") for c in lows])
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group]
    zero = F.lit(0)
    return here.alias("a").join(offsets.alias("b"), same).select(
        *[F.col(f"a.{c}") for c in rows.columns],
        *[(F.coalesce(f"before_{c}", zero) + F.coalesce(f"offset_{c}", zero)).alias(f"before_{c}") for c in sums],
        *[F.coalesce(f"before_{c}", f"offset_{c}").alias(f"before_{c}") for c in lasts],
        *[F.least(f"before_{c}", f"offset_{c}").alias(f"before_{c}") for c in lows])


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``number`` in an order, from 0. Equal rows get numbers too,
    in any order among themselves."""
    counted = totals_before(rows.withColumn("one", F.lit(1)), (), order, sums=["one"])
    return counted.select(*rows.columns, F.col("before_one").cast("long").alias("number"))
