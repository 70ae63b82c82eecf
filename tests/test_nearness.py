"""Pairs within reach, against all pairs of small made-up tables."""

import math
import random
from pathlib import Path

import pytest

from tabgrade.operators.nearness import near_pairs


@pytest.mark.parametrize("crowd", [5, 1000])
def test_pairs_equal_all_pairs_also_in_crowded_cells(spark, crowd):
    """Half of the points crowd together; some lie just within reach, lack a value or are infinite."""
    rng = random.Random(crowd)
    point = lambda: tuple(round(rng.gauss(0, 0.2 if rng.random() < 0.5 else 4), 1) for _ in range(3))
    odd = [(None, 0.0, 0.0), (math.nan, 0.0, 0.0), (0.0, 0.0, math.inf), (-0.0, 0.5, 0.0), (1e15, 0.0, 0.0)]
    left, right = ([(i, *p, 7.0) for i, p in enumerate([point() for _ in range(150)] + odd)] for _ in range(2))
    reach = {"x": 0.5, "y": 0.25, "z": 1.0, "same": 0.0}
    schema = "id long, x double, y double, z double, same double"
    found = near_pairs(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), reach, crowd)
    near = lambda a, b: all(p is not None and q is not None and abs(p - q) <= far for p, q, far in zip(a[1:], b[1:], reach.values()))
    assert sorted((r.id, r.near.id) for r in found.collect()) == sorted((a[0], b[0]) for a in left for b in right if near(a, b))


def test_no_rows_no_pairs(spark):
    table = spark.createDataFrame([(1.0,)], "x double")
    assert near_pairs(table, table.limit(0), {"x": 1.0}).isEmpty()
    assert near_pairs(table.limit(0), table, {"x": 1.0}).isEmpty()


def test_rows_are_not_stored_once_for_each_cell_nearby(spark):
    """All points crowd together in six columns, so each is near many cells."""
    rng = random.Random(4)
    names = "abcdef"
    points = spark.createDataFrame([tuple(rng.gauss(0, 1) for _ in names) for _ in range(2000)], ", ".join(f"{c} double" for c in names)).coalesce(2)
    stored = lambda: sum(p.stat().st_size for p in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("part-*"))
    points.checkpoint()
    once = stored()
    points.checkpoint()
    once, before = stored() - once, stored()
    near_pairs(points, points, dict.fromkeys(names, 0.25), crowd=5)
    assert stored() - before < 4 * once
