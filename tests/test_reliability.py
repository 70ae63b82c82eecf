"""Intervals, corrected confidence, distances and filled gaps against plain numpy."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabgrade.operators.moments import fill_gaps, independent_columns, mahalanobis, moments
from tabgrade.plans.reliability import bootstrap_intervals, recalibrated
from tabgrade.plans.scoring import outliers, score_incomplete_requests
from tabgrade.schema import MEASUREMENTS

SCORES = "model_name string, model_version int, sample_id long, label int, prediction double"


def test_intervals_equal_drawing_samples(spark):
    """Made-up scores, some samples scored several times, against drawing sample ids."""
    rng = random.Random(5)
    rows = []
    for sample in range(150):
        label = rng.choice([5, 5, 6, 7])
        rows += [("m", 1, sample, label, float(label if rng.random() < 0.7 else 5)) for _ in range(rng.choice([1, 1, 4]))]
    rows += [("sure", 2, i, 5, 5.0) for i in range(9)]
    table = spark.createDataFrame(rows, SCORES)
    got = {r.model_name: r for r in bootstrap_intervals(table).collect()}
    assert tuple(got["sure"])[2:] == (9, 1, 1, 1, 1, 1, 1)
    assert got == {r.model_name: r for r in bootstrap_intervals(table.repartition(5).orderBy(F.rand(1))).collect()}
    right = defaultdict(list)
    for _, _, sample, label, prediction in rows[:-9]:
        right[sample].append(label == prediction)
    draw = np.random.default_rng(0)
    sums, sizes = (np.array([f(right[i]) for i in range(150)]) for f in (sum, len))
    picks = draw.integers(0, 150, (20_000, 150))
    low, high = np.quantile(sums[picks].sum(axis=1) / sizes[picks].sum(axis=1), [0.025, 0.975])
    r = got["m"]
    assert r.rows == len(rows) - 9 and r.accuracy == pytest.approx(sums.sum() / sizes.sum())
    assert abs(r.accuracy_low - low) < (high - low) / 10 and abs(r.accuracy_high - high) < (high - low) / 10
    assert r.f1_low < r.f1 < r.f1_high


def test_corrected_confidence_rises_and_fits(spark):
    """Made-up scores of an overconfident version and one without labels."""
    rng = random.Random(2)
    rows = [(i, "m", 1, None if i % 7 == 0 else 5, 5.0 if rng.random() < c * 0.6 else 6.0, c) for i in range(2000) for c in [round(rng.random(), 2)]]
    rows += [(5000, "new", 1, None, 5.0, 0.8), (5001, "m", 1, None, 5.0, 2.0)]
    got = recalibrated(spark.createDataFrame(rows, "score_id long, model_name string, model_version int, label int, prediction double, confidence double")).collect()
    found = {r.score_id: r for r in got}
    assert len(got) == len(rows) and found[5000].calibrated is None
    ordered = [r.calibrated for r in sorted(got, key=lambda r: r.confidence) if r.model_name == "m"]
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:])) and found[5001].calibrated == max(ordered)
    labelled = [(found[i].calibrated, prediction == label) for i, name, _, label, prediction, _ in rows if label]
    assert np.mean([c for c, _ in labelled]) == pytest.approx(np.mean([right for _, right in labelled]))
    assert found[next(i for i, *_, c in rows if c == 0.9)].calibrated < 0.7


COLUMNS = ("a", "twice_a", "b", "same", "c")


@pytest.fixture(scope="module")
def measured(spark):
    """Made-up measurements: one is twice another, one never varies, one has a large mean."""
    draw = np.random.default_rng(3)
    a, b = draw.normal(3, 2, 400), draw.normal(0, 1e-3, 400)
    values = np.column_stack([a, 2 * a + 1, b, np.full(400, 0.1), 1e6 + a + draw.normal(0, 1, 400)])
    return values, spark.createDataFrame(values.tolist(), ", ".join(f"{c} double" for c in COLUMNS))


def test_distance_equals_numpy(measured):
    values, rows = measured
    known = moments(rows, COLUMNS)
    assert independent_columns(known) == [0, 2, 4]
    used = values[:, [0, 2, 4]]
    away = used - used.mean(axis=0)
    want = np.sqrt(np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(used.T)), away))
    got = [r[0] for r in rows.select(mahalanobis(known)).collect()]
    assert np.allclose(got, want)
    assert [r[0] for r in rows.limit(1).select(mahalanobis(moments(rows.limit(1), COLUMNS))).collect()] == [0]


def test_gaps_get_what_a_regression_predicts(spark, measured):
    values, rows = measured
    known = moments(rows, COLUMNS)
    gaps = [(1.0, None, None, 0.1, 1e6), (None, None, None, 7.0, None), (None, float("nan"), 0.001, None, 1e6 + 4)]
    got = np.array([tuple(r) for r in fill_gaps(spark.createDataFrame(gaps, rows.schema), known).collect()])
    fit = lambda given, wanted: np.linalg.lstsq(np.column_stack([np.ones(400), values[:, given] - values[:, given].mean(axis=0)]), values[:, wanted], rcond=None)[0]
    predict = lambda given, wanted, row: fit(given, wanted) @ [1, *(np.array(row) - values[:, given].mean(axis=0))]
    assert got[0][[0, 3, 4]].tolist() == [1.0, 0.1, 1e6] and got[0][1] == pytest.approx(3)
    assert got[0][2] == pytest.approx(predict([0, 4], 2, [1.0, 1e6]), abs=1e-7)
    assert got[1] == pytest.approx([*values[:, :3].mean(axis=0), 7.0, values[:, 4].mean()])
    assert got[2][0] == pytest.approx(predict([2, 4], 0, [0.001, 1e6 + 4]), rel=1e-5) and got[2][3] == pytest.approx(0.1)


def test_unusual_means_fewer_than_one_in_a_hundred_as_far(spark):
    draw = np.random.default_rng(4)
    table = lambda n, spread: spark.createDataFrame(
        [(i, *row) for i, row in enumerate(draw.normal(0, spread, (n, len(MEASUREMENTS))).tolist())],
        "request_id long, " + ", ".join(f"{m} double" for m in MEASUREMENTS))
    train, requests = table(250, 1), table(200, 1.6)
    far = [r[0] for r in train.select(mahalanobis(moments(train, MEASUREMENTS))).collect()]
    got = outliers(requests, train).collect()
    assert all(r.unusual == (sum(f >= r.distance for f in far) < 2.5) for r in got)
    assert 0 < sum(r.unusual for r in got) < 200


def test_incomplete_requests_are_scored_once_per_gap(spark, odd):
    gap = lambda v: v is None or v != v
    given = {r.request_id: r for r in spark.read.parquet(f"{odd}/pending_samples.parquet").collect()}
    want = {(i, m) for i, r in given.items() for m in MEASUREMENTS if gap(r[m])}
    got = score_incomplete_requests(spark, odd).collect()
    assert len(got) == len(want) and {(r.request_id, r.measurement) for r in got} == want
    assert all(not gap(r.value) and 3 <= r.prediction <= 9 for r in got)
    assert len({(r.request_id, r.prediction) for r in got}) == len({r.request_id for r in got})
