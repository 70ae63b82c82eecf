import pytest
from hypothesis import given, settings, strategies as st
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tabgrade.operators.metrics import accuracy, metrics, per_class_metrics, weighted_f1


def test_known_example(spark):
    # class 3 is never predicted and class 7 is only predicted
    rows = [(5, 5.0), (5, 5.0), (5, 5.0), (6, 6.0), (6, 7.0), (3, 5.0)]
    df = spark.createDataFrame(rows, "label int, prediction double")
    r = metrics(df).first()
    assert r["rows"] == 6
    assert r["accuracy"] == pytest.approx(4 / 6)
    assert r["f1"] == pytest.approx((3 * 6 / 7 + 2 * 2 / 3 + 0) / 6)
    assert accuracy(df).first()[0] == pytest.approx(4 / 6)
    assert weighted_f1(df).first()[0] == pytest.approx(0.650794, abs=1e-6)


def test_empty_input_gives_null_metrics(spark):
    df = spark.createDataFrame([], "label int, prediction double")
    r = metrics(df).first()
    assert r["rows"] == 0 and r["accuracy"] is None and r["f1"] is None


def test_null_labels_are_left_out(spark):
    df = spark.createDataFrame([(None, 1.0), (1, 1.0), (2, 1.0)], "label int, prediction double")
    assert metrics(df).first()["rows"] == 2


def test_weights_equal_repeated_rows(spark):
    plain = spark.createDataFrame([(1, 1.0), (1, 1.0), (1, 2.0), (2, 2.0)], "label int, prediction double")
    weighted = spark.createDataFrame([(1, 1.0, 2), (1, 2.0, 1), (2, 2.0, 1)],
                                     "label int, prediction double, weight bigint")
    assert metrics(plain).first() == metrics(weighted, weight="weight").first()


def test_grouped_metrics(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 1.0), ("b", 1, 1.0)],
                               "g string, label int, prediction double")
    got = {r["g"]: (r["rows"], r["accuracy"]) for r in metrics(df, by=["g"]).collect()}
    assert got == {"a": (2, 0.5), "b": (1, 1.0)}


def test_per_class(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 2.0)], "label int, prediction double")
    got = {r["grade"]: r for r in per_class_metrics(df).collect()}
    assert got[1]["support"] == 2 and got[1]["predicted"] == 1 and got[1]["precision"] == 1.0
    assert got[1]["recall"] == 0.5 and got[2]["f1"] == pytest.approx(2 / 3)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=40))
def test_matches_spark_evaluator(spark, pairs):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")
    r = metrics(df).first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert r["accuracy"] == pytest.approx(ev.setMetricName("accuracy").evaluate(df), abs=1e-12)
    assert r["f1"] == pytest.approx(ev.setMetricName("f1").evaluate(df), abs=1e-12)
