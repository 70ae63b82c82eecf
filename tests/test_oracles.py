"""Each query with a plain-SQL statement of its result is compared with that
statement run by DuckDB over the same Parquet tables, on the small scale and
on the copy with nulls, repeated rows and repeated keys."""

import datetime as dt
import math

import duckdb
import pytest

from tabgrade.plans import  monitoring

TABLES = ["wine_samples", "model_scores", "pending_samples", "csv_uploads"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, tables_root):
    folder = f"{tables_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_calibration_matches_sql(spark, data):
    """Bin means are sums of many doubles, so they are compared with a relative
    tolerance instead of rounding, which can fall either side of a digit."""
    folder, con = data
    con.execute(f"CREATE OR REPLACE VIEW model_scores AS SELECT * FROM '{folder}/model_scores.parquet'")
    df = monitoring.calibration_by_model(spark, folder)
    got = sorted(tuple(r) for r in df.collect())
    want = sorted(con.execute(monitoring.CALIBRATION_BY_MODEL_SQL).fetchall())
    assert df.columns == ["model_name", "model_version", "decile", "rows", "mean_probability", "accuracy", "gap"]
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        for a, b in zip(g[4:], w[4:]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    assert all(0 <= r["decile"] <= 9 for r in df.collect())


def test_calibration_bins_made_up_scores(spark, scratch):
    """Made-up log lines: a repeated line counts once, a prediction outside the
    vector, a null label and a null vector are left out, and a probability of
    exactly 1.0 falls in the top bin."""
    rows = [
        (1, "m", 1, 10, 2, 2.0, [0.0, 0.1, 0.9]),
        (1, "m", 1, 10, 2, 2.0, [0.0, 0.1, 0.9]),
        (2, "m", 1, 11, 1, 2.0, [0.0, 0.05, 0.95]),
        (3, "m", 1, 12, 0, 0.0, [1.0, 0.0, 0.0]),
        (4, "m", 1, 13, 1, 1.0, [0.4, 0.45, 0.15]),
        (5, "m", 1, 14, 1, 7.0, [0.4, 0.45, 0.15]),
        (6, "m", 1, 15, None, 1.0, [0.4, 0.45, 0.15]),
        (7, "m", 1, 16, 1, 1.0, None),
    ]
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(*r, ts) for r in rows],
        "score_id long, model_name string, model_version int, sample_id long, label int, "
        "prediction double, probability array<double>, scored_at timestamp")
    folder = scratch
    df.write.mode("overwrite").parquet(f"{folder}/model_scores.parquet")
    got = {r["decile"]: r for r in monitoring.calibration_by_model(spark, folder).collect()}
    assert sorted(got) == [4, 9]
    assert got[9]["rows"] == 3
    assert math.isclose(got[9]["mean_probability"], (0.9 + 0.95 + 1.0) / 3)
    assert math.isclose(got[9]["accuracy"], 2 / 3)
    assert got[4]["rows"] == 1 and got[4]["accuracy"] == 1.0


def test_prediction_drift_matches_sql(spark, data):
    folder, con = data
    df = monitoring.prediction_drift_by_month(spark, folder)
    got = sorted(tuple(r) for r in df.collect())
    want = sorted(con.execute(monitoring.PREDICTION_DRIFT_BY_MONTH_SQL).fetchall())
    assert df.columns == ["model_name", "model_version", "month", "rows", "psi"]
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert math.isclose(g[4], w[4], rel_tol=1e-9, abs_tol=1e-12)


def test_prediction_drift_by_hand(spark):
    """Made-up mixes: training grades 5 and 6 half each. A month that predicts
    only 5 scores (1 - 0.5) ln(1 / 0.5) + (1e-4 - 0.5) ln(1e-4 / 0.5); a month
    with the training mix scores 0; a month predicting only an unseen grade 7
    adds its own term and both missing training grades."""
    from tabgrade.plans.monitoring import PSI_FLOOR, prediction_drift

    train = spark.createDataFrame([(5,), (6,), (5,), (6,)], "label int")
    scores = spark.createDataFrame(
        [("m", 1, "2024-01", 5.0), ("m", 1, "2024-01", 5.0),
         ("m", 1, "2024-02", 5.0), ("m", 1, "2024-02", 6.0),
         ("m", 1, "2024-03", 7.0)],
        "model_name string, model_version int, month string, prediction double")
    got = {r["month"]: r for r in prediction_drift(scores, train).collect()}
    f = PSI_FLOOR

    def term(o, e):
        return (max(o, f) - max(e, f)) * math.log(max(o, f) / max(e, f))

    assert math.isclose(got["2024-01"]["psi"], term(1, 0.5) + term(0, 0.5))
    assert got["2024-01"]["rows"] == 2
    assert abs(got["2024-02"]["psi"]) < 1e-12
    assert math.isclose(got["2024-03"]["psi"], term(1, 0) + 2 * term(0, 0.5))
