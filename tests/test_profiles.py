import math

from pyspark.sql import functions as F

from tabgrade.plans import lab
from tabgrade.schema import FILE_COLUMNS, MEASUREMENTS
from tabgrade.sources.tables import wine_samples


def test_approx_distinct_within_five_percent(spark, odd):
    got = {r["split"]: r["distinct_rows"] for r in lab.approx_distinct_measurements(spark, odd).collect()}
    clean = lab.complete_rows(wine_samples(spark, odd))
    exact = {r["split"]: r["n"] for r in clean.groupBy("split")
             .agg(F.count_distinct(*FILE_COLUMNS).alias("n")).collect()}
    assert set(got) == set(exact)
    for split, n in exact.items():
        assert abs(got[split] - n) <= 0.05 * n


def test_quantiles_lie_in_rank_band(spark, odd):
    got = lab.approx_quantiles(spark, odd).collect()
    samples = wine_samples(spark, odd)
    assert {r["feature"] for r in got} == set(MEASUREMENTS)
    for feature in ("alcohol", "ph"):
        values = sorted(r[0] for r in samples.select(feature).collect()
                        if r[0] is not None and not math.isnan(r[0]))
        n = len(values)
        for r in (x for x in got if x["feature"] == feature):
            target = math.ceil(r["q"] * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.001 * n)


def test_quarantine_and_clean_partition_every_row(spark, odd, scratch):
    quarantine = lab.quarantine_incomplete_rows(spark, odd, scratch)
    clean = spark.read.parquet(f"{scratch}/rows/status=clean")
    total = wine_samples(spark, odd).count()
    assert quarantine.count() + clean.count() == total
    assert clean.count() == lab.complete_rows(wine_samples(spark, odd)).count()


def test_grade_mix_by_producer_by_hand(spark, scratch):
    """Made-up samples: producer 1 sends most of them, two are re-sent as exact
    copies, one has no grade, and a month boundary splits producer 1's rows."""
    import datetime as dt

    utc = dt.timezone.utc
    jan, feb = dt.datetime(2024, 1, 31, 23, 30, tzinfo=utc), dt.datetime(2024, 2, 1, 0, 30, tzinfo=utc)
    rows = [(i, 1, jan, 5) for i in range(1, 7)] + [(i, 1, jan, 6) for i in range(7, 9)]
    rows += [(1, 1, jan, 5), (7, 1, jan, 6)]  # re-sent copies
    rows += [(9, 1, feb, 7), (10, 1, feb, None), (11, 2, jan, 5)]
    df = spark.createDataFrame(rows, "sample_id long, producer_id long, received_at timestamp, quality int")
    df.write.parquet(f"{scratch}/wine_samples.parquet")
    got = {(r["producer_id"], r["month"], r["grade"]): (r["samples"], r["share"])
           for r in lab.grade_mix_by_producer(spark, scratch).collect()}
    assert got == {(1, "2024-01", 5): (6, 0.75), (1, "2024-01", 6): (2, 0.25),
                   (1, "2024-02", 7): (1, 1.0), (2, "2024-01", 5): (1, 1.0)}
