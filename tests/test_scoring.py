"""Batch scoring of waiting requests."""

from tabgrade.plans.scoring import score_pending_requests
from tabgrade.schema import MEASUREMENTS


def test_pending_requests_scored_or_rejected_once(spark, odd, scratch):
    """Every distinct request is either scored once or listed as rejected once,
    and scoring again replaces the output instead of adding to it."""
    requests = spark.read.parquet(f"{odd}/pending_samples.parquet")
    complete = requests.na.drop(how="any", subset=list(MEASUREMENTS))
    want_scored = {r["request_id"] for r in complete.select("request_id").distinct().collect()}
    want_all = {r["request_id"] for r in requests.select("request_id").distinct().collect()}
    for _ in range(2):
        scored = score_pending_requests(spark, odd, scratch).collect()
        ids = [r["request_id"] for r in scored]
        assert len(ids) == len(set(ids)) and set(ids) == want_scored
        rejected = [r["request_id"] for r in spark.read.parquet(f"{scratch}/rejected").collect()]
        assert len(rejected) == len(set(rejected)) and set(rejected) == want_all - want_scored
        assert all(0 <= r["max_probability"] <= 1 for r in scored)


def test_latest_scores_do_not_depend_on_the_order_of_batches(spark, scratch):
    """Made-up log lines: an older late row, a tie in time and a repeated batch."""
    from datetime import datetime

    from tabgrade.plans.scoring import MERGE_KEY, merge_scores

    schema = "score_id bigint, model_name string, model_version int, sample_id bigint, prediction double, scored_at timestamp"
    day = lambda d: datetime(2024, 1, d)
    first = spark.createDataFrame([(1, "a", 1, 10, 5.0, day(2)), (2, "a", 1, 11, 6.0, day(2))], schema)
    second = spark.createDataFrame([(3, "a", 1, 10, 4.0, day(1)), (4, "a", 1, 11, 7.0, day(2)), (5, "b", 1, 10, 5.0, day(3))], schema)
    for name, batches in (("forth", (first, second, second)), ("back", (second, first))):
        for batch in batches:
            merge_scores(spark, batch, f"{scratch}/{name}")
        rows = spark.read.parquet(f"{scratch}/{name}").select(*MERGE_KEY, "score_id", "prediction").collect()
        assert sorted(map(tuple, rows)) == [("a", 1, 10, 1, 5.0), ("a", 1, 11, 4, 7.0), ("b", 1, 10, 5, 5.0)]


def test_effects_equal_scoring_with_one_measurement_at_its_mean(spark, tiny):
    """Made-up requests, one of them at the training means: the effect is what
    scoring the changed request with the model itself gives."""
    from pyspark.sql import functions as F

    from tabgrade.operators.models import LOGISTIC_REGRESSION
    from tabgrade.plans.scoring import measurement_effects
    from tabgrade.plans.training import fit_models, training_rows

    train = training_rows(spark.read.parquet(f"{tiny}/wine_samples.parquet"), "train", keep=())
    model = fit_models(train, kinds=[LOGISTIC_REGRESSION])[LOGISTIC_REGRESSION]
    means = train.agg(*[F.avg(m).alias(m) for m in MEASUREMENTS]).first().asDict()
    other = {m: v * (1.2 if i % 2 else 0.9) for i, (m, v) in enumerate(means.items())}
    request = lambda key, values: (key, *[values[m] for m in MEASUREMENTS])
    schema = "request_id bigint, " + ", ".join(f"{m} double" for m in MEASUREMENTS)
    got = measurement_effects(model, spark.createDataFrame([request(1, means), request(2, other)], schema), means).collect()
    assert len(got) == 22 and all(r["effect"] == 0 for r in got if r["request_id"] == 1)
    changed = [request(i, other | {m: means[m]}) for i, m in enumerate(MEASUREMENTS)] + [request(99, other)]
    want = {r["request_id"]: r["probability"] for r in model.transform(spark.createDataFrame(changed, schema)).collect()}
    for r in got:
        if r["request_id"] == 2:
            grade = int(r["prediction"])
            assert abs(r["probability"] - want[99][grade]) < 1e-9
            assert abs(r["effect"] - (want[99][grade] - want[MEASUREMENTS.index(r["measurement"])][grade])) < 1e-9
