"""Plan checks: the properties that keep the jobs cheap at scale hold in the
physical plans Spark chooses."""

from pyspark.sql import functions as F

from tabgrade.plans import lab, monitoring, scoring
from tabgrade.sources.tables import pending_samples


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_copy_dedupe_is_hash_based_and_pruned(spark, tiny):
    df = monitoring.metrics_by_model(spark, tiny)
    plan = _executed(df)
    assert "SortAggregate" not in plan
    assert "probability" not in _scans(df)  # wide vectors stay out of the shuffle


def test_preview_is_a_top_k_with_pushed_filter(spark, tiny):
    plan = _scans(lab.preview_rows(spark, tiny))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(split,train)" in plan


def test_profiles_and_metrics_use_no_python(spark, tiny):
    for df in (lab.feature_profile_by_split(spark, tiny), monitoring.metrics_by_producer(spark, tiny),
               lab.duplicate_rows_report(spark, tiny)):
        plan = _executed(df)
        assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_feature_drift_matches_direct_means(spark, tiny):
    drift = scoring.feature_drift_by_month(spark, tiny)
    row = drift.where(F.col("feature") == "alcohol").orderBy("month").first()
    requests = pending_samples(spark, tiny).dropDuplicates(["request_id"])
    month = F.date_format(F.col("submitted_at"), "yyyy-MM")
    direct = (requests.where((month == row["month"]) & ~F.isnan("alcohol") & F.col("alcohol").isNotNull())
              .agg(F.avg("alcohol")).first()[0])
    assert abs(row["mean"] - direct) < 1e-9
    assert abs(row["shift"] - (row["mean"] - row["train_mean"]) / row["train_stddev"]) < 1e-12



def test_monitoring_reports_stay_in_the_jvm_without_pair_joins(spark, tiny):
    for df in (monitoring.calibration_by_model(spark, tiny), monitoring.prediction_drift_by_month(spark, tiny),
               lab.grade_mix_by_producer(spark, tiny)):
        plan = _executed(df)
        assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
        assert "SortAggregate" not in plan


def test_calibration_shuffles_scalars_only(spark, tiny):
    """The probability of the predicted grade is picked before the copies are
    collapsed, so the vector never crosses a shuffle."""
    df = monitoring.calibration_by_model(spark, tiny)
    _executed(df)
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and all("probability" not in line for line in exchanges)


def test_grade_mix_scan_reads_four_columns(spark, tiny):
    scans = _scans(lab.grade_mix_by_producer(spark, tiny))
    schema = scans[scans.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["producer_id", "quality", "received_at",
                                                                   "sample_id"]
