import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tabgrade.operators.metrics import metrics
from tabgrade.streaming import jobs

SCORES = ("score_id bigint, model_name string, model_version int, sample_id bigint, label int, "
          "prediction double, probability array<double>, scored_at timestamp")


def _scores(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, m, v, s, lab, p, None, t0 + dt.timedelta(minutes=i))
                                  for i, m, v, s, lab, p in rows], SCORES)


def test_running_metrics_survive_restart_and_count_copies_once(spark, scratch):
    first = [(1, "a", 1, 10, 5, 5.0), (2, "a", 1, 11, 6, 5.0), (3, "b", 1, 10, 5, 5.0)]
    # score 2 is logged again later, and score 5 has no known grade
    second = [(2, "a", 1, 11, 6, 5.0), (4, "a", 1, 12, 6, 6.0), (5, "b", 1, 13, None, 6.0)]
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _scores(spark, first).coalesce(1).write.mode("append").parquet(source)
    jobs.run_running_metrics(spark, source, _scores(spark, []).schema, out, ckpt)
    _scores(spark, second).coalesce(1).write.mode("append").parquet(source)
    jobs.run_running_metrics(spark, source, _scores(spark, []).schema, out, ckpt)
    got = sorted(tuple(r) for r in jobs.read_running_metrics(spark, out).collect())
    batch = _scores(spark, first + second).dropDuplicates(["score_id"]).where(F.col("label").isNotNull())
    want = sorted(tuple(r) for r in metrics(batch, by=["model_name", "model_version"]).collect())
    assert got == want
    assert {r[0]: r[2] for r in got} == {"a": 3, "b": 1}


def test_streamed_requests_score_as_in_batch(spark, odd, scratch):
    """Requests arrive in two parts with a restart between them, and all of the
    first part is sent again with the second."""
    from tabgrade.plans.scoring import default_regression, read_predictions, score_pending
    from tabgrade.sources.tables import pending_samples

    model, source, out = f"{scratch}/model", f"{scratch}/src", f"{scratch}/out"
    default_regression(spark, odd, model)
    requests = pending_samples(spark, odd)
    for part in (requests.where("request_id % 2 = 0"), requests):
        part.coalesce(1).write.mode("append").parquet(source)
        paths = jobs.run_request_scoring(spark, source, requests.schema, model, out, f"{scratch}/checkpoint")
    want = score_pending(spark, model, requests, f"{scratch}/batch")
    key = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, jobs.read_streamed_predictions(spark, out).collect()), key=key) == sorted(
        map(tuple, read_predictions(spark, want["predictions"]).collect()), key=key)
    ids = lambda path: sorted((r[0] for r in spark.read.parquet(path).select("request_id").collect()), key=str)
    assert ids(paths["rejected"]) == ids(want["rejected"])
    for batch in Path(paths["predictions"]).glob("batch_id=*"):
        dates = list(batch.glob("submitted_date=*"))
        assert len(list(batch.glob("*/*.parquet"))) < len(dates) + 8  # the session has 8 shuffle partitions


def test_uploads_arrive_after_an_empty_file(spark, scratch):
    """The first file to land has no lines; the made-up upload comes later."""
    from tabgrade.schema import FILE_HEADER_NAMES

    schema = "upload_id bigint, line_no int, file_name string, producer_id bigint, uploaded_at timestamp, line string"
    texts = [";".join(FILE_HEADER_NAMES), "8.3;0.42;0.17;2.7;0.061;19;48;0.9951;3.27;0.71;10.6;5"]
    source, out = f"{scratch}/src", f"{scratch}/out"
    for rows in ([], [(1, i, "1.csv", 1, dt.datetime(2024, 1, 1), text) for i, text in enumerate(texts, 1)]):
        lines = spark.createDataFrame(rows, schema).coalesce(1)
        lines.write.mode("append").parquet(source)
        jobs.run_upload_ingest(spark, source, lines.schema, out, f"{scratch}/checkpoint")
    jobs.finish_upload_ingest(spark, out)
    assert [(r[0], r[1], r[2]) for r in jobs.read_streamed_typed(spark, out).collect()] == [(1, 1, 5)]


def test_many_small_log_files_are_one_micro_batch(spark, scratch):
    rows = [(i, "a", 1, i, 5, 5.0) for i in range(12)]
    source, checkpoint = f"{scratch}/src", Path(scratch) / "checkpoint"
    _scores(spark, rows).repartition(6).write.parquet(source)
    assert len(list(Path(source).glob("*.parquet"))) > 1
    jobs.run_running_metrics(spark, source, _scores(spark, []).schema, f"{scratch}/out", str(checkpoint))
    assert [p.name for p in (checkpoint / "commits").iterdir() if p.name.isdigit()] == ["0"]
    assert [r["rows"] for r in jobs.read_running_metrics(spark, f"{scratch}/out").collect()] == [12]


def test_many_small_request_files_are_one_micro_batch(spark, odd, scratch):
    from tabgrade.plans.scoring import default_regression
    from tabgrade.sources.tables import pending_samples

    requests = pending_samples(spark, odd)
    default_regression(spark, odd, f"{scratch}/model")
    requests.repartition(6).write.parquet(f"{scratch}/src")
    paths = jobs.run_request_scoring(spark, f"{scratch}/src", requests.schema, f"{scratch}/model", f"{scratch}/out", f"{scratch}/checkpoint")
    assert [p.name for p in Path(paths["predictions"]).glob("batch_id=*")] == ["batch_id=0"]
