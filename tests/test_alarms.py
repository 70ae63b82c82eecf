"""Error alarms over streamed scores, against a plain loop. Scores are made up for the test."""

import datetime as dt
import random

from tabgrade.streaming.alarms import read_error_alarms, run_error_alarms

SCORES = "score_id bigint, model_name string, model_version int, label int, prediction double, scored_at timestamp"
START = dt.datetime(2024, 1, 1)


def score(i, name, wrong, minute=None, version=1):
    return i, name, version, 5, 6.0 if wrong else 5.0, START + dt.timedelta(minutes=i if minute is None else minute)


def plain_alarms(rows):
    level, began, alarm, found = {}, {}, {}, []
    for i, name, version, label, prediction, at in sorted({r[0]: r for r in rows if r[3] is not None}.values(), key=lambda r: (r[5], r[0])):
        model = name, version
        before = level.get(model, 0)
        level[model] = max(0, before + (0.75 if prediction != label else -0.25))
        if not before and level[model]:
            began[model] = at
        if level[model] >= 10 and model not in alarm:
            alarm[model] = [name, version, i, began[model], at, None]
            found.append(alarm[model])
        if not level[model] and model in alarm:
            alarm.pop(model)[5] = at
    return sorted(map(tuple, found))


def test_alarms_equal_a_plain_loop_after_restarts(spark, scratch):
    """Two versions turn bad twice; one alarm spans several arrivals, one is never
    cleared. Each arrival is a restart and repeats lines of the one before."""
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        name = "busy" if rng.random() < 0.8 else "quiet"
        bad = 200 < i < 400 or 900 < i
        rows.append(score(i, name, rng.random() < (0.7 if bad else 0.05), minute=i // 3, version=1 + i % 2))
    rows[50] = (*rows[50][:3], None, *rows[50][4:])
    source, out = f"{scratch}/src", f"{scratch}/out"
    schema = spark.createDataFrame([], SCORES).schema
    for first, last in ((0, 300), (300, 350), (350, 400), (400, 1200)):
        part = rows[first:last] + rows[max(first - 20, 0):first]
        spark.createDataFrame(part, SCORES).coalesce(1).write.mode("append").parquet(source)
        run_error_alarms(spark, source, schema, out, f"{scratch}/checkpoint")
    got = sorted(map(tuple, read_error_alarms(spark, out).collect()))
    want = plain_alarms(rows)
    assert got == want
    assert len(want) >= 3 and any(a[5] is None for a in want) and any(a[5] for a in want)


def test_a_short_run_of_errors_raises_nothing(spark, scratch):
    """13 errors reach 9.75; the 14th raises the alarm."""
    schema = spark.createDataFrame([], SCORES).schema
    rows = [score(i, "a", True) for i in range(13)] + [score(20 + i, "b", True) for i in range(14)]
    spark.createDataFrame(rows, SCORES).write.parquet(f"{scratch}/src")
    run_error_alarms(spark, f"{scratch}/src", schema, f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=None)
    assert [(r.model_name, r.score_id, r.cleared_at) for r in read_error_alarms(spark, f"{scratch}/out").collect()] == [("b", 33, None)]


def test_files_that_land_together_are_put_in_order(spark, scratch):
    """Each of four files holds scores of the whole time; their order is that of time,
    not of files."""
    rng = random.Random(8)
    rows = [score(i, "a", rng.random() < (0.7 if 100 < i < 200 else 0.05)) for i in range(400)]
    for part in range(4):
        spark.createDataFrame(rows[part::4], SCORES).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
    run_error_alarms(spark, f"{scratch}/src", spark.createDataFrame([], SCORES).schema, f"{scratch}/out", f"{scratch}/checkpoint")
    want = plain_alarms(rows)
    assert want and sorted(map(tuple, read_error_alarms(spark, f"{scratch}/out").collect())) == want
