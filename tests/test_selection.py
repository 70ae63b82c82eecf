"""Dataset files, cross-validation, importance and suspect grades, on small samples
made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabgrade.operators.models import DECISION_TREE, fit_pipeline, load_model, pipeline
from tabgrade.operators.running import numbered, totals_before
from tabgrade.plans import selection
from tabgrade.plans.selection import (FILE_SCHEMA, Candidate, cross_validate, draw, graded_samples, importance, suspect_grades,
                                      tune, with_exchanged, write_files)
from tabgrade.plans.training import tasks_for_each
from tabgrade.schema import FILE_HEADER_NAMES, LABEL, MEASUREMENTS, WINE

SCHEMA = "sample_id long, split string, " + ", ".join(f"{m} double" for m in MEASUREMENTS) + ", quality int"


def wines(n, start=0):
    """Wines whose grade follows from alcohol; every tenth measures like the one before."""
    rng, rows = random.Random(start), []
    for i in range(start, start + n):
        values = rows[-1][2:-1] if i % 10 == 9 else [round(rng.uniform(1, 9), 2) for _ in MEASUREMENTS]
        rows.append((i, ("train", "train", "test")[i % 3], *values, 5 + (values[-1] > 5)))
    return rows


@pytest.fixture(scope="module")
def samples(spark):
    rows = wines(600)
    rows[0] = (0, "train", -0.0, *rows[0][3:])
    rows[1] = (1, "test", 0.0, *rows[0][3:])
    gap = (900, "train", None, *rows[0][3:])
    return graded_samples(spark.createDataFrame([*rows, rows[5], gap], SCHEMA)).persist()


def test_totals_before_equal_plain_sums(spark):
    """A group much larger than the others, spread over ranges, with nulls and a null group."""
    rng = random.Random(1)
    rows = [(rng.choice(["a"] * 8 + ["b", None]), i, rng.choice([None, 1, 2]), rng.choice([None, "x", "y"])) for i in range(500)]
    table = spark.createDataFrame(rows, "g string, at long, n long, word string").repartition(7)
    got = totals_before(table, ["g"], ["at"], sums=["n"], lasts=["word"]).collect()
    assert len(got) == 500
    for r in got:
        earlier = [(n, word) for g, at, n, word in rows if g == r.g and at < r["at"]]
        assert r.before_n == sum(n or 0 for n, _ in earlier)
        assert r.before_word == next((word for _, word in reversed(earlier) if word), None)
    assert sorted(r.number for r in numbered(table, "word").collect()) == list(range(500))


def test_files_hold_all_samples_and_growth_moves_none(spark, samples, scratch):
    files = write_files(spark, samples, scratch)
    went = {r.sample_id: r.file for r in files.samples.collect()}
    assert len(went) == 600 and went[0] == went[1]
    assert all(went[i] == went[i - 1] for i in range(9, 600, 10))
    for name, share in (("train", 0.7), ("valid", 0.1), ("test", 0.2)):
        ids = [i for i, file in went.items() if file == name]
        assert abs(len(ids) / 600 - share) < 2 / 540 ** 0.5
        read = spark.read.csv(files.paths[name], sep=";", header=True, schema=FILE_SCHEMA)
        assert read.columns == list(FILE_HEADER_NAMES)
        want = samples.where(F.col("sample_id").isin(ids)).select(*MEASUREMENTS, "quality").collect()
        assert Counter(map(tuple, read.collect())) == Counter(map(tuple, want))
    assert all(p.count() == 5 and p.columns[0] == LABEL for p in files.previews.values())
    more = samples.union(spark.createDataFrame(wines(300, start=1000), SCHEMA).select(samples.columns))
    grown = {r.sample_id: r.file for r in write_files(spark, more, scratch).samples.collect()}
    assert len(grown) == 900 and went.items() <= grown.items()


def test_tuning_keeps_equal_samples_together_and_saves_the_winner(spark, samples, scratch):
    folds = {r.sample_id: r.fold for r in samples.select("sample_id", draw(3, "fold").alias("fold")).collect()}
    assert all(folds[i] == folds[i - 1] for i in range(9, 600, 10)) and min(Counter(folds.values()).values()) > 130
    stump, tree, same = Candidate(DECISION_TREE, "max_depth", 0), Candidate(DECISION_TREE, "max_depth", 3), Candidate(DECISION_TREE, "max_depth", 4)
    rows = tune(spark, samples, f"{scratch}/best", (stump, tree, same)).collect()
    assert [r.setting for r in rows] == [0, 3, 4]
    best = max(rows, key=lambda r: r.mean_f1)
    assert [r.setting for r in rows if r.chosen] == [best.setting] and best.setting > 0
    assert all((r.test_f1 is None) != r.chosen for r in rows) and best.test_accuracy > 0.95
    test = samples.where("split = 'test'")
    again = load_model(f"{scratch}/best").transform(test).agg(F.avg((F.col("prediction") == F.col("quality")).cast("int"))).first()[0]
    assert again == pytest.approx(best.test_accuracy)
    # Without any split of its own, a tree gives each held-out fold the others' most common grade.
    labelled = samples.select(F.col("quality").alias(LABEL), *MEASUREMENTS, (F.col("sample_id") % 2).alias("fold")).persist()
    counts = {fold: Counter(r.label for r in labelled.where(F.col("fold") == fold).collect()) for fold in (0, 1)}
    want = [counts[f][counts[1 - f].most_common(1)[0][0]] / sum(counts[f].values()) for f in (0, 1)]
    assert cross_validate(labelled, [stump], folds=2)[stump.name][0] == pytest.approx(sum(want) / 2)


def test_fits_of_all_folds_share_the_cores(spark, samples, monkeypatch):
    """However many partitions the samples have, no fit gets more tasks than its share of the cores."""
    cores, tasks = spark.sparkContext.defaultParallelism, []
    monkeypatch.setattr(selection, "fit_pipeline", lambda train, stages: tasks.append(train.rdd.getNumPartitions()) or fit_pipeline(train, stages))
    labelled = samples.select(F.col("quality").alias(LABEL), *MEASUREMENTS, (F.col("sample_id") % 2).alias("fold")).repartition(2 * cores).persist()
    found = cross_validate(labelled, [Candidate(DECISION_TREE, "max_depth", depth) for depth in (1, 2)], folds=2)
    assert tasks == [-(-cores // 2)] * 4 and all(accuracy > 0.9 for accuracy, _ in found.values())
    assert tasks_for_each(rows=3_000_001, fits=9, cores=8) == 13


def test_exchange_uses_every_value_once(samples):
    rows = samples.select(F.col("quality").alias(LABEL), *MEASUREMENTS)
    given = rows.collect()
    got = with_exchanged(rows).collect()
    for measurement in ("none", *MEASUREMENTS):
        variant = [r for r in got if r.exchanged == measurement]
        assert len(variant) == len(given)
        for m in MEASUREMENTS:
            assert Counter(r[m] for r in variant) == Counter(r[m] for r in given)
        rest = [c for c in rows.columns if c != measurement]
        assert Counter(tuple(r[c] for c in rest) for r in variant) == Counter(tuple(r[c] for c in rest) for r in given)
        if measurement in MEASUREMENTS:
            assert Counter(map(tuple, (tuple(r[c] for c in rows.columns) for r in variant))) != Counter(map(tuple, given))


def test_only_the_measurement_in_use_matters(samples):
    rows = samples.select(F.col("quality").alias(LABEL), *MEASUREMENTS)
    model = fit_pipeline(rows, pipeline(WINE, DECISION_TREE, max_depth=1))
    drops = {r.measurement: (r.accuracy, r.accuracy_drop) for r in importance({"tree": model}, rows).collect()}
    assert set(drops) == set(MEASUREMENTS) and len({accuracy for accuracy, _ in drops.values()}) == 1
    assert drops.pop("alcohol")[1] > 0.3 and all(drop == 0 for _, drop in drops.values())


def test_wrong_grades_are_suspect(spark, samples):
    """Ten wines get the other grade."""
    wrong = (F.col("sample_id") % 60 == 3)
    changed = samples.withColumn("quality", F.when(wrong, 11 - F.col("quality")).otherwise(F.col("quality")))
    rows = suspect_grades(changed).collect()
    usual = {g: [r.grade_probability for r in rows if r.grade == g] for g in (5, 6)}
    for r in rows:
        mean = sum(usual[r.likely_grade]) / len(usual[r.likely_grade])
        assert r.suspect == (r.likely_grade != r.grade and r.likely_probability >= mean)
    found = {r.sample_id for r in rows if r.suspect}
    assert len(rows) == 600 and len({i for i in found if i % 60 == 3}) >= 7 and len(found) < 40
