import itertools
import threading

import pytest
from pyspark.sql import functions as F

from tabgrade.operators.metrics import metrics
from tabgrade.operators.models import (DECISION_TREE, KINDS, LOGISTIC_REGRESSION, classifier_kind,
                                       load_model, save_model, stage_table, training_summary)
from tabgrade.operators.profiling import LabelDomainError
from tabgrade.plans import lab, training
from tabgrade.schema import WINE, TableSpec
from tabgrade.sources.tables import wine_samples

RULE = TableSpec(features=("a", "b"))


def planted(spark, n, seed):
    """Rows whose label follows a known rule on two whole-number features."""
    df = spark.range(n).select((F.floor(F.rand(seed) * 11)).alias("a"), (F.floor(F.rand(seed + 1) * 9)).alias("b"))
    label = (F.when(F.col("a") > 5, F.when(F.col("b") > 4, 6).otherwise(7))
             .otherwise(F.when(F.col("b") > 4, 4).otherwise(5)))
    return df.select(label.cast("int").alias("label"), F.col("a").cast("double"), F.col("b").cast("double"))


def test_planted_rule_is_learned(spark):
    train, valid = planted(spark, 4000, 1), planted(spark, 1000, 2)
    models = training.fit_models(train, RULE)
    got = {r["model"]: r["accuracy"] for r in training.validation_metrics(models, valid).collect()}
    assert got["decision_tree"] == 1.0 and got["random_forest"] == 1.0
    assert got["logistic_regression"] >= 0.99


def test_bad_labels_fail_clearly(spark):
    df = spark.createDataFrame([(-1, 1.0, 2.0), (2, 1.0, 2.0)], "label int, a double, b double")
    with pytest.raises(LabelDomainError, match="negative"):
        training.fit_models(df, RULE, kinds=[DECISION_TREE])


def test_saved_model_scores_unlabelled_rows_identically(spark, tiny, scratch):
    samples = wine_samples(spark, tiny)
    models = training.fit_models(training.training_rows(samples, "train"))
    rows = training.scoring_rows(samples, "test").drop("quality")
    for name, model in models.items():
        path = save_model(model, f"{scratch}/{name}")
        again = load_model(path)
        assert classifier_kind(again) == name
        before = [r[0] for r in model.transform(rows).select("prediction").collect()]
        after = [r[0] for r in again.transform(rows).select("prediction").collect()]
        assert before == after and len(before) > 0
    assert stage_table(models[LOGISTIC_REGRESSION])[0][1] == "vector_assembler"


def test_training_metrics_equal_mllib_summary(spark, tiny):
    train = training.training_rows(wine_samples(spark, tiny), "train")
    for kind in ("logistic_regression", "random_forest"):
        model = training.fit_models(train, kinds=[kind])[kind]
        ours = metrics(model.transform(train)).first()
        kept = training_summary(model)
        assert ours["accuracy"] == pytest.approx(kept["accuracy"], abs=1e-9)
        assert ours["f1"] == pytest.approx(kept["f1"], abs=1e-9)


def test_models_beat_majority_class(spark, tables_root):
    data = f"{tables_root}/sf0.01"
    floor = {r["split"]: r["accuracy"] for r in lab.majority_class_baseline(spark, data).collect()}["valid"]
    got = training.compare_on_rows(spark, data).collect()
    assert {r["model"] for r in got} == set(KINDS)
    for r in got:
        assert r["accuracy"] >= floor


def test_label_leak_makes_tree_perfect(spark, tiny):
    samples = wine_samples(spark, tiny)
    train = training.training_rows(samples, "train", keep=())
    valid = training.training_rows(samples, "valid", keep=())
    seen = [r[0] for r in train.select("label").distinct().collect()]
    model = training.fit_models(train, kinds=[DECISION_TREE], include_label=True)[DECISION_TREE]
    scored = model.transform(valid.where(F.col("label").isin(seen)))
    assert scored.where(F.col("label") != F.col("prediction")).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_and_metrics_plans_stay_in_the_jvm(spark, tiny):
    samples = wine_samples(spark, tiny)
    models = training.fit_models(training.training_rows(samples, "train"), kinds=[LOGISTIC_REGRESSION])
    plan = _plan(training.validation_metrics(models, training.training_rows(samples, "valid")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_one_pass_scoring_equals_separate_scoring(spark, tiny):
    samples = wine_samples(spark, tiny)
    models = training.fit_models(training.training_rows(samples, "train"))
    valid = training.training_rows(samples, "valid")
    wide = training.score_many(models, valid, keep=["sample_id"])
    together = {(r["sample_id"], r["model"]): r["prediction"]
                for r in training.long_predictions(wide, ["sample_id"], list(models)).collect()}
    apart = {(r["sample_id"], name): r["prediction"] for name, model in models.items()
             for r in model.transform(valid).select("sample_id", "prediction").collect()}
    assert together == apart


def test_best_model_breaks_ties_by_accuracy_then_name(spark):
    rows = [("b", 0.7, 0.6), ("a", 0.7, 0.6), ("c", 0.6, 0.6), ("d", 0.9, 0.5)]  # made-up metrics
    table = spark.createDataFrame(rows, "model string, accuracy double, f1 double")
    assert training.pick_best(table).first()["model"] == "a"


def test_scored_rows_obey_the_laws_of_probability(spark, tiny):
    rows = training.score_test_rows(spark, tiny).limit(200).collect()
    assert rows
    for r in rows:
        assert abs(sum(r["probability"]) - 1) < 1e-9 and r["probability"][int(r["prediction"])] == max(r["probability"])


def test_catalog_is_fitted_in_batches(spark, tiny, scratch, monkeypatch):
    monkeypatch.setattr(training, "FITS_AT_ONCE", 2)
    catalog = spark.read.parquet(f"{tiny}/model_catalog.parquet").where("classifier = 'decision_tree'")
    monkeypatch.setattr(training, "model_catalog", lambda *_: catalog)
    rows = training.train_from_catalog(spark, tiny, scratch).collect()
    assert sorted(r["model_id"] for r in rows) == sorted(r["model_id"] for r in catalog.collect())
    assert all(0 <= r["accuracy"] <= 1 for r in rows)


def test_next_configuration_starts_while_a_slow_one_is_fitted(spark, tiny, scratch, monkeypatch):
    monkeypatch.setattr(training, "FITS_AT_ONCE", 2)
    catalog = spark.read.parquet(f"{tiny}/model_catalog.parquet").where("classifier = 'decision_tree'").coalesce(1)
    monkeypatch.setattr(training, "model_catalog", lambda *_: catalog)
    turns, third, overlapped = itertools.count(1), threading.Event(), []
    fit = training.fit_pipeline

    def slow_at_first(rows, stages):
        turn = next(turns)
        if turn == 1:
            overlapped.append(third.wait(60))
        elif turn == 3:
            third.set()
        return fit(rows, stages)

    monkeypatch.setattr(training, "fit_pipeline", slow_at_first)
    assert training.train_from_catalog(spark, tiny, scratch).count() == 3
    assert overlapped == [True]


def test_last_model_of_a_name_is_kept(spark, tiny, scratch, monkeypatch):
    """Two made-up configurations share a name; the first takes longer."""
    catalog = (spark.read.parquet(f"{tiny}/model_catalog.parquet").where("model_name in ('tree_deep', 'tree_retired')")
               .withColumn("model_name", F.lit("tree")).coalesce(1).sortWithinPartitions("model_id"))
    monkeypatch.setattr(training, "model_catalog", lambda *_: catalog)
    retired, fit = threading.Event(), training.fit_pipeline

    def later_one_first(rows, stages):
        deep = stages.getStages()[-1].getMaxDepth() > 3
        if deep:
            retired.wait(60)
        model = fit(rows, stages)
        if not deep:
            retired.set()
        return model

    monkeypatch.setattr(training, "fit_pipeline", later_one_first)
    assert training.train_from_catalog(spark, tiny, scratch).count() == 2
    assert load_model(f"{scratch}/tree").stages[-1].getMaxDepth() == 3


def test_large_tables_are_spread_evenly(spark, monkeypatch):
    rows = planted(spark, 4000, 1).repartition(3, "label")
    assert training.spread_evenly(rows) is rows
    monkeypatch.setattr(training, "ROWS_A_TASK", 100)
    spread = training.spread_evenly(rows)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) % spark.sparkContext.defaultParallelism == 0 and max(sizes) <= 110
    assert spread.exceptAll(rows).isEmpty() and sum(sizes) == 4000


def test_replayed_years_equal_fits_on_earlier_rows(spark, tiny):
    """Three made-up years: each is predicted from the rows before it."""
    from pyspark.sql import functions as F

    from tabgrade.plans.training import fit_models, replay_years, training_rows, validation_metrics

    rows = (training_rows(spark.read.parquet(f"{tiny}/wine_samples.parquet"), "train")
            .withColumn("year", (F.lit(2001) + F.col("sample_id") % 3).cast("int")).drop("sample_id"))
    got = {(r["year"], r["model"]): r for r in replay_years(spark, rows).collect()}
    sizes = {r["year"]: r["count"] for r in rows.groupBy("year").count().collect()}
    assert {y for y, _ in got} == {2002, 2003} and len(got) == 6
    for (year, _), r in got.items():
        assert r["rows"] == sizes[year] and r["train_rows"] == sum(n for y, n in sizes.items() if y < year)
        assert year != 2002 or (r["accuracy"], r["f1"]) == (r["first_accuracy"], r["first_f1"])
    tree = fit_models(rows.where("year < 2003").drop("year"), kinds=["decision_tree"])
    want = validation_metrics(tree, rows.where("year = 2003")).first()
    assert abs(got[2003, "decision_tree"]["accuracy"] - want["accuracy"]) < 1e-9


def test_preview_shows_what_the_model_predicts(spark, tiny):
    rows = training.preview_predictions(spark, tiny).collect()
    samples = spark.read.parquet(f"{tiny}/wine_samples.parquet")
    valid = {tuple(r[m] for m in WINE.features): r.label for r in training.training_rows(samples, "valid").collect()}
    assert len(rows) == 5 and all(len(r.features) == 11 and valid[tuple(r.features)] == r.label for r in rows)
    model = training.fit_models(training.training_rows(samples, "train"), kinds=["logistic_regression"])["logistic_regression"]
    shown = spark.createDataFrame([(*r.features, r.prediction) for r in rows], ", ".join(f"{m} double" for m in (*WINE.features, "shown")))
    assert model.transform(shown).where("prediction <> shown").count() == 0


def test_file_jobs_agree_and_need_the_files_once(spark, tiny, scratch):
    """What the trainer returns is computed; nothing reads the files again later."""
    from tabgrade.plans.selection import graded_samples, write_files

    paths = write_files(spark, graded_samples(spark.read.parquet(f"{tiny}/wine_samples.parquet")), scratch).paths
    job = training.train_and_compare(spark, paths["train"], paths["valid"], f"{scratch}/models", kinds=("decision_tree",))
    single = training.single_model_job(spark, paths["train"], paths["valid"], f"{scratch}/one", "decision_tree")
    assert job.training_metrics is None and [r.model for r in job.metrics.collect()] == ["decision_tree"]
    assert job.metrics.first()["f1"] == single.metrics.first()["f1"]
    again = training.evaluate_saved_models(spark, paths["valid"], job.paths).first()
    assert again["f1"] == pytest.approx(job.metrics.first()["f1"])
    tables = [job.metrics, single.metrics, *job.previews.values(), *job.clean_previews.values()]
    assert all("FileScan" not in _plan(t) and "InMemory" not in _plan(t) for t in tables)
    assert [t.count() for t in tables[2:]] == [5, 5, 5]
