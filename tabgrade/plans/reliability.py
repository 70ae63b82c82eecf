"""How far logged scores can be trusted: by grade, within chance, and by confidence."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import dedupe_by_key
from ..operators.running import totals_before
from ..sources.tables import model_scores
from .monitoring import logged_scores

VERSION = ("model_name", "model_version")


def auc(scores: DataFrame) -> DataFrame:
    """Per model version and grade that some, but not all, of its scores have as label:
    ``graded, others, auc``, the share of pairs of a score with this label and one with
    another in which the first has the higher probability of the grade; ties count half.

    Scores are counted by probability first. A pair is then a count times the counts at
    lower probabilities, which are added up over ranges, so no pairs are listed and no
    model version has to fit into one task."""
    grades = scores.groupBy(*VERSION).agg(F.collect_set("label").alias("grades"))
    chance = F.coalesce(F.get("probability", F.col("grade")), F.lit(0.0))
    cells = (scores.join(F.broadcast(grades), list(VERSION)).withColumn("grade", F.explode("grades"))
             .groupBy(*VERSION, "grade", chance.alias("chance"))
             .agg(F.count_if(F.col("label") == F.col("grade")).alias("graded"), F.count_if(F.col("label") != F.col("grade")).alias("others")))
    ranked = totals_before(cells, [*VERSION, "grade"], ["chance"], sums=["others"])
    won = F.sum(F.col("graded") * (F.col("before_others") + F.col("others") / 2))
    return (ranked.groupBy(*VERSION, "grade").agg(F.sum("graded").alias("graded"), F.sum("others").alias("others"), won.alias("won"))
            .where("others > 0").select(*VERSION, "grade", "graded", "others", (F.col("won") / F.col("graded") / F.col("others")).alias("auc")))


AUC_BY_GRADE_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) model_name, model_version, label, probability FROM model_scores
           WHERE label IS NOT NULL AND probability IS NOT NULL),
chances AS (SELECT model_name, model_version, grade, label = grade AS own,
                   CASE WHEN grade >= 0 THEN coalesce(probability[grade + 1], 0) ELSE 0 END AS chance
            FROM s JOIN (SELECT DISTINCT model_name, model_version, label AS grade FROM s) USING (model_name, model_version)),
ranks AS (SELECT *, rank() OVER (PARTITION BY model_name, model_version, grade ORDER BY chance)
                    + (count(*) OVER (PARTITION BY model_name, model_version, grade, chance) - 1) / 2 AS place FROM chances),
sums AS (SELECT model_name, model_version, grade, count(*) FILTER (own) AS graded, count(*) FILTER (NOT own) AS others,
                sum(place) FILTER (own) AS places FROM ranks GROUP BY ALL)
SELECT model_name, model_version, grade, graded, others, (places - graded * (graded + 1) / 2) / (graded * others) AS auc
FROM sums WHERE others > 0
"""


def auc_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model version's probabilities tell the wines of a grade from all
    others, also for grades that it never predicts."""
    columns = (*VERSION, "label", "probability")
    scores = model_scores(spark, data_dir).where("label IS NOT NULL AND probability IS NOT NULL").select("score_id", *columns)
    return auc(dedupe_by_key(scores, ["score_id"]))


# ---------------------------------------------------------------------------
# Intervals by drawing samples anew.

DRAWS = 2000
_DRAWS_AT_ONCE = 1 << 22
_INTERVALS = ("model_name string, model_version int, rows long, accuracy double, accuracy_low double, accuracy_high double, "
              "f1 double, f1_low double, f1_high double")


def _metrics_of(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy and weighted F1 of confusion matrices (draw, label, prediction)."""
    rows = cells.sum(axis=(1, 2))
    true, right = cells.sum(axis=2), np.diagonal(cells, axis1=1, axis2=2)
    both = true + cells.sum(axis=1)
    return right.sum(axis=1) / rows, (true * 2 * right / np.maximum(both, 1)).sum(axis=1) / rows


def _intervals(name: str, version: int, patterns: list) -> tuple:
    """``patterns`` has confusion cells that one or more samples bring, and how many do."""
    patterns = sorted(([(c["label"], c["prediction"], c["n"]) for c in p["cells"]], p["samples"]) for p in patterns)
    grades = sorted({g for cells, _ in patterns for label, prediction, _ in cells for g in (label, prediction)})
    brings = np.zeros((len(patterns), len(grades), len(grades)))
    for i, (cells, _) in enumerate(patterns):
        for label, prediction, n in cells:
            brings[i, grades.index(label), grades.index(prediction)] += n
    samples = np.array([n for _, n in patterns])
    random = np.random.default_rng(zlib.crc32(f"{name} {version}".encode()))
    flat, drawn, step = brings.reshape(len(patterns), -1), [], max(1, _DRAWS_AT_ONCE // len(patterns))
    for at in range(0, DRAWS, step):
        times = random.multinomial(samples.sum(), samples / samples.sum(), min(step, DRAWS - at))
        drawn.append((times @ flat).reshape(-1, len(grades), len(grades)))
    whole = (samples @ flat).reshape(1, len(grades), len(grades))
    found = [name, version, int(whole.sum())]
    for value, values in zip(_metrics_of(whole), _metrics_of(np.concatenate(drawn))):
        found += [float(value[0]), *map(float, np.quantile(values, [0.025, 0.975]))]
    return tuple(found)


def bootstrap_intervals(scores: DataFrame) -> DataFrame:
    """Accuracy and weighted F1 of each model version (``scores`` has ``sample_id, label,
    prediction``), with the middle 95 % of what they are when the samples are drawn anew
    with replacement, each with all its scores.

    Samples that bring the same labels and predictions are interchangeable, so they are
    counted, and the counts are drawn. Their number doesn't grow with the samples."""
    cells = scores.groupBy(*VERSION, "sample_id", F.col("label").cast("double").alias("label"), "prediction").agg(F.count("*").alias("n"))
    patterns = (cells.groupBy(*VERSION, "sample_id").agg(F.array_sort(F.collect_list(F.struct("label", "prediction", "n"))).alias("cells"))
                .groupBy(*VERSION, "cells").agg(F.count("*").alias("samples")))

    def intervals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([_intervals(*row) for row in zip(frame["model_name"], frame["model_version"], frame["patterns"])],
                               columns=[c.split()[0] for c in _INTERVALS.split(", ")])

    return patterns.groupBy(*VERSION).agg(F.collect_list(F.struct("cells", "samples")).alias("patterns")).mapInPandas(intervals, _INTERVALS)


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model version's accuracy and weighted F1 with a 95 % interval."""
    return bootstrap_intervals(logged_scores(spark, data_dir, columns=(*VERSION, "sample_id", "label", "prediction")))


# ---------------------------------------------------------------------------
# Corrected confidence.

FITS_AT_ONCE = 4


def recalibrated(scores: DataFrame) -> DataFrame:
    """``score_id``, model version, ``confidence`` and ``calibrated``: the share of right
    scores at that confidence, by the rising function that fits the version's labelled
    scores best (isotonic regression). It is null for a version without labels.

    Equal confidences are counted first. Each version's function comes to the driver as
    its steps, and all scores are corrected in one pass."""
    labelled = scores.where("label IS NOT NULL")
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    points = labelled.groupBy(*VERSION, "confidence").agg(right.alias("share"), F.count("*").cast("double").alias("n")).persist()
    try:
        regression = IsotonicRegression(featuresCol="confidence", labelCol="share", weightCol="n")

        def curve(version):
            name, number = version
            model = regression.fit(points.where((F.col("model_name") == name) & (F.col("model_version") == number)))
            return (name, number), (model.boundaries.toArray(), model.predictions.toArray())

        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            curves = dict(pool.map(curve, [tuple(r) for r in points.select(*VERSION).distinct().collect()]))
    finally:
        points.unpersist()

    def correct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            calibrated = pd.Series(np.nan, index=frame.index, dtype="Float64")
            calibrated[:] = pd.NA
            for version, part in frame.groupby(list(VERSION)):
                if version in curves:
                    calibrated[part.index] = np.interp(part["confidence"], *curves[version])
            yield frame.assign(calibrated=calibrated)

    return scores.select("score_id", *VERSION, "confidence").mapInPandas(
        correct, "score_id long, model_name string, model_version int, confidence double, calibrated double")


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged scores with the confidence that they deserve."""
    scores = model_scores(spark, data_dir).select("score_id", *VERSION, "label", "prediction", F.array_max("probability").alias("confidence"))
    return recalibrated(dedupe_by_key(scores.where("confidence IS NOT NULL"), ["score_id"]))
