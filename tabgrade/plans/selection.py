"""Choosing and judging models on graded samples: dataset files, cross-validation,
what a model relies on, and grades that it finds hard to believe.

Samples are divided by a hash of their measurements. So samples that measure the
same always stay together, and no sample moves when others are added.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import dedupe_by_key, drop_incomplete, with_label
from ..operators.features import as_array
from ..operators.metrics import metrics
from ..operators.models import (DECISION_TREE, LOGISTIC_REGRESSION, RANDOM_FOREST, fit_pipeline, long_predictions,
                                pipeline, save_model, score_many)
from ..operators.nearness import near_pairs
from ..operators.profiling import check_label_domain
from ..operators.running import numbered
from ..schema import FILE_COLUMNS, FILE_HEADER_NAMES, LABEL, MEASUREMENTS, TARGET, WINE
from ..sources.delimited import read_delimited
from ..sources.tables import wine_samples
from ..workspace import job_dir, shared_root
from .training import fit_models, for_shared_cores, read_clean_file, training_rows, validation_metrics

FOLDS = 3


def graded_samples(samples: DataFrame) -> DataFrame:
    """``sample_id, split``, the measurements and the grade of every sample that lacks
    none of them, once each."""
    complete = drop_incomplete(samples, FILE_COLUMNS).select("sample_id", "split", *FILE_COLUMNS)
    return dedupe_by_key(complete, ["sample_id"])


def draw(parts: int, use: str) -> Column:
    """A number below ``parts`` that depends on the measurements alone. Each ``use``
    has draws of its own. Adding 0.0 makes a negative zero an ordinary one."""
    return F.pmod(F.xxhash64(F.lit(use), *[F.col(m) + F.lit(0.0) for m in MEASUREMENTS]), F.lit(parts)).cast("int")


# ---------------------------------------------------------------------------
# Dataset files.

FILE_SCHEMA = ", ".join(f"`{name}` {'int' if name == TARGET else 'double'}" for name in FILE_HEADER_NAMES)


@dataclass
class DatasetFiles:
    """Which file each sample went to, the files' paths, and previews of the clean
    tables that a trainer makes of the training and validation file."""

    samples: DataFrame
    paths: dict[str, str]
    previews: dict[str, DataFrame]


def dataset_file(train: int = 70, valid: int = 10) -> Column:
    """The file of a sample, by its measurements: ``train`` and ``valid`` in a hundred
    go there, the rest to ``test``."""
    percent = draw(100, "file")
    return F.when(percent < train, "train").when(percent < train + valid, "valid").otherwise("test")


def _fingerprint(rows: DataFrame) -> tuple:
    """How many rows there are and what they hold, in any order. Sums of 32-bit
    halves can't overflow."""
    hashed = F.xxhash64(*rows.columns)
    return tuple(rows.agg(F.count("*"), F.sum(F.shiftrightunsigned(hashed, 32)), F.sum(hashed.bitwiseAND(0xFFFFFFFF))).first())


def write_files(spark: SparkSession, samples: DataFrame, out_dir: str) -> DatasetFiles:
    """Write ``<out_dir>/train``, ``valid`` and ``test``, semicolon-separated under the
    header that trainer and scorer expect, replacing older ones. Each is read back with
    declared types; a row or value that changed on the way is an error."""
    dealt = samples.select("sample_id", *FILE_COLUMNS, dataset_file().alias("file")).persist(StorageLevel.MEMORY_AND_DISK)
    paths = {name: f"{out_dir}/{name}" for name in ("train", "valid", "test")}
    try:
        for name, path in paths.items():
            rows = dealt.where(F.col("file") == name).select(*FILE_COLUMNS).toDF(*FILE_HEADER_NAMES)
            rows.write.mode("overwrite").csv(path, sep=";", header=True)
            if _fingerprint(rows) != _fingerprint(read_delimited(spark, path, multiline=False, schema=FILE_SCHEMA)):
                raise RuntimeError(f"{path} doesn't hold the rows that were written to it")
        dealt.select("sample_id", "file").write.mode("overwrite").parquet(f"{out_dir}/samples")
    finally:
        dealt.unpersist()
    previews = {name: read_clean_file(spark, paths[name], multiline=False, schema=FILE_SCHEMA).limit(5) for name in ("train", "valid")}
    return DatasetFiles(spark.read.parquet(f"{out_dir}/samples"), paths, previews)


def write_dataset_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Divide all graded samples into training, validation and test files:
    ``sample_id, file``."""
    files = write_files(spark, graded_samples(wine_samples(spark, data_dir)), out_dir or job_dir(spark, "dataset_files", data_dir))
    for name, preview in files.previews.items():
        print(f"{name}: {files.paths[name]}")
        preview.show(truncate=False)
    return files.samples


# ---------------------------------------------------------------------------
# Cross-validation.


@dataclass(frozen=True)
class Candidate:
    """A classifier and the one setting in which it differs from the default."""

    kind: str
    setting: str
    value: float

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.value:g}".replace(".", "_")

    def pipeline(self):
        return pipeline(WINE, self.kind, **{self.setting: self.value})


CANDIDATES = (*[Candidate(LOGISTIC_REGRESSION, "reg_param", v) for v in (0.0, 0.01, 0.1)],
              *[Candidate(kind, "max_depth", v) for kind in (DECISION_TREE, RANDOM_FOREST) for v in (5, 8, 12)])
TUNED = ("model string, setting double, mean_accuracy double, mean_f1 double, chosen boolean, "
         "test_accuracy double, test_f1 double")


def cross_validate(rows: DataFrame, candidates: Iterable[Candidate], folds: int = FOLDS) -> dict[str, tuple[float, float]]:
    """Mean accuracy and mean weighted F1 of each candidate over the folds, each fold
    predicted by models fitted on the others. ``rows`` has ``label``, the measurements
    and ``fold``. As many fits as there are candidates run side by side, whatever their
    fold, the later candidates first, since those are the larger ones by default. A
    fold's models score it in one pass."""
    candidates = list(candidates)
    found: dict[str, list] = {c.name: [] for c in candidates}
    held_out = sorted(r["fold"] for r in rows.where(F.col("fold").between(0, folds - 1)).select("fold").distinct().collect())
    others = {fold: for_shared_cores(rows.where(F.col("fold") != fold), folds) for fold in held_out}
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        fits = {(fold, c.name): pool.submit(fit_pipeline, others[fold], c.pipeline()) for c in reversed(candidates) for fold in held_out}

        def judge(fold):  # queued behind all fits, so none that it waits for is still in the queue
            return validation_metrics({c.name: fits[fold, c.name].result() for c in candidates}, rows.where(F.col("fold") == fold)).collect()

        for figures in pool.map(judge, held_out):
            for r in figures:
                found[r["model"]].append((r["accuracy"], r["f1"]))
    return {name: tuple(sum(values) / len(values) for values in zip(*figures)) for name, figures in found.items()}


def tune(spark: SparkSession, samples: DataFrame, model_path: str, candidates=CANDIDATES) -> DataFrame:
    """Choose the candidate of highest mean F1 by cross-validation on the training
    samples (ties go to the first), fit it on all of them, save it to ``model_path``,
    replacing an older model, and test it once on the test samples."""
    labelled = with_label(samples)
    rows = labelled.where("split = 'train'").select(LABEL, *MEASUREMENTS, draw(FOLDS, "fold").alias("fold"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_label_domain(rows, LABEL)
        scores = cross_validate(rows, candidates)
        best = max(candidates, key=lambda c: scores[c.name][1])
        model = best.pipeline().fit(rows)
    finally:
        rows.unpersist()
    save_model(model, model_path)
    tested = metrics(model.transform(labelled.where("split = 'test'"))).first()
    table = [(c.kind, float(c.value), *scores[c.name], c is best, *((tested["accuracy"], tested["f1"]) if c is best else (None, None)))
             for c in candidates]
    return spark.createDataFrame(table, TUNED)


def tune_by_cross_validation(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Which classifier and setting predicts unseen training samples best, and how
    well it does on the test samples."""
    return tune(spark, graded_samples(wine_samples(spark, data_dir)), model_path or f"{job_dir(spark, 'tuned_model', data_dir)}/model")


# ---------------------------------------------------------------------------
# What models rely on.

_UNTOUCHED = "none"


def with_exchanged(rows: DataFrame, columns=MEASUREMENTS) -> DataFrame:
    """Each row once as it is (``exchanged`` = none) and once per column with that
    column's value from another row. Over all rows, every value is used exactly once.

    Rows are numbered in two random orders, and rows of equal number exchange."""
    columns = list(columns)
    kept = rows.withColumn("row", F.monotonically_increasing_id())
    order = lambda use: F.xxhash64(F.lit(use), "row")
    left = numbered(kept.withColumn("at", order("row")), "at").drop("row", "at")
    givers = kept.select(order("value").alias("at"), F.struct(*columns).alias("given"))
    pairs = left.join(numbered(givers, "at").drop("at"), "number").drop("number")
    variants = [F.struct(F.lit(_UNTOUCHED).alias("exchanged"), *columns)]
    variants += [F.struct(F.lit(c).alias("exchanged"), *[F.col(f"given.{c}").alias(c) if c == other else F.col(other) for other in columns])
                 for c in columns]
    others = [c for c in rows.columns if c not in columns]
    return pairs.select(*others, F.inline(F.array(*variants)))


def importance(models: dict, valid: DataFrame) -> DataFrame:
    """``model, measurement, accuracy, accuracy_drop``: how much accuracy on ``valid``
    (``label`` and the measurements) a model loses when one measurement is exchanged."""
    wide = score_many(models, with_exchanged(valid.select(LABEL, *MEASUREMENTS)), keep=[LABEL, "exchanged"])
    found = metrics(long_predictions(wide, [LABEL, "exchanged"], list(models)), by=["model", "exchanged"])
    whole = found.where(F.col("exchanged") == _UNTOUCHED).select("model", F.col("accuracy").alias("whole"))
    return (found.where(F.col("exchanged") != _UNTOUCHED).join(whole, "model")
            .select("model", F.col("exchanged").alias("measurement"), F.col("whole").alias("accuracy"),
                    (F.col("whole") - F.col("accuracy")).alias("accuracy_drop")))


def measurement_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measurements each default classifier relies on, judged on validation rows."""
    samples = wine_samples(spark, data_dir)
    return importance(fit_models(training_rows(samples, "train", keep=())), training_rows(samples, "valid", keep=()))


# ---------------------------------------------------------------------------
# Grades that are probably mistakes.


def suspect_grades(samples: DataFrame, folds: int = FOLDS) -> DataFrame:
    """How probable a forest that never saw a sample finds its grade. A grade is
    ``suspect`` when another one is more probable, by as much as that one usually gets
    for samples that have it. ``samples`` is as ``graded_samples`` gives it."""
    rows = with_label(samples).select("sample_id", LABEL, *MEASUREMENTS, draw(folds, "judge").alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    judged = None
    try:
        check_label_domain(rows, LABEL)
        for fold in range(folds):
            others = rows.where(F.col("fold") != fold)
            if others.isEmpty():
                raise ValueError("samples of equal measurements can't judge each other; there must be others")
            scored = pipeline(WINE, RANDOM_FOREST).fit(others).transform(rows.where(F.col("fold") == fold)).select(
                "sample_id", F.col(LABEL).alias("grade"), as_array("probability").alias("p"))
            judged = scored if judged is None else judged.union(scored)
        likely = F.array_max("p")
        found = judged.select("sample_id", "grade", F.coalesce(F.get("p", F.col("grade")), F.lit(0.0)).alias("grade_probability"),
                              (F.array_position("p", likely) - 1).cast("int").alias("likely_grade"), likely.alias("likely_probability")).checkpoint()
    finally:
        rows.unpersist()
    usual = found.groupBy(F.col("grade").alias("likely_grade")).agg(F.avg("grade_probability").alias("usual"))
    return (found.join(usual, "likely_grade", "left")
            .select("sample_id", "grade", "grade_probability", "likely_grade", "likely_probability",
                    F.coalesce((F.col("likely_grade") != F.col("grade")) & (F.col("likely_probability") >= F.col("usual")), F.lit(False)).alias("suspect")))


def find_suspect_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded samples with the grade that a forest fitted on other samples finds most
    probable, and whether theirs should be tested again."""
    job_dir(spark, "suspect_grades", data_dir)  # sets the checkpoint folder
    return suspect_grades(graded_samples(wine_samples(spark, data_dir)))


# ---------------------------------------------------------------------------
# Held-out wines that a model has all but seen.

ALIKE = 0.25  # of a measurement's standard deviation

HELD_OUT_LOOKALIKES_SQL = f"""
WITH w AS (SELECT DISTINCT ON (sample_id) sample_id, split, {", ".join(FILE_COLUMNS)} FROM wine_samples
           WHERE quality IS NOT NULL AND {" AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASUREMENTS)}),
reach AS (SELECT {", ".join(f"{ALIKE} * stddev_samp({m}) AS {m}" for m in MEASUREMENTS)} FROM w WHERE split = 'train')
SELECT a.sample_id, a.split, count(*) AS lookalikes, count(*) FILTER (a.quality = b.quality) AS same_grade
FROM w a JOIN w b ON a.split IN ('valid', 'test') AND b.split = 'train', reach
WHERE {" AND ".join(f"abs(a.{m} - b.{m}) <= reach.{m}" for m in MEASUREMENTS)}
GROUP BY ALL
"""


def lookalikes(samples: DataFrame) -> DataFrame:
    """Validation and test samples that differ from a training sample by at most a
    quarter of the training rows' standard deviation in every measurement: how many such
    training samples there are, and how many of them have the same grade. Samples
    without any are left out. Equal samples are compared once, however many there are."""
    wines = samples.checkpoint()
    train, held_out = wines.where("split = 'train'"), wines.where("split IN ('valid', 'test')")
    spread = train.agg(*[F.stddev_samp(m).alias(m) for m in MEASUREMENTS]).first()
    reach = {m: ALIKE * (spread[m] or 0.0) for m in MEASUREMENTS}  # of one sample there is no deviation
    pairs = near_pairs(held_out.select(*FILE_COLUMNS).distinct(),
                       train.groupBy(*FILE_COLUMNS).agg(F.count("*").alias("samples")), reach)
    same = F.when(F.col("near.quality") == F.col(TARGET), F.col("near.samples")).otherwise(0)
    counts = pairs.groupBy(*FILE_COLUMNS).agg(F.sum("near.samples").alias("lookalikes"), F.sum(same).alias("same_grade"))
    return held_out.join(counts, list(FILE_COLUMNS)).select("sample_id", "split", "lookalikes", "same_grade")


def held_out_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out wines that hardly differ from a training wine. They make every model look
    better than it is on new wines."""
    shared_root(spark)
    return lookalikes(graded_samples(wine_samples(spark, data_dir)))
