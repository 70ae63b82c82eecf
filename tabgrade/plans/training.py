"""Training jobs: fit the three classifiers, validate them, save them.

The training table is prepared once and persisted (memory, spilling to disk)
for the three fits, then released. Validation scores every model in one pass
over the validation rows (``score_many``) and feeds one metrics aggregation
grouped by model, instead of one scan and one evaluator pass per model.
"""

from __future__ import annotations

from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import quote, utc_date
from ..operators.cleaning import clean_table, dedupe_by_key, drop_incomplete, normalize_headers, with_label
from ..operators.features import FEATURES, as_array
from ..operators.metrics import metrics
from ..operators.models import (DECISION_TREE, KINDS, LOGISTIC_REGRESSION, PARAM_NAMES, RANDOM_FOREST,
                                classifier, classifier_kind, fit_pipeline, load_model,
                                long_predictions, pipeline, save_model, score_many, stage_table)
from ..operators.profiling import check_label_domain
from ..schema import FILE_COLUMNS, LABEL, MEASUREMENTS, TARGET, WINE, TableSpec
from ..sources.delimited import read_delimited
from ..sources.tables import model_catalog, wine_samples
from ..workspace import job_dir

DEFAULT_MODELS = KINDS


def training_rows(samples: DataFrame, split: str, keep=("sample_id",)) -> DataFrame:
    """Complete rows (no null or NaN among the twelve file columns) of one
    split, with the grade as ``label`` and the given extra columns."""
    rows = drop_incomplete(samples, FILE_COLUMNS).where(F.col("split") == split)
    return with_label(rows).select(*[quote(k) for k in keep], LABEL, *MEASUREMENTS)


def scoring_rows(samples: DataFrame, split: str) -> DataFrame:
    """Rows of one split that can be scored: no null or NaN among the eleven
    measurements; the grade may be missing."""
    return drop_incomplete(samples, MEASUREMENTS).where(F.col("split") == split)


def fit_models(train: DataFrame, spec: TableSpec = WINE, kinds=DEFAULT_MODELS, with_scaler: bool = False,
               include_label: bool = False, params: dict | None = None) -> dict[str, PipelineModel]:
    """Fit one pipeline per classifier kind on the same training rows, which
    are persisted for the duration of the fits. Fails with a clear error
    first if the labels cannot serve as class indices."""
    params = params or {}
    with kept(train):
        check_label_domain(train, LABEL)
        pipes = {k: pipeline(spec, k, with_scaler, include_label, **params.get(k, {})) for k in kinds}
        return fit_concurrently(train, pipes)


@contextmanager
def kept(*tables: DataFrame):
    """Persists tables for as long as they are needed. One that its owner persists
    already stays so."""
    new = [table.persist(StorageLevel.MEMORY_AND_DISK) for table in tables if not table.is_cached]
    try:
        yield
    finally:
        for table in new:
            table.unpersist()


def settled(small: DataFrame) -> DataFrame:
    """A result of a few rows, computed now, so that it outlives what it was made of."""
    return small.sparkSession.createDataFrame(small.collect(), small.schema)


ROWS_A_TASK = 250_000


def tasks_for_each(rows: int, fits: int, cores: int) -> int:
    """How many tasks a step of each fit needs, when several fits share the cores:
    its share of them, and more where a task would get too many rows."""
    return max(-(-cores // fits), -(-rows // ROWS_A_TASK))


def for_shared_cores(train: DataFrame, fits: int) -> DataFrame:
    """The same persisted rows in no more partitions than each of several fits needs.
    Every task of a tree level makes and sends statistics of all nodes, however few
    its rows."""
    return train.coalesce(tasks_for_each(train.count(), fits, train.sparkSession.sparkContext.defaultParallelism))


def spread_evenly(train: DataFrame) -> DataFrame:
    """The rows of a large table in parts of one size, as many as fill all cores evenly,
    so that no core waits for the last tasks of a step. Within a part, rows are ordered
    by label: neighbours then take similar ways down a tree and count in the same
    histograms. A table small enough for one task stays as it is."""
    rows, cores = train.count(), train.sparkSession.sparkContext.defaultParallelism
    if rows <= ROWS_A_TASK:
        return train
    return train.repartition(cores * -(-rows // (cores * ROWS_A_TASK))).sortWithinPartitions(LABEL)


def fit_concurrently(train: DataFrame, pipes: dict) -> dict[str, PipelineModel]:
    """Fit several pipelines on the same persisted rows, submitting their
    Spark jobs from concurrent threads. Each fit is a chain of small
    distributed jobs (an optimiser step, a tree level); running the fits side
    by side keeps the executors busy instead of idle between one fit's jobs."""
    if len(pipes) <= 1:
        return {k: fit_pipeline(train, p) for k, p in pipes.items()}
    with ThreadPoolExecutor(max_workers=len(pipes)) as pool:
        futures = {k: pool.submit(fit_pipeline, train, p) for k, p in pipes.items()}
        return {k: f.result() for k, f in futures.items()}


def validation_metrics(models: dict[str, PipelineModel], valid: DataFrame, label: str = LABEL) -> DataFrame:
    """``model, rows, accuracy, f1`` of every model on the same rows, from one
    scan of them."""
    wide = score_many(models, valid, keep=[label])
    long = long_predictions(wide, [label], list(models))
    return metrics(long, label=label, by=["model"])


def save_models(models: dict[str, PipelineModel], root: str) -> dict[str, str]:
    """Save each model to ``root/<name>``, replacing what is there."""
    return {name: save_model(m, f"{root}/{name}") for name, m in models.items()}


def predict_validation(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Fit one default classifier on the complete training rows and predict the
    complete validation rows: ``sample_id, label, prediction``."""
    samples = wine_samples(spark, data_dir)
    model = fit_models(training_rows(samples, "train"), kinds=[kind])[kind]
    valid = training_rows(samples, "valid")
    return model.transform(valid).select("sample_id", LABEL, "prediction")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of an unregularised multinomial regression."""
    return predict_validation(spark, data_dir, LOGISTIC_REGRESSION)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of one Gini tree of depth at most five."""
    return predict_validation(spark, data_dir, DECISION_TREE)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of a forest of twenty bagged Gini trees."""
    return predict_validation(spark, data_dir, RANDOM_FOREST)


def staged_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit assembly and regression as one model and list its fitted stages:
    ``stage_index, stage, inputs``."""
    model = fit_models(training_rows(wine_samples(spark, data_dir), "train"),
                       kinds=[LOGISTIC_REGRESSION])[LOGISTIC_REGRESSION]
    return spark.createDataFrame(stage_table(model), "stage_index int, stage string, inputs array<string>")


def _training_metrics(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    train = training_rows(wine_samples(spark, data_dir), "train")
    model = fit_models(train, kinds=[kind])[kind]
    return metrics(model.transform(train)).select("accuracy", "f1")


def summary_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the default regression on its own training
    rows (what MLlib's training summary reports)."""
    return _training_metrics(spark, data_dir, LOGISTIC_REGRESSION)


def summary_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the default forest on all its training rows;
    not an out-of-bag estimate."""
    return _training_metrics(spark, data_dir, RANDOM_FOREST)


def model_save(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit the three default models and save each, with its feature assembly,
    to ``root/<model>``, replacing older ones: ``model, path, stages``."""
    root = root or job_dir(spark, "models", data_dir)
    models = fit_models(training_rows(wine_samples(spark, data_dir), "train"))
    paths = save_models(models, root)
    rows = [(name, paths[name], len(m.stages)) for name, m in models.items()]
    return spark.createDataFrame(rows, "model string, path string, stages int")


def model_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the saved default models, whatever their kind, and score the test
    rows with them (the grade is not needed): ``model, classifier, rows``."""
    root = root or job_dir(spark, "models", data_dir)
    saved = model_save(spark, data_dir, root).select("model", "path").collect()
    models = {r["model"]: load_model(r["path"]) for r in saved}
    kinds = F.create_map(*[x for name, m in models.items() for x in (F.lit(name), F.lit(classifier_kind(m)))])
    rows = scoring_rows(wine_samples(spark, data_dir), "test").drop(TARGET)
    long = long_predictions(score_many(models, rows, keep=[]), [], list(models))
    return (long.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
            .select("model", kinds[F.col("model")].alias("classifier"), "rows"))


def model_roundtrip_check(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score unlabelled test rows with each default model before saving and
    after reloading it, in one pass: ``model, rows, same``."""
    root = root or job_dir(spark, "roundtrip", data_dir)
    samples = wine_samples(spark, data_dir)
    models = fit_models(training_rows(samples, "train"))
    paths = save_models(models, root)
    both = {}
    for name, model in models.items():
        both[f"{name}__before"] = model
        both[f"{name}__after"] = load_model(paths[name])
    rows = scoring_rows(samples, "test").drop(TARGET)
    wide = score_many(both, rows, keep=[])
    aggs = []
    for name in models:
        same = F.col(f"prediction_{name}__before").eqNullSafe(F.col(f"prediction_{name}__after"))
        aggs += [F.count(F.lit(1)).alias(f"{name}__rows"), F.count_if(same).alias(f"{name}__same")]
    return wide.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("model"), F.col(f"{n}__rows").alias("rows"), F.col(f"{n}__same").alias("same"))
        for n in models])))


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted grade of every scorable test row from
    the default regression: ``sample_id, label, probability, prediction``."""
    samples = wine_samples(spark, data_dir)
    model = fit_models(training_rows(samples, "train"), kinds=[LOGISTIC_REGRESSION])[LOGISTIC_REGRESSION]
    rows = scoring_rows(samples, "test")
    return model.transform(rows).select("sample_id", F.col(TARGET).alias(LABEL),
                                        as_array("probability").alias("probability"), "prediction")


def predictions_preview(model: PipelineModel, rows: DataFrame, n: int) -> DataFrame:
    """``features, label, prediction`` of any ``n`` rows."""
    return model.transform(rows).select(as_array(FEATURES).alias("features"), LABEL, "prediction").limit(n)


def preview_predictions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` validation predictions of the default regression with their
    feature vector and label, untruncated."""
    samples = wine_samples(spark, data_dir)
    model = fit_models(training_rows(samples, "train"), kinds=[LOGISTIC_REGRESSION])[LOGISTIC_REGRESSION]
    return predictions_preview(model, training_rows(samples, "valid"), n)


def _distinct_test_samples(samples: DataFrame) -> DataFrame:
    """Scorable test rows, one per sample (re-sent samples are copies)."""
    rows = scoring_rows(samples, "test").select("sample_id", TARGET, *MEASUREMENTS)
    return dedupe_by_key(rows, ["sample_id"])


def score_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct scorable test sample scored by the three default models
    in one pass: ``sample_id, model, label, prediction``."""
    samples = wine_samples(spark, data_dir)
    models = fit_models(training_rows(samples, "train"))
    rows = _distinct_test_samples(samples).withColumnRenamed(TARGET, LABEL)
    wide = score_many(models, rows, keep=["sample_id", LABEL])
    return long_predictions(wide, ["sample_id", LABEL], list(models)).select(
        "sample_id", "model", LABEL, "prediction")


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct test samples on which the three default models do not all
    predict the same grade, with the three predictions side by side."""
    samples = wine_samples(spark, data_dir)
    models = fit_models(training_rows(samples, "train"))
    rows = _distinct_test_samples(samples).withColumnRenamed(TARGET, LABEL)
    wide = score_many(models, rows, keep=["sample_id", LABEL])
    lr, tree, forest = (F.col(f"prediction_{k}") for k in (LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST))
    return (wide.where(~((lr == tree) & (tree == forest)))
            .select("sample_id", LABEL, lr.alias("lr_prediction"), tree.alias("tree_prediction"),
                    forest.alias("forest_prediction")))


def compare_on_rows(spark: SparkSession, data_dir: str, with_scaler: bool = False, root: str | None = None):
    """Fit the three default models on complete training rows and report
    ``model, accuracy, f1`` on complete validation rows; saves the models when
    ``root`` is given."""
    samples = wine_samples(spark, data_dir)
    models = fit_models(training_rows(samples, "train", keep=()), with_scaler=with_scaler)
    if root:
        save_models(models, root)
    return validation_metrics(models, training_rows(samples, "valid", keep=())).select("model", "accuracy", "f1")


def train_scaled_and_compare(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The trainer with each feature divided by its training standard
    deviation; every saved model carries its fitted scaler."""
    root = root or job_dir(spark, "scaled_models", data_dir)
    return compare_on_rows(spark, data_dir, with_scaler=True, root=root)


def label_leak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each default classifier fitted with and without the grade in its
    feature vector, to show how much a leaked label inflates the metrics."""
    samples = wine_samples(spark, data_dir)
    train = training_rows(samples, "train", keep=())
    valid = training_rows(samples, "valid", keep=())
    out = []
    for layout, include in (("without_label", False), ("with_label", True)):
        models = fit_models(train, include_label=include)
        out.append(validation_metrics(models, valid).select("model", F.lit(layout).alias("layout"),
                                                            "accuracy", "f1"))
    return out[0].unionByName(out[1])


def pick_best(metrics_table: DataFrame) -> DataFrame:
    """The row with the highest f1; ties go to the higher accuracy, then to
    the model name first in alphabetical order."""
    return metrics_table.orderBy(F.col("f1").desc(), F.col("accuracy").desc(), F.col("model").asc()).limit(1)


FITS_AT_ONCE = 4


def configured_pipeline(config) -> Pipeline:
    """The unfitted pipeline that one row of the model catalog describes.
    Settings that its classifier doesn't have are ignored."""
    params = {k: v for k, v in config["params"].asDict().items() if v is not None}
    allowed = {p.name for p in classifier(config["classifier"]).params}
    params = {k: v for k, v in params.items() if PARAM_NAMES.get(k, k) in allowed}
    return pipeline(WINE.with_features(config["features"]), config["classifier"], bool(config["with_scaler"]),
                    bool(config["include_label"]), **params)


def train_from_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit and validate every configuration of the model catalog and save
    each fitted model under its name: ``model_id, model_name, accuracy, f1``.

    Configurations are read and fitted a few at a time; as soon as one is done, the
    next one starts. Only metrics stay, so a catalog can have any length. Of models
    with the same name, the last in the catalog is kept.
    """
    root = root or job_dir(spark, "catalog_models", data_dir)
    samples = wine_samples(spark, data_dir)
    train = spread_evenly(training_rows(samples, "train", keep=()))
    valid = training_rows(samples, "valid", keep=())
    done, saved, running = [], {}, set()

    def fitted(place, config):
        model = fit_pipeline(train, configured_pipeline(config))
        return place, config, model, validation_metrics({"it": model}, valid).collect()

    def finish(fits):
        for place, config, model, figures in (fit.result() for fit in fits):
            name = config["model_name"]
            if saved.get(name, -1) < place:
                save_models({name: model}, root)
                saved[name] = place
            done.extend((config["model_id"], name, r["accuracy"], r["f1"]) for r in figures)

    with kept(train, valid), ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        check_label_domain(train, LABEL)
        for place, config in enumerate(model_catalog(spark, data_dir).toLocalIterator()):
            if len(running) == FITS_AT_ONCE:
                ended, running = wait(running, return_when=FIRST_COMPLETED)
                finish(ended)
            running.add(pool.submit(fitted, place, config))
        finish(running)
    return spark.createDataFrame(sorted(done), "model_id bigint, model_name string, accuracy double, f1 double")


# ---------------------------------------------------------------------------
# Jobs over delimited files: the trainer and the scorer.


@dataclass
class JobResult:
    """What a training job reports: validation metrics, training metrics,
    previews of the clean tables and of validation predictions, and where the
    models went."""

    metrics: DataFrame
    training_metrics: DataFrame | None = None
    previews: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    models: dict[str, PipelineModel] = field(default_factory=dict)
    clean_previews: dict[str, DataFrame] = field(default_factory=dict)


def read_clean_file(spark: SparkSession, path: str, spec: TableSpec = WINE, **reading) -> DataFrame:
    """A labelled semicolon file as the clean table: complete rows, clean
    names, ``label`` then the features as doubles. ``reading`` goes to
    ``read_delimited``; ``multiline=False`` lets Spark split large files."""
    return clean_table(read_delimited(spark, path, **reading), spec)


def train_and_compare(spark: SparkSession, train_path: str, valid_path: str, model_dir: str,
                      spec: TableSpec = WINE, kinds=DEFAULT_MODELS, n_preview: int = 5, **reading) -> JobResult:
    """The trainer: clean both files, fit the classifiers on the training file,
    report validation accuracy and weighted F1 per model (no winner picked),
    report training metrics of the models that keep them, preview validation
    predictions and save every model under ``model_dir/<model>``, replacing
    older ones. ``reading`` goes to ``read_delimited`` for both files."""
    train = read_clean_file(spark, train_path, spec, **reading)
    valid = read_clean_file(spark, valid_path, spec, **reading)
    with kept(train, valid):
        models = fit_models(train, spec, kinds)
        with_summary = {k: m for k, m in models.items() if k != DECISION_TREE}
        columns = ["model", "accuracy", "f1"]
        return JobResult(
            settled(validation_metrics(models, valid).select(columns)),
            settled(validation_metrics(with_summary, train).select(columns)) if with_summary else None,
            {k: settled(predictions_preview(m, valid, n_preview)) for k, m in models.items()},
            save_models(models, model_dir), models,
            {"train": settled(train.limit(n_preview)), "valid": settled(valid.limit(n_preview))})


def single_model_job(spark: SparkSession, train_path: str, valid_path: str, model_path: str, kind: str,
                     spec: TableSpec = WINE, n_preview: int = 5, **reading) -> JobResult:
    """One classifier end to end: clean both files, fit, report metrics on
    training rows (regression and forest) and validation rows as
    ``dataset, accuracy, f1``, preview five validation predictions and save
    the model to ``model_path``, replacing an older one. ``reading`` goes to
    ``read_delimited`` for both files."""
    train = read_clean_file(spark, train_path, spec, **reading)
    valid = read_clean_file(spark, valid_path, spec, **reading)
    with kept(train, valid):
        model = fit_models(train, spec, [kind])[kind]
        judged = {"valid": valid} if kind == DECISION_TREE else {"train": train, "valid": valid}
        parts = [metrics(model.transform(rows)).select(F.lit(name).alias("dataset"), "accuracy", "f1") for name, rows in judged.items()]
        return JobResult(settled(reduce(DataFrame.unionByName, parts)), None, {kind: settled(predictions_preview(model, valid, n_preview))},
                         {kind: save_model(model, model_path)}, {kind: model})


def evaluate_saved_models(spark: SparkSession, path: str, model_paths: dict[str, str],
                          target: str = TARGET, **reading) -> DataFrame:
    """The scorer: clean a labelled semicolon file (complete rows, clean
    names; the target keeps its name), load each saved model by path, score
    all rows with every model in one pass and report ``model, accuracy, f1``
    against the target."""
    raw = read_delimited(spark, path, **reading)
    clean = drop_incomplete(normalize_headers(raw, to_snake_case=True))
    if target not in clean.columns:
        raise ValueError(f"file has no {target!r} column; columns are {clean.columns}")
    models = {name: load_model(p) for name, p in model_paths.items()}
    wide = score_many(models, clean, keep=[target])
    long = long_predictions(wide, [target], list(models))
    return metrics(long, label=target, by=["model"]).select("model", "accuracy", "f1")


# ---------------------------------------------------------------------------
# Wider inputs: a vector column instead of named measurements.


def vector_rows(df: DataFrame, vector_col: str, width: int, label_col: str = LABEL,
                classes: int | None = None) -> DataFrame:
    """Rows whose array column holds exactly ``width`` values, none null or
    NaN, and whose label is present (and below ``classes`` when given), as
    ``label, features`` with the array turned into a vector."""
    arr = F.col(quote(vector_col))
    ok = (arr.isNotNull() & (F.size(arr) == width)
          & F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x))
          & F.col(quote(label_col)).isNotNull() & (F.col(quote(label_col)) >= 0))
    if classes is not None:
        ok = ok & (F.col(quote(label_col)) < classes)
    return df.where(ok).select(F.col(quote(label_col)).cast("int").alias(LABEL),
                               array_to_vector(arr.cast("array<double>")).alias(FEATURES))


def compare_on_vectors(train: DataFrame, valid: DataFrame, kinds=DEFAULT_MODELS) -> DataFrame:
    """Fit the default classifiers on ``label, features`` vector rows and
    report ``model, accuracy, f1`` on the validation rows."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_label_domain(train, LABEL)
        models = fit_concurrently(train, {k: Pipeline(stages=[classifier(k)]) for k in kinds})
    finally:
        train.unpersist()
    return validation_metrics(models, valid).select("model", "accuracy", "f1")


YEARLY_FIGURES = ("year int, model string, train_rows bigint, rows bigint, accuracy double, f1 double, "
                  "first_accuracy double, first_f1 double")


def replay_years(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """For each year of ``rows`` (``year, label`` and the measurements) but the
    earliest, and each classifier: how well it predicts that year when fitted on
    all earlier years, and when fitted on the earliest year alone.

    Only the figures of each year reach the driver, and its models are released
    before the next."""
    sizes = rows.groupBy("year").count().orderBy("year").collect()
    first, seen, figures = {}, 0, []
    for earlier, this in zip(sizes, sizes[1:]):
        seen += earlier["count"]
        retrained = fit_models(rows.where(F.col("year") < this["year"]).drop("year"))
        first = first or retrained
        models = {f"retrained_{k}": m for k, m in retrained.items()} | {f"first_{k}": m for k, m in first.items()}
        found = {r["model"]: r for r in validation_metrics(models, rows.where(F.col("year") == this["year"])).collect()}
        for kind in retrained:
            new = found[f"retrained_{kind}"]
            old = new if retrained is first else found[f"first_{kind}"]
            figures.append((this["year"], kind, seen, new["rows"], new["accuracy"], new["f1"], old["accuracy"], old["f1"]))
    return spark.createDataFrame(figures, YEARLY_FIGURES)


def retrain_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether retraining each year would have predicted new wines better than
    keeping the first model. A row's year is the UTC year of its receipt."""
    complete = with_label(drop_incomplete(wine_samples(spark, data_dir), FILE_COLUMNS))
    return replay_years(spark, complete.select(F.year(utc_date(spark, F.col("received_at"))).alias("year"), LABEL, *MEASUREMENTS))
