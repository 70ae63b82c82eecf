"""Classifiers, fitted as self-contained pipelines.

A saved model holds its feature assembly (and scaler, when used) in front of
the classifier, so scoring needs only the raw measurement columns and a model
can be loaded and applied by a job that knows nothing of how it was built.
Fitting is MLlib's own distributed training: L-BFGS over tree-aggregated
gradients for the regression, binned split histograms for the trees. Only
model parameters reach the Python driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LABEL, TableSpec
from .features import FEATURES, SCALED, assembler, scaler

LOGISTIC_REGRESSION = "logistic_regression"
DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
KINDS = (LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST)
DEFAULT_SEED = 42  # a fixed seed keeps tree fits repeatable across processes
DEEP = 8  # deeper trees keep each row's node between levels, which costs memory, instead of walking down to it again

# Settings in snake_case, as configurations store them, and their MLlib names.
PARAM_NAMES = {
    "max_iter": "maxIter",
    "reg_param": "regParam",
    "elastic_net_param": "elasticNetParam",
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
    "num_trees": "numTrees",
    "seed": "seed",
}

_DEFAULTS = {
    LOGISTIC_REGRESSION: dict(maxIter=100, regParam=0.0, elasticNetParam=0.0, tol=1e-6,
                              fitIntercept=True, standardization=True, family="auto"),
    DECISION_TREE: dict(impurity="gini", maxDepth=5, maxBins=32, minInstancesPerNode=1,
                        minInfoGain=0.0, seed=DEFAULT_SEED),
    RANDOM_FOREST: dict(impurity="gini", maxDepth=5, maxBins=32, minInstancesPerNode=1,
                        minInfoGain=0.0, numTrees=20, bootstrap=True, subsamplingRate=1.0,
                        featureSubsetStrategy="auto", seed=DEFAULT_SEED),
}
_ESTIMATORS = {LOGISTIC_REGRESSION: LogisticRegression, DECISION_TREE: DecisionTreeClassifier,
               RANDOM_FOREST: RandomForestClassifier}
_MODEL_KINDS = {LogisticRegressionModel: LOGISTIC_REGRESSION,
                DecisionTreeClassificationModel: DECISION_TREE,
                RandomForestClassificationModel: RANDOM_FOREST}


def classifier(kind: str, features_col: str = FEATURES, label_col: str = LABEL, **params):
    """An estimator of the given kind with the library defaults, overridden by
    ``params`` (snake_case or MLlib names; None means keep the default)."""
    if kind not in _ESTIMATORS:
        raise ValueError(f"unknown classifier {kind!r}; expected one of {KINDS}")
    settings = dict(_DEFAULTS[kind])
    for key, value in params.items():
        if value is None:
            continue
        name = PARAM_NAMES.get(key, key)
        settings[name] = value
    if settings.get("maxDepth", 0) > DEEP:
        settings.setdefault("cacheNodeIds", True)
    est = _ESTIMATORS[kind](featuresCol=features_col, labelCol=label_col)
    valid = {p.name for p in est.params}
    unknown = sorted(set(settings) - valid)
    if unknown:
        raise ValueError(f"{kind} has no setting(s) {unknown}")
    return est.setParams(**settings)


def pipeline(spec: TableSpec, kind: str, with_scaler: bool = False, include_label: bool = False,
             **params) -> Pipeline:
    """Assembly, optional scaling and the classifier as one estimator."""
    stages = [assembler(spec, include_label)]
    features = FEATURES
    if with_scaler:
        stages.append(scaler(FEATURES, SCALED))
        features = SCALED
    stages.append(classifier(kind, features_col=features, **params))
    return Pipeline(stages=stages)


def fit_pipeline(df: DataFrame, stages) -> PipelineModel:
    """Fit stages (a list or a Pipeline) on a table as one model."""
    pipe = stages if isinstance(stages, Pipeline) else Pipeline(stages=list(stages))
    return pipe.fit(df)


def train(df: DataFrame, spec: TableSpec, kind: str, with_scaler: bool = False,
          include_label: bool = False, **params) -> PipelineModel:
    """Fit assembly (+ scaler) + classifier on clean rows ``label, features...``."""
    return fit_pipeline(df, pipeline(spec, kind, with_scaler, include_label, **params))


def fitted_classifier(model: PipelineModel):
    return model.stages[-1]


def classifier_kind(model: PipelineModel) -> str:
    clf = fitted_classifier(model)
    for cls, kind in _MODEL_KINDS.items():
        if isinstance(clf, cls):
            return kind
    raise ValueError(f"unrecognised classifier stage {type(clf).__name__}")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add class scores, probabilities and the predicted class to every row."""
    return model.transform(df)


def score_many(models: dict, df: DataFrame, keep) -> DataFrame:
    """Score a table with several models in one pass over it.

    Each pipeline writes the same column names, so after each model its
    prediction is renamed and its intermediate columns dropped. Returns
    ``keep`` columns plus one ``prediction`` column per model name, in the
    order given.
    """
    out = df
    done: list[str] = []
    for name, model in models.items():
        col = f"prediction_{name}"
        scored = model.transform(out)
        out = scored.select(*[F.col(c) for c in out.columns], F.col("prediction").alias(col))
        done.append(col)
    return out.select(*keep, *done)


def long_predictions(wide: DataFrame, keep, names) -> DataFrame:
    """One row per input row and model from the output of ``score_many``."""
    return (wide.unpivot(list(keep), [f"prediction_{n}" for n in names], "model", "prediction")
            .withColumn("model", F.regexp_replace("model", "^prediction_", "")))


def save_model(model: PipelineModel, path: str) -> str:
    """Write a fitted pipeline, replacing any model already at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Restore a saved pipeline, whatever its classifier."""
    return PipelineModel.load(path)


def stage_table(model: PipelineModel) -> list[tuple[int, str, list[str]]]:
    """``(index, stage kind, input columns)`` for each fitted stage."""
    rows = []
    for i, stage in enumerate(model.stages):
        if isinstance(stage, VectorAssembler):
            rows.append((i, "vector_assembler", list(stage.getInputCols())))
        elif isinstance(stage, StandardScalerModel):
            rows.append((i, "standard_scaler", [stage.getInputCol()]))
        else:
            kind = next((k for cls, k in _MODEL_KINDS.items() if isinstance(stage, cls)),
                        type(stage).__name__)
            rows.append((i, kind, [stage.getFeaturesCol()]))
    return rows


def training_summary(model: PipelineModel) -> dict:
    """Accuracy and weighted F1 that MLlib kept from fitting, for classifiers
    that keep a summary (regression and forest; a single tree keeps none)."""
    clf = fitted_classifier(model)
    if not getattr(clf, "hasSummary", False):
        raise ValueError(f"{type(clf).__name__} keeps no training summary")
    s = clf.summary
    return {"accuracy": float(s.accuracy), "f1": float(s.weightedFMeasure())}
