"""Feature preparation: packing measurements into one vector per row and
optional scaling. Stages are stock ``pyspark.ml`` stages, so they run in the
JVM and are saved inside a model's pipeline, and scoring later needs only the
raw measurement columns."""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LABEL, TableSpec

FEATURES = "features"
SCALED = "scaled_features"


def assembler_inputs(spec: TableSpec, include_label: bool = False, label: str = LABEL) -> list[str]:
    """Vector slots in order. ``include_label`` reproduces a known faulty layout
    that puts the label in slot 0 and leaks the answer into the features."""
    return [label, *spec.features] if include_label else list(spec.features)


def assembler(spec: TableSpec, include_label: bool = False, label: str = LABEL,
              output_col: str = FEATURES) -> VectorAssembler:
    """Packs the feature columns, in order, into one vector; integer columns
    widen to double and a null fails the job, so clean rows first."""
    return VectorAssembler(inputCols=assembler_inputs(spec, include_label, label),
                           outputCol=output_col, handleInvalid="error")


def scaler(input_col: str = FEATURES, output_col: str = SCALED) -> StandardScaler:
    """Divides each slot by its sample standard deviation on the fitting rows,
    without centring; a constant slot becomes 0.0."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True)


def featurize(train: DataFrame, valid: DataFrame, spec: TableSpec, include_label: bool = False):
    """One feature layout for both tables, each kept as ``(label, features)``."""
    va = assembler(spec, include_label)
    return (va.transform(train).select(LABEL, FEATURES),
            va.transform(valid).select(LABEL, FEATURES))


def as_array(col: str = FEATURES):
    """A vector column as ``array<double>``, for output tables and hashing."""
    return vector_to_array(F.col(col), "float64")
