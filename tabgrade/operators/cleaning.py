"""Cleaning: from a raw file view to the clean table ``label, features...``.

The order matters and follows the classic trainer: incomplete rows are dropped
while every file column is still present (so a gap in an unused column still
removes the row), then names are cleaned, the target is renamed to ``label``
and the feature columns are selected in a fixed order. Each step is a lazy
projection or filter, so Catalyst fuses the chain into one scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_header_text, is_fractional, quote
from ..schema import FILE_COLUMNS, LABEL, REFERENCE_FEATURE_ORDER, TARGET, TableSpec, snake_name


def file_view(df: DataFrame, columns=FILE_COLUMNS) -> DataFrame:
    """The columns a lab file carries, in file order."""
    return df.select(*[quote(c) for c in columns])


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating point column, in any of
    ``subset`` (all columns by default). Repeated rows stay; dropping twice
    equals dropping once."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def require_columns(df: DataFrame, names) -> None:
    missing_names = [n for n in names if n not in df.columns]
    if missing_names:
        raise ValueError(f"missing column(s) {missing_names}; table has {df.columns}")


def with_label(df: DataFrame, target: str = TARGET, label: str = LABEL) -> DataFrame:
    """Rename the target column to ``label``. A missing target is an error,
    never a silent no-op."""
    require_columns(df, [target])
    if label in df.columns and label != target:
        raise ValueError(f"table already has a column named {label!r}")
    return df.withColumnRenamed(target, label)


def project(df: DataFrame, features=REFERENCE_FEATURE_ORDER, label: str = LABEL) -> DataFrame:
    """Keep the label and the named features, in that order."""
    require_columns(df, [label, *features])
    return df.select(quote(label), *[quote(f) for f in features])


def cleaned_names(names, to_snake_case: bool = False) -> list[str]:
    """Header names with stray quotes and blanks removed. Raises when two names
    clean to the same text, since a later select could not tell them apart."""
    out = [clean_header_text(n) for n in names]
    if to_snake_case:
        out = [snake_name(n) for n in out]
    seen, repeated = set(), []
    for n in out:
        if n in seen:
            repeated.append(n)
        seen.add(n)
    if repeated:
        raise ValueError(f"header names clean to the same text: {sorted(set(repeated))}")
    return out


def normalize_headers(df: DataFrame, to_snake_case: bool = False) -> DataFrame:
    """Rename every column to its clean header name in one projection."""
    return df.toDF(*cleaned_names(df.columns, to_snake_case))


def clean_table(df: DataFrame, spec: TableSpec = TableSpec(), to_snake_case: bool = True) -> DataFrame:
    """File view to clean table: clean names (refusing names that collide),
    drop incomplete rows over all columns, take the target as ``label`` (int)
    and the features (double) in spec order. A value that is not a number counts
    as missing. Renaming first changes no row,
    and rows are still dropped before the projection, so a gap in an unused
    column still removes the row."""
    named = normalize_headers(df, to_snake_case)
    complete = drop_incomplete(named)
    labelled = with_label(complete, spec.target)
    require_columns(labelled, spec.features)
    return drop_incomplete(labelled.select(F.col(LABEL).try_cast("int").alias(LABEL),
                                           *[F.col(quote(f)).try_cast("double").alias(f) for f in spec.features]))


def incomplete_reason(df: DataFrame, columns=FILE_COLUMNS):
    """Why a row is incomplete: ``null:COLUMN`` or ``nan:COLUMN`` for the first
    missing column in the given order; null when the row is complete."""
    reasons = []
    for c in columns:
        col = F.col(quote(c))
        expr = F.when(col.isNull(), F.lit(f"null:{c}"))
        if is_fractional(df, c):
            expr = expr.when(F.isnan(col), F.lit(f"nan:{c}"))
        reasons.append(expr)
    return F.coalesce(*reasons)


def dedupe_by_key(df: DataFrame, keys, exact_copies: bool = True) -> DataFrame:
    """One row per key.

    With ``exact_copies`` (rows sharing a key are copies of each other, such
    as a re-sent sample or a repeated log line), this is a ``distinct`` over
    the columns: a hash aggregation whose map-side partial step collapses the
    copies of a key before the shuffle, however many there are. Otherwise
    one arbitrary row per key is kept with ``dropDuplicates``, which Spark
    plans as a sort-based aggregation when rows carry strings.
    """
    require_columns(df, keys)
    return df.distinct() if exact_copies else df.dropDuplicates(list(keys))
