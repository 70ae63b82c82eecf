import math

import pytest
from pyspark.sql import functions as F

from tabgrade.operators.cleaning import (clean_table, cleaned_names, drop_incomplete,
                                         incomplete_reason, normalize_headers, project, with_label)
from tabgrade.functions.columns import clean_header_text, normalize_label_text
from tabgrade.schema import FILE_COLUMNS, REFERENCE_FEATURE_ORDER

NAN = float("nan")


def test_drop_incomplete_removes_null_and_nan_keeps_repeats(spark):
    df = spark.createDataFrame(
        [(1.0, 2, 5), (1.0, 2, 5), (None, 2, 5), (NAN, 2, 5), (1.0, None, 5), (3.0, 4, 6)],
        "x double, y int, quality int")
    out = drop_incomplete(df)
    assert sorted(out.collect()) == sorted([(1.0, 2, 5), (1.0, 2, 5), (3.0, 4, 6)])
    assert sorted(drop_incomplete(out).collect()) == sorted(out.collect())


def test_gap_in_unused_column_still_drops_row(spark):
    df = spark.createDataFrame([(1.0, None, 5), (2.0, "x", 6)], "a double, unused string, quality int")
    out = project(with_label(drop_incomplete(df)), ["a"])
    assert out.collect() == [(6, 2.0)]


def test_with_label_requires_target(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    with pytest.raises(ValueError, match="quality"):
        with_label(df)


def test_both_dirty_header_shapes_clean_alike():
    every = '"""a b"""";""""c d"""";""""y"""""'.split(";")
    first = '"""a b""";"c d";"y"'.split(";")
    assert cleaned_names(every) == ["a b", "c d", "y"]
    assert cleaned_names(first) == ["a b", "c d", "y"]
    assert cleaned_names(cleaned_names(every)) == ["a b", "c d", "y"]


def test_header_trim_matches_java_trim():
    assert clean_header_text("\t pH \x0b") == "pH"
    assert clean_header_text(" pH") == " pH"  # not a control character: kept


def test_names_that_clean_alike_are_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`a` int, `\"a\"` int")
    with pytest.raises(ValueError, match="same text"):
        normalize_headers(df)


def test_clean_table_layout(spark):
    names = ['"fixed acidity"', "volatile acidity", "citric acid", "residual sugar", "chlorides",
             "free sulfur dioxide", "total sulfur dioxide", "density", "pH", "sulphates", "alcohol",
             '"quality"']
    row = tuple(float(i) for i in range(11)) + (6,)
    df = spark.createDataFrame([row, row], ", ".join(f"`{n}` {'double' if i < 11 else 'int'}"
                                                     for i, n in enumerate(names)))
    out = clean_table(df)
    assert out.columns == ["label", *REFERENCE_FEATURE_ORDER]
    assert out.count() == 2
    first = out.first()
    assert first["label"] == 6 and first["fixed_acidity"] == 0.0 and first["alcohol"] == 10.0


def test_incomplete_reason_names_first_gap(spark):
    cols = ", ".join(f"{c} double" for c in FILE_COLUMNS[:-1]) + ", quality int"
    full = [1.0] * 11 + [5]
    r1 = list(full)
    r1[3] = NAN
    r1[7] = None
    r2 = list(full)
    r2[11] = None
    df = spark.createDataFrame([tuple(full), tuple(r1), tuple(r2)], cols)
    reasons = [r[0] for r in df.select(incomplete_reason(df)).collect()]
    assert reasons == [None, "nan:residual_sugar", "null:quality"]


def test_wine_type_normalisation(spark):
    # made-up type text with stray case, blanks and a zero-width space
    df = spark.createDataFrame([("Red",), (" red",), ("RED ",), ("w​hite",), (None,)], "t string")
    got = [r[0] for r in df.select(normalize_label_text(F.col("t"))).collect()]
    assert got == ["red", "red", "red", "white", "unknown"]
