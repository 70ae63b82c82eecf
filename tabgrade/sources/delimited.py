"""Delimited text files: semicolon-separated lab files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(spark: SparkSession, path, sep: str = ";", multiline: bool = True,
                   schema=None, infer_schema: bool = True) -> DataFrame:
    """Read delimited text with a header, ``"`` quoting and Spark's default
    backslash escape. Parsing is permissive: short records get nulls and
    surplus fields are dropped.

    ``multiline=True`` keeps quoted line breaks inside one field, as lab files
    may hold them, but then a file is parsed by one task; with large single
    files and no quoted line breaks, ``multiline=False`` lets Spark split them.
    An explicit ``schema`` saves the extra pass that type inference costs;
    inferred types are decided per read, so the same column may come back as
    int from one file and double from another.
    """
    reader = (spark.read
              .option("header", True)
              .option("enforceSchema", False)
              .option("sep", sep)
              .option("quote", '"')
              .option("multiLine", multiline)
              .option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    df = reader.csv(path)
    # Spark makes repeated header names unique (``pH0``, ``pH1``); keep the
    # names exactly as the header record holds them, so that a later check can
    # refuse a file whose names collide instead of guessing which is which.
    names = header_record(spark, path, sep, multiline)
    return df.toDF(*names) if names is not None and len(names) == len(df.columns) else df


def header_record(spark: SparkSession, path, sep: str = ";", multiline: bool = True):
    """The first record of the (first) file as parsed with the same options:
    the header names before any renaming. One small read of the first file."""
    first = (spark.read.option("header", False).option("sep", sep).option("quote", '"')
             .option("multiLine", multiline).csv(path).first())
    return None if first is None else [("" if v is None else v) for v in first]
