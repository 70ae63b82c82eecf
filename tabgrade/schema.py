"""Column names and layouts shared by every job.

A wine sample carries eleven measurements and an integer grade. Files name
the columns in plain words ("fixed acidity"); tables use snake_case
("fixed_acidity"). The classic clean table puts the label first and the
features in a fixed order that several saved models depend on, so that order
is kept here once.
"""

from __future__ import annotations

from dataclasses import dataclass

# The twelve column names of a lab file, in file order, as written in headers.
FILE_HEADER_NAMES = (
    "fixed acidity",
    "volatile acidity",
    "citric acid",
    "residual sugar",
    "chlorides",
    "free sulfur dioxide",
    "total sulfur dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
    "quality",
)


def snake_name(header_name: str) -> str:
    """Table name of a file column: lower case, blanks turned into underscores."""
    return "_".join(header_name.lower().split())


# The same twelve columns under their table names, in file order.
FILE_COLUMNS = tuple(snake_name(n) for n in FILE_HEADER_NAMES)
TARGET = "quality"
LABEL = "label"
MEASUREMENTS = FILE_COLUMNS[:-1]

# Feature order of the classic clean table: file order reversed, except that
# the two sulfur dioxide columns keep their file order.
REFERENCE_FEATURE_ORDER = (
    "alcohol",
    "sulphates",
    "ph",
    "density",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "chlorides",
    "residual_sugar",
    "citric_acid",
    "volatile_acidity",
    "fixed_acidity",
)

SPLITS = ("train", "valid", "test")


@dataclass(frozen=True)
class TableSpec:
    """Which column is the target and which columns, in order, are features."""

    target: str = TARGET
    features: tuple[str, ...] = REFERENCE_FEATURE_ORDER

    def with_features(self, features) -> "TableSpec":
        return TableSpec(self.target, tuple(features))


WINE = TableSpec()
