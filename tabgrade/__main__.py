"""Command line for the two batch programs: the trainer and the scorer.

    python -m tabgrade train --train train.csv --valid valid.csv --models /shared/models
    python -m tabgrade score --file test.csv --models /shared/models

Both take their Spark settings (master, memory, ``spark.checkpoint.dir``)
from ``spark-submit`` or ``spark-defaults.conf`` and print their reports as
tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .operators.models import KINDS
from .plans.training import evaluate_saved_models, train_and_compare


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tabgrade")
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train", help="fit, validate and save the three classifiers")
    train.add_argument("--train", required=True, help="labelled ;-separated training file or folder")
    train.add_argument("--valid", required=True, help="labelled ;-separated validation file or folder")
    train.add_argument("--models", required=True, help="folder to save one model per classifier in")
    score = sub.add_parser("score", help="score a labelled file with saved models")
    score.add_argument("--file", required=True, help="labelled ;-separated file or folder")
    score.add_argument("--models", required=True, help="folder holding the saved models")
    score.add_argument("--target", default="quality", help="name of the grade column")
    for command in (train, score):
        command.add_argument("--split-files", action="store_true",
                             help="let several tasks read one large file; it must not have line breaks inside quotes")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tabgrade-{args.command}").getOrCreate()
    if args.command == "train":
        result = train_and_compare(spark, args.train, args.valid, args.models, multiline=not args.split_files)
        for name, preview in result.clean_previews.items():
            print(f"clean {name} rows")
            preview.show()
        for name, preview in result.previews.items():
            print(f"validation predictions of {name}")
            preview.show(truncate=False)
        if result.training_metrics is not None:
            print("training rows")
            result.training_metrics.show()
        print("validation rows")
        result.metrics.show()
    else:
        paths = {k: f"{args.models.rstrip('/')}/{k}" for k in KINDS}
        evaluate_saved_models(spark, args.file, paths, args.target, multiline=not args.split_files).show()


if __name__ == "__main__":
    main()
