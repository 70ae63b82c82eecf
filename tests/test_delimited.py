import pytest
from pyspark.ml.functions import vector_to_array

from tabgrade.operators.features import assembler, scaler
from tabgrade.plans.training import read_clean_file
from tabgrade.schema import FILE_HEADER_NAMES, REFERENCE_FEATURE_ORDER, TableSpec
from tabgrade.sources.delimited import read_delimited

STRAY_ALL = ";".join([f'"""{FILE_HEADER_NAMES[0]}""""']
                     + [f'""""{n}""""' for n in FILE_HEADER_NAMES[1:-1]]
                     + [f'""""{FILE_HEADER_NAMES[-1]}"""""'])
STRAY_FIRST = ";".join([f'"""{FILE_HEADER_NAMES[0]}"""'] + [f'"{n}"' for n in FILE_HEADER_NAMES[1:]])
ROW = "8.3;0.42;0.17;2.7;0.061;19;48;0.9951;3.27;0.71;10.6;5"


def write(folder, name, lines):
    path = f"{folder}/{name}.csv"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


@pytest.mark.parametrize("header", [STRAY_ALL, STRAY_FIRST, ";".join(FILE_HEADER_NAMES)])
def test_every_header_shape_gives_the_clean_table(spark, scratch, header):
    body = [ROW, ROW, "6.1;0.36;0.29;1.4;0.083;17;52;0.9946;3.41;0.59;12.1;6",
            "6.1;;0.29;1.4;0.083;17;52;0.9946;3.41;0.59;12.1;6",    # empty field: dropped
            "NaN;0.36;0.29;1.4;0.083;17;52;0.9946;3.41;0.59;12.1;6",  # NaN: dropped
            "1;2",                                               # short row: dropped
            ROW + ";99"]                                         # long row: kept, surplus dropped
    clean = read_clean_file(spark, write(scratch, "f", [header, *body]))
    assert clean.columns == ["label", *REFERENCE_FEATURE_ORDER]
    rows = clean.collect()
    assert len(rows) == 4
    assert sorted(r["label"] for r in rows) == [5, 5, 5, 6]
    assert dict(clean.dtypes)["free_sulfur_dioxide"] == "double"


def test_bad_token_turns_column_to_text(spark, scratch):
    path = write(scratch, "g", [STRAY_FIRST, ROW, "n/a;0.36;0.29;1.4;0.083;17;52;0.9946;3.41;0.59;12.1;6"])
    raw = read_delimited(spark, path)
    assert raw.dtypes[0][1] == "string" and raw.count() == 2


def test_quoted_separator_and_line_break_stay_in_one_field(spark, scratch):
    path = write(scratch, "h", ['"a";"b";"c"', '"x;y";"1', '2";3'])
    rows = read_delimited(spark, path, infer_schema=False).collect()
    assert len(rows) == 1 and rows[0][0] == "x;y" and rows[0][1] == "1\n2"


def test_missing_target_and_colliding_names_are_errors(spark, scratch):
    no_target = write(scratch, "i", [";".join(FILE_HEADER_NAMES[:-1]), ROW.rsplit(";", 1)[0]])
    with pytest.raises(ValueError, match="quality"):
        read_clean_file(spark, no_target)
    twice = write(scratch, "j", ['"pH";pH;quality', "3.1;3.2;5"])
    with pytest.raises(ValueError, match="same text"):
        read_clean_file(spark, twice, TableSpec(features=("ph",)))


def test_header_only_file_is_empty(spark, scratch):
    assert read_clean_file(spark, write(scratch, "k", [STRAY_ALL])).count() == 0


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 2.0, 1.0), (2, 2.0, 3.0), (1, 2.0, 5.0)], "label int, a double, b double")
    spec = TableSpec(features=("a", "b"))
    feats = assembler(spec).transform(df)
    out = scaler().fit(feats).transform(feats).select(vector_to_array("scaled_features").alias("v"))
    values = [r["v"] for r in out.collect()]
    assert all(v[0] == 0.0 for v in values)
    assert [round(v[1], 9) for v in values] == [0.5, 1.5, 2.5]  # b / 2, its sample deviation


def test_a_value_that_is_no_number_drops_only_its_row(spark, scratch):
    path = write(scratch, "l", [STRAY_FIRST, ROW, "n/a" + ROW[3:], ROW[:-1] + "good"])
    assert read_clean_file(spark, path).count() == 1
    assert read_clean_file(spark, path, multiline=False).count() == 1
