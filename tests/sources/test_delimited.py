from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tallymill.sources import delimited
from tests.support import assert_rows_equal, read_tree, settings, write_tree

null_markers = st.sampled_from(["NULL", "\\N", '""', "007"])
edge_case_text = (
    st.none() | st.text('a ,|\t"\\\r\n#é🎧\x00\ufeff', max_size=6) | null_markers
)


def test_infers_narrowest_column_types_across_files(spark, tmp_path):
    columns = {
        "int": ("007", "-5"),
        "bigint": ("1", "5000000000"),
        "double": ("1", "2.5e3"),
        "date": ("2024-02-29", ""),
        "boolean": ("TRUE", "false"),
        "string_na": ("1", "n/a"),
        "string_space": ("1", " 2"),
        "string_suffix": ("1", "1d"),
        "string_day": ("2024-02-29", "2023-02-29"),
        "string_empty": ("", ""),
    }
    header = ",".join(columns)
    files = {
        f"{i}.csv": f"{header}\n{','.join(row)}\n"
        for i, row in enumerate(zip(*columns.values()))
    }
    df = delimited.load_csv(spark, write_tree(tmp_path, files))
    assert df.dtypes == [(name, name.split("_")[0]) for name in columns]
    expected = [(7, 1, 1, date(2024, 2, 29), True), (-5, 5000000000, 2500, None, False)]
    assert_rows_equal(df.select(df.columns[:5]), expected)


def test_ragged_rows_are_padded_or_truncated(spark, tmp_path):
    input_dir = write_tree(
        tmp_path, {"a.csv": 'id,note\n1\n\n2, x ,extra\n3,"a, \\"b\\""\n4,""\n'}
    )
    assert_rows_equal(
        delimited.load_csv(spark, input_dir),
        [(1, None), (2, " x "), (3, 'a, "b"'), (4, None)],
    )


def test_loads_each_input_as_separate_dataframe(spark, tmp_path):
    write_tree(tmp_path, {"a.csv": "x\n1\n", "b.csv": "y,z\n"})
    dfs = delimited.load_csv_inputs(
        spark, {name: str(tmp_path / f"{name}.csv") for name in "ab"}
    )
    dtypes = {name: df.dtypes for name, df in dfs.items()}
    assert dtypes == {"a": [("x", "int")], "b": [("y", "string"), ("z", "string")]}


def test_parses_valid_records_and_flags_malformed_records(spark):
    cases = {
        '1,2.50," a, \\"b\\" "': ("ok", 1, Decimal("2.50"), ' a, "b" '),
        ",,": ("ok", None, None, None),
        "1,2.50": ("field_count", None, None, None),
        "x,2.50,a,": ("field_count", None, None, None),
        "n/a,2.50,a": ("bad_value", None, None, None),
        "1.0,2.50,a": ("bad_value", None, None, None),
        "3000000000,2.50,a": ("bad_value", None, None, None),
        "1,2.505,a": ("bad_value", None, None, None),
        "1,100.00,a": ("bad_value", None, None, None),
    }
    lines_df = spark.createDataFrame([(line,) for line in cases], "line string")
    parsed_df = delimited.parse_records(
        lines_df, "line", StructType.fromDDL("n int, amount decimal(4,2), note string")
    )
    assert_rows_equal(parsed_df, [(line, *result) for line, result in cases.items()])


@pytest.mark.parametrize(
    ("sep", "escape"), [("\t", delimited.DOUBLED_QUOTE), ("|", delimited.BACKSLASH)]
)
@given(
    rows=st.lists(st.tuples(edge_case_text, edge_case_text), min_size=150, max_size=200)
)
def test_csv_round_trip_preserves_arbitrary_text(
    spark, tmp_path_factory, sep, escape, rows
):
    df = spark.createDataFrame(rows, "a string, b string")
    path = str(tmp_path_factory.mktemp("csv") / "out")
    delimited.write_csv(df, path, sep, escape)
    assert_rows_equal(delimited.read_export(spark, path, df.schema, sep, escape), rows)


def test_single_column_round_trip_preserves_null_rows(spark, tmp_path):
    df = spark.createDataFrame([("a",), (None,), ("",), (" ",), (None,)], "only string")
    empty_as_null = [("a",), (None,), (None,), (" ",), (None,)]
    delimited.write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(
        delimited.read_export(spark, str(tmp_path / "out"), df.schema), empty_as_null
    )


def test_csv_round_trip_preserves_precision(spark, tmp_path):
    rows = [
        (
            Decimal("-0.10"),
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            date(1, 1, 1),
            1 / 3,
        ),
        (None,) * 4,
    ]
    df = spark.createDataFrame(
        rows, "m decimal(12,2), t timestamp_ntz, d date, x double"
    )
    delimited.write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(
        delimited.read_export(spark, str(tmp_path / "out"), df.schema), rows
    )


@pytest.mark.parametrize(("single_file", "files"), [(False, 3), (True, 1)])
def test_writes_header_to_every_file_and_rejects_overwrite(
    spark, tmp_path, single_file, files
):
    output_dir = tmp_path / "out"
    delimited.write_csv(
        spark.range(9, numPartitions=3), str(output_dir), single_file=single_file
    )
    assert [path.read_text()[:3] for path in output_dir.glob("*.csv")] == [
        "id\n"
    ] * files
    original_files = read_tree(output_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        delimited.write_csv(spark.range(1), str(output_dir))
    assert read_tree(output_dir) == original_files


def test_single_file_export_preserves_sort_order(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        delimited.write_csv(
            spark.range(500).orderBy("id", ascending=False),
            str(tmp_path / "out"),
            single_file=True,
        )
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text().split() == ["id", *map(str, range(499, -1, -1))]


def test_backslash_escapes_only_quotes_by_default(spark, tmp_path):
    cases = {
        r'"\\srv\share, x"': r"\\srv\share, x",
        r"\\srv\share": r"\\srv\share",
        r'"a\\"b, \"c\""': r'a\"b, "c"',
    }
    input_dir = write_tree(
        tmp_path, {"a.csv": "".join(f"{field},1\n" for field in ["memo", *cases])}
    )
    expected = [(text, 1) for text in cases.values()]
    assert_rows_equal(delimited.load_csv(spark, input_dir), expected)
    lines_df = spark.createDataFrame(
        [(f"{field},1",) for field in cases], "line string"
    )
    parsed_df = delimited.parse_records(
        lines_df, "line", StructType.fromDDL("memo string, n int")
    )
    assert_rows_equal(parsed_df.select("memo", "n"), expected)
    assert (
        delimited.load_csv(spark, input_dir, doubled_backslashes=True).first().memo
        == r"\srv\share, x"
    )
