import io
import zipfile
from datetime import date, datetime
from decimal import Decimal
from xml.dom import minidom

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc

from tallymill.sources.workbooks import (
    SheetTooLarge,
    Workbook,
    read_workbook,
    read_workbooks,
    reading,
    write_workbook,
    write_workbooks_by_key,
)
from tallymill.sources.workbooks.packing import Layout, write_xlsx
from tallymill.sources.workbooks.writing import MAX_ROWS
from tests.sheets import build_workbook, build_row_xml, parse_sheets, read_sheet_values
from tests.support import assert_rows_equal, read_tree, settings, write_tree

SHARED_STRINGS = (
    '<si><r><t xml:space="preserve"> two </t></r><r><rPr><b/></rPr><t>runs</t></r><rPh><t>hint</t></rPh></si>'
    "<si><t>a_x000D_b _x005F_x000D_</t></si><si><t/></si>"
)
CELL_CASES = {
    '<c t="s"><v>0</v></c>': (" two runs", None, None, None),
    '<c t="s"><v>1</v></c>': ("a\rb _x000D_", None, None, None),
    '<c t="inlineStr"><is><t>007</t></is></c>': ("007", None, None, None),
    '<c t="str"><f>A1</f><v>computed</v></c>': ("computed", None, None, None),
    "<c><v>7.0</v></c>": ("7", 7, 7.0, None),
    "<c><v>9.000000523E9</v></c>": ("9000000523", 9000000523, 9000000523.0, None),
    '<c s="3"><v>2.50</v></c>': ("2.50", None, 2.5, None),
    '<c t="b"><v>0</v></c>': ("False", None, None, False),
    '<c s="1"><v>43922</v></c>': ("2020-04-01 00:00:00", None, None, None),
    '<c s="2"><v>45361.104166</v></c>': ("2024-03-10 02:30:00", None, None, None),
    '<c t="d"><v>2020-04-01T08:30:00</v></c>': (
        "2020-04-01 08:30:00",
        None,
        None,
        None,
    ),
}


def test_reads_all_cell_types(spark, tmp_path):
    rows = build_row_xml("text", "whole", "number", "flag") + "".join(
        f"<row>{cell * 4}</row>" for cell in CELL_CASES
    )
    rows += '<row><c t="s"><v>2</v></c><c s="1"/><c t="e"><v>#N/A</v></c></row>'
    input_dir = write_tree(
        tmp_path,
        {
            "a.xlsx": build_workbook(
                {"Other": build_row_xml("x"), "Data": rows}, SHARED_STRINGS
            )
        },
    )
    schema = "text string, whole bigint, number double, flag boolean"
    df = read_workbooks(spark, input_dir, "Data").table(schema, origin=())
    assert_rows_equal(df, CELL_CASES.values())


def test_resolves_columns_by_name_and_preserves_row_numbers(spark, tmp_path):
    sparse_rows = '<row r="7"><c r="B7"><v>5</v></c></row><row r="9"><c r="AA9"><v>1</v></c></row>'
    files = {
        "one.xlsx": build_workbook({"Data": build_row_xml("a", "b") + sparse_rows}),
        "sub dir/two.xlsx": build_workbook(
            {"Data": build_row_xml("b", "c", "b") + build_row_xml(1.5, "x", 3)}
        ),
    }
    cells = read_workbooks(spark, write_tree(tmp_path, files), "Data")
    expected = [
        ("one.xlsx", 7, None, 5),
        ("one.xlsx", 9, None, None),
        ("sub dir/two.xlsx", 2, None, 1.5),
    ]
    assert_rows_equal(cells.table("a string, b double"), expected)
    assert (
        cells.infer_schema(["c"]).simpleString()
        == "struct<c:string,a:string,b:double,b_2:bigint,column_AA:bigint>"
    )


def test_supports_1904_date_system(spark, tmp_path):
    rows = build_row_xml("d") + '<row><c s="1"><v>1</v></c></row>'
    workbook = build_workbook({"Data": rows}, properties='<workbookPr date1904="1"/>')
    cells = read_workbooks(spark, write_tree(tmp_path, {"a.xlsx": workbook}))
    assert_rows_equal(
        cells.table(cells.infer_schema(), origin=()), [(date(1904, 1, 2),)]
    )


def test_corrupt_files_are_reported_and_skipped(spark, tmp_path):
    # The invalid files below are intentionally corrupted for this test.
    valid_workbook = build_workbook({"Data": build_row_xml("a") + build_row_xml(1)})
    files = {
        "good.xlsx": valid_workbook,
        "cut.xlsx": valid_workbook[:-40],
        "empty.xlsx": b"",
        "torn.xlsx": build_workbook(
            {"Data": build_row_xml("a") + build_row_xml(2) * 5000 + "<row>"}
        ),
        "other.xlsx": build_workbook({"data": build_row_xml("a") + build_row_xml(3)}),
    }
    cells = read_workbooks(spark, write_tree(tmp_path, files), "Data")
    assert_rows_equal(cells.table("a int"), [("good.xlsx", 2, 1)])
    errors = {path: error.split(":")[0] for path, error in cells.problems().collect()}
    unreadable = dict.fromkeys(["cut.xlsx", "empty.xlsx", "torn.xlsx"], "unreadable")
    assert errors == unreadable | {"other.xlsx": "no sheet named Data"}
    with pytest.raises(ValueError, match="unreadable"):
        read_workbook(spark, str(tmp_path / "cut.xlsx"))


def test_writes_values_with_native_cell_types(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 5)
    rows = [
        (
            2**53 - 1,
            Decimal("0.000001"),
            True,
            date(2024, 2, 29),
            timestamp,
            "=1+1",
            None,
        )
    ]
    schema = "n bigint, m decimal(9,6), b boolean, d date, t timestamp_ntz, `a.b` string, x int"
    df = spark.createDataFrame(rows, schema)
    path = tmp_path / "book.xlsx"
    write_workbook(df, str(path))
    assert read_sheet_values(path.read_bytes(), "Sheet") == {
        1: dict(zip("ABCDEFG", df.columns)),
        2: {
            "A": 2**53 - 1,
            "B": 0.000001,
            "C": True,
            "D": datetime(2024, 2, 29),
            "E": timestamp,
            "F": "=1+1",
        },
    }
    assert_rows_equal(read_workbook(spark, str(path)).table(df.schema, origin=()), rows)
    with zipfile.ZipFile(path) as archive:
        declared_parts = minidom.parseString(
            archive.read("[Content_Types].xml")
        ).getElementsByTagName("Override")
        assert all(
            minidom.parseString(archive.read(part.getAttribute("PartName")[1:]))
            for part in declared_parts
        )


def test_writes_infinity_and_nan_as_text(spark, tmp_path):
    df = spark.createDataFrame(
        [(float("-inf"), float("nan"), 1e300)], "a double, b double, c double"
    )
    write_workbook(df, str(tmp_path / "b.xlsx"))
    assert read_sheet_values((tmp_path / "b.xlsx").read_bytes(), "Sheet")[2] == {
        "A": "-Infinity",
        "B": "NaN",
        "C": 1e300,
    }


text_fragments = st.sampled_from(
    [
        "_x000D_",
        "_x005F",
        "_",
        "<>",
        "&amp;",
        "]]>",
        "\r",
        "\n",
        "\t",
        " ",
        "\x00",
        "\x1f",
        "\uffff",
        "🎧",
        "0",
    ]
)


@given(
    st.lists(
        st.none() | st.lists(text_fragments, max_size=5).map("".join),
        min_size=80,
        max_size=100,
    )
)
def test_workbook_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = str(tmp_path_factory.mktemp("book") / "b.xlsx")
    write_workbook(df, path)
    assert_rows_equal(
        read_workbook(spark, path).table(df.schema, origin=(), keep_empty_text=True), df
    )


def test_preserves_row_order_across_partitions_and_overwrites_existing_file(
    spark, tmp_path
):
    write_tree(tmp_path, {"b.xlsx": "old"})
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_workbook(spark.range(500).orderBy(desc("id")), str(tmp_path / "b.xlsx"))
    rows = read_sheet_values(read_tree(tmp_path).popitem()[1], "Sheet")
    assert [cells["A"] for cells in rows.values()] == ["id", *range(499, -1, -1)]
    assert list(rows) == list(range(1, 502))


def test_report_layout(spark, tmp_path):
    workbook = Workbook(spark)
    workbook.add_sheet("R&D", spark.range(1), comment="About <this>")
    workbook.add_sheet("none", spark.range(0), comment="")
    workbook.save(str(tmp_path / "r.xlsx"))
    content = (tmp_path / "r.xlsx").read_bytes()
    assert read_sheet_values(content, "R&D") == {
        1: {"A": "About <this>"},
        8: {"A": "id"},
        9: {"A": 0},
    }
    assert read_sheet_values(content, "none") == {8: {"A": "id"}}
    for sheet in parse_sheets(content).values():
        assert [
            merged.getAttribute("ref")
            for merged in sheet.getElementsByTagName("mergeCell")
        ] == ["A1:F6"]
        widths = sheet.getElementsByTagName("col")[0]
        assert [widths.getAttribute(name) for name in ("min", "max", "width")] == [
            "1",
            "10",
            "20",
        ]


@pytest.mark.parametrize("name", ["", "a/b", "x" * 32, "'quoted'", "FIRST"])
def test_rejects_invalid_and_duplicate_sheet_names(spark, name):
    workbook = Workbook(spark)
    workbook.add_sheet("first", spark.range(1))
    with pytest.raises(ValueError, match="sheet"):
        workbook.add_sheet(name, spark.range(1))


def test_exceeding_excel_limits_raises_without_writing_files(spark, tmp_path):
    with pytest.raises(SheetTooLarge):
        write_workbook(spark.range(MAX_ROWS), str(tmp_path / "b.xlsx"))
    with pytest.raises(SheetTooLarge, match="big True"):
        write_workbooks_by_key(
            spark.range(MAX_ROWS + 5).withColumn("big", col("id") >= 5),
            "big",
            str(tmp_path),
        )
    with pytest.raises(PySparkException, match="32,767"):
        write_workbook(
            spark.createDataFrame([("🎧" * 16_384,)], "text string"),
            str(tmp_path / "b.xlsx"),
        )
    assert read_tree(tmp_path) == {}


def test_writes_one_file_per_key_within_output_directory(spark, tmp_path):
    keys = [
        "Label",
        "LABEL",
        "Label ",
        "../../up",
        "a/b:c",
        "",
        "null",
        None,
        "é" * 400,
    ]
    df = spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)] * 2, "key string, n int"
    )
    results = write_workbooks_by_key(df, "key", str(tmp_path / "out")).collect()
    output_files = read_tree(tmp_path)
    assert len({name.lower() for name in output_files}) == len(results) == len(keys)
    for key, name, row_count in results:
        assert row_count == 2
        row = {"A": keys.index(key)}
        assert read_sheet_values(output_files[f"out/{name}"], "Sheet") == {
            1: {"A": "n"},
            2: row,
            3: row,
        }


def test_writes_large_sheet_using_zip64(monkeypatch):
    stream = io.BytesIO()
    cell = '<c r="A<>"><v>7</v></c>'
    with monkeypatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", 5000)
        write_xlsx(stream, [Layout("Big")], [(0, cell)] * 1000)
    assert len(read_sheet_values(stream.getvalue(), "Big")) == 1000


def test_parser_yields_large_sheet_in_batches():
    input_batch = pa.record_batch(
        {"path": ["a"], "content": [build_workbook({"Data": build_row_xml(1) * 9000})]}
    )
    batches = list(
        reading._parse_files(
            iter([input_batch]), None, 1, pa.schema({"row_no": pa.int32()})
        )
    )
    assert len(batches) == 5 and batches[-1]["row_no"][-1].as_py() == 9000
