import csv
from collections import defaultdict
from datetime import datetime

from tallymill.jobs.rosters import providers, uploads
from tests.sheets import as_text, build_workbook, read_provider_records, build_row_xml
from tests.support import assert_rows_equal, connect_duckdb, write_tables, write_tree


def test_roster_matches_reference_implementation(spark, data_dir):
    versions = defaultdict(list)
    for path, uploaded_at, content in (
        connect_duckdb(data_dir).sql("FROM workbooks").fetchall()
    ):
        for row_no, record in read_provider_records(content).items():
            key = as_text(record.get("prov_npi")), as_text(record.get("bdc_pgm"), 4)
            values = (
                as_text(record.get("bdc_sub_pgm"), 4),
                as_text(record.get("prov_name")),
                path,
            )
            versions[key].append((uploaded_at, path, row_no, values))
    expected = [
        (*key, *max(rows)[-1], len(rows))
        for key, rows in versions.items()
        if None not in key
    ]
    assert_rows_equal(providers.current_roster(spark, data_dir), expected)


def test_roster_keeps_latest_record_even_with_empty_cells(spark, tmp_path):
    header = build_row_xml("prov_npi", "bdc_pgm", "prov_name")
    sheets = [
        (
            "z.xlsx",
            1,
            build_row_xml(1, 7, "oldest")
            + build_row_xml(2, 7, "only")
            + build_row_xml(None, 7, "no number"),
        ),
        ("a.xlsx", 2, build_row_xml("1", "0007", "lesser path")),
        (
            "b.xlsx",
            2,
            build_row_xml(1, "7", "earlier row")
            + build_row_xml(1, 7, "")
            + build_row_xml(3, "", "no programme"),
        ),
    ]
    files = [
        (path, datetime(2024, 1, day), build_workbook({"Providers": header + rows}))
        for path, day, rows in sheets
    ]
    roster_df = providers.current_roster(
        spark, write_tables(spark, tmp_path, workbooks=files)
    )
    assert_rows_equal(
        roster_df,
        [
            ("1", "0007", None, None, "b.xlsx", 4),
            ("2", "0007", None, "only", "z.xlsx", 1),
        ],
    )


def test_read_providers_skips_empty_rows_and_nulls_type_mismatches(spark, tmp_path):
    rows = (
        build_row_xml("beds", "prov_npi", "score")
        + build_row_xml(2.5, 12, 3)
        + build_row_xml("", None)
        + build_row_xml(4, " 012", "n/a")
    )
    providers_df = providers.read_providers(
        spark, write_tree(tmp_path, {"a b.xlsx": build_workbook({"Providers": rows})})
    )
    expected = [
        ("a b.xlsx", 2, "12", None, 3.0, None),
        ("a b.xlsx", 4, " 012", 4, None, None),
    ]
    assert_rows_equal(
        providers_df.select("path", "row_no", "prov_npi", "beds", "score", "active"),
        expected,
    )


def test_csv_zero_pads_codes_and_preserves_other_columns(spark, tmp_path, caplog):
    files = {
        "in/a.xlsx": build_workbook(
            {
                "Providers": build_row_xml("bdc_pgm", "ward", "beds")
                + build_row_xml(7, ' "East"\n', 12)
            }
        ),
        "in/b.xlsx": build_workbook(
            {
                "Providers": build_row_xml("Beds", "bdc_sub_pgm", "bdc_pgm")
                + build_row_xml(3, -5, "12345")
            }
        ),
        "in/c.xlsx": build_workbook({"Notes": build_row_xml("nothing")}),
    }
    write_tree(tmp_path, files)
    providers.convert_to_csv(
        spark, str(tmp_path / "in"), "Providers", str(tmp_path / "out")
    )
    parts = [
        part.read_text().splitlines(True) for part in (tmp_path / "out").glob("*.csv")
    ]
    records = [row for lines in parts for row in csv.DictReader(lines)]
    non_empty_values = {
        row["path"]: {
            name: value for name, value in row.items() if value and name != "path"
        }
        for row in records
    }
    assert non_empty_values == {
        "a.xlsx": {"bdc_pgm": "0007", "ward": ' "East"\n', "beds_2": "12"},
        "b.xlsx": {"bdc_pgm": "12345", "bdc_sub_pgm": "00-5", "Beds": "3"},
    }
    assert "c.xlsx: no sheet named Providers" in caplog.text


def test_audit_and_profile_match_reference_implementation(spark, data_dir):
    first_path_by_content = {}
    expected_audit = []
    values_by_column = defaultdict(list)
    for path, _, content in (
        connect_duckdb(data_dir)
        .sql("FROM workbooks ORDER BY uploaded_at, path")
        .fetchall()
    ):
        records = read_provider_records(content).values()
        expected_audit.append((path, len(records), first_path_by_content.get(content)))
        first_path_by_content.setdefault(content, path)
        for name, value in (cell for record in records for cell in record.items()):
            values_by_column[name].append(value)
    assert_rows_equal(
        uploads.upload_audit(spark, data_dir).select("path", "data_rows", "copy_of"),
        expected_audit,
    )
    profile_df = uploads.column_profile(spark, data_dir).filter("filled > 0")
    assert_rows_equal(
        profile_df.select("column_name", "filled"),
        [(name, len(values)) for name, values in values_by_column.items()],
    )


def test_audit_and_profile_handle_edge_case_uploads(spark, tmp_path):
    date_cell = '<c s="1"><v>1</v></c>'
    timestamp_cell = '<c s="1"><v>1.5</v></c>'
    bool_cell = '<c t="b"><v>1</v></c>'
    text_columns = providers.TEXT_COLUMNS
    mixed_workbook = build_workbook(
        {
            "Providers": build_row_xml(*text_columns)
            + build_row_xml(1, 1, 1)
            + build_row_xml("")
            + build_row_xml(2, 2.5, "x")
        }
    )
    date_rows = (
        build_row_xml("eff_dt", "end_dt", "ok")
        + f"<row>{date_cell}{date_cell}{bool_cell}</row><row>{date_cell}{timestamp_cell}</row>"
    )
    # The truncated file is synthetic test data.
    contents = {
        "z.xlsx": mixed_workbook,
        "again.xlsx": mixed_workbook,
        "dated.xlsx": build_workbook({"Providers": date_rows}),
        "blank.xlsx": build_workbook({"Providers": ""}),
        "notes.xlsx": build_workbook({"Notes": ""}),
        "cut.xlsx": mixed_workbook[:99],
    }
    rows = [
        (path, datetime(2024, 1, 1 + i), content)
        for i, (path, content) in enumerate(contents.items())
    ]
    input_dir = write_tables(spark, tmp_path, workbooks=rows)
    assert_rows_equal(
        uploads.upload_audit(spark, input_dir),
        [
            ("z.xlsx", "ok", 2, "", None),
            ("again.xlsx", "ok", 2, "", "z.xlsx"),
            ("dated.xlsx", "ok", 2, ",".join(text_columns[:5]), None),
            ("blank.xlsx", "ok", 0, ",".join(text_columns), None),
            ("notes.xlsx", "no sheet named Providers", 0, None, None),
            ("cut.xlsx", "unreadable", 0, None, None),
        ],
    )
    types = [
        "bigint",
        "double",
        "string",
        "string",
        "string",
        "date",
        "timestamp_ntz",
        "boolean",
    ]
    sheet_counts = [2, 2, 2, 2, 2, 3, 3, 1]
    non_empty_counts = [4, 4, 4, 0, 0, 2, 2, 1]
    assert_rows_equal(
        uploads.column_profile(spark, input_dir),
        zip([*text_columns, "ok"], types, sheet_counts, non_empty_counts),
    )


def test_csv_supports_custom_padding_and_preserves_large_numbers(spark, tmp_path):
    rows = (
        build_row_xml("claim_no", "code", "bdc_pgm")
        + build_row_xml(1e19, 7, 7)
        + build_row_xml(12345678901234567891, None, 1.5)
    )
    workbook = build_workbook({"Providers": rows})
    input_dir = write_tree(tmp_path / "in", {"a.xlsx": workbook})
    output_df = providers.convert_to_csv(
        spark, input_dir, "Providers", f"{tmp_path}/out", padded=["code", "x"], width=6
    )
    assert output_df.columns == ["path", "claim_no", "code", "bdc_pgm"]
    assert_rows_equal(
        output_df.drop("path"),
        [("1" + "0" * 19, "000007", "7"), ("12345678901234567891", None, "1.5")],
    )
    typed_df = providers.convert_to_csv(
        spark, input_dir, "Providers", f"{tmp_path}/typed", schema="code int"
    )
    assert_rows_equal(typed_df, [("a.xlsx", 7), ("a.xlsx", None)])
    profile_df = uploads.column_profile(
        spark, write_tables(spark, tmp_path, workbooks=[("a.xlsx", None, workbook)])
    )
    assert {row.column_name: row.data_type for row in profile_df.collect()}[
        "claim_no"
    ] == "double"


def test_csv_can_exceed_excel_column_limit(spark, tmp_path):
    sheets = {
        name: build_row_xml(*(f"{name}{n}" for n in range(8200)))
        + build_row_xml(*range(8200))
        for name in "ab"
    }
    input_dir = write_tree(
        tmp_path / "in",
        {name: build_workbook({"S": rows}) for name, rows in sheets.items()},
    )
    output_df = providers.convert_to_csv(spark, input_dir, "S", f"{tmp_path}/out")
    assert len(output_df.columns) == 16_401
    assert_rows_equal(
        output_df.select("path", "a8199", "b0"), [("a", "8199", None), ("b", None, "0")]
    )


def test_export_writes_one_table_per_sheet_name_with_only_named_columns(
    spark, tmp_path
):
    first_sheet = build_row_xml(
        "id", "id", "id_2", None, "column_D", 3.0
    ) + build_row_xml(7, "second", ' "x",\n', "unnamed", "é", 1e20)
    second_sheet = (
        build_row_xml("path", "id")
        + '<row r="5"><c t="b"><v>1</v></c><c><v>12345678</v></c></row>'
        + build_row_xml("")
    )
    workbooks = {
        "a.xlsx": build_workbook(
            {"Data": first_sheet, "a/b": second_sheet, "Blank": ""}
        ),
        "b, c.xlsx": build_workbook(
            {"Data": second_sheet, "data": build_row_xml("only")}
        ),
        "broken.xlsx": b"made up for the test",
    }
    cells_df = providers.export_all_sheets(
        spark, write_tree(tmp_path / "in", workbooks), f"{tmp_path}/out", ["id"], 7
    )
    values = {"id": "0000007", "id_2": ' "x",\n', "column_D": "é", "3": "1" + "0" * 20}
    expected = [("a.xlsx", "Data", 2, *cell) for cell in values.items()]
    for row_key in [("a.xlsx", "a/b", 5), ("b, c.xlsx", "Data", 5)]:
        expected += [(*row_key, "path", "True"), (*row_key, "id", "12345678")]
    assert_rows_equal(cells_df, expected)
    headers = {
        file.read_text().partition("\n")[0]
        for file in (tmp_path / "out").glob("*/part-*")
    }
    assert headers == {
        f"path,row_no{names}"
        for names in ("", ",only", ",path,id", ",path,id,id_2,column_D,3")
    }
