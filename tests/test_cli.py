import json
from datetime import datetime

import pytest

from tallymill.cli import main
from tests.sheets import build_workbook, build_row_xml, parse_sheets, read_sheet_values
from tests.support import read_tree, write_tables, write_tree

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments):
    main(list(map(str, arguments)))


def test_etl(tmp_path):
    steps = [
        {"op": "load", "inputs": {"t": "t.csv"}},
        {"op": "save", "format": "excel", "path": "t.xlsx"},
    ]
    write_tree(tmp_path, {"t.csv": "n\n5\n", "job.json": json.dumps(steps)})
    run("etl", tmp_path / "job.json", "--base", tmp_path)
    assert read_sheet_values((tmp_path / "t.xlsx").read_bytes(), "Sheet") == {
        1: {"A": "n"},
        2: {"A": 5},
    }


def test_sql_report_with_dataset_registry(tmp_path, small_data_dir, capsys):
    registry = json.dumps(
        {
            "shops": {
                "path": f"{small_data_dir}/storefronts.parquet",
                "title": "All shops",
            }
        }
    )
    write_tree(
        tmp_path,
        {
            "r.json": registry,
            "job.sql": "shops-->SELECT count(*) > 0 AS any FROM shops",
        },
    )
    options = [
        "--type",
        "select",
        "--registry",
        tmp_path / "r.json",
        "--output",
        tmp_path / "r.xlsx",
    ]
    run("sql", tmp_path / "job.sql", *options)
    assert read_sheet_values((tmp_path / "r.xlsx").read_bytes(), "shops") == {
        8: {"A": "ANY"},
        9: {"A": True},
    }
    run("datasets", tmp_path / "r.json")
    assert "All shops" in capsys.readouterr().out
    run("datasets", tmp_path / "r.json", "--profile")
    assert "country_code" in capsys.readouterr().out


def test_reports(tmp_path, small_data_dir):
    run("ticket-reports", small_data_dir, tmp_path, "--as-of", "2024-01-24")
    run("label-report", tmp_path / "labels.xlsx", "--data-dir", small_data_dir)
    sheets = {
        name: list(parse_sheets(content))
        for name, content in read_tree(tmp_path).items()
    }
    assert sheets == {
        "open_tickets.xlsx": ["Sheet"],
        "verified_tickets.xlsx": ["Sheet"],
        "labels.xlsx": ["US", "WW"],
    }


def test_text_and_workbook_commands(tmp_path, capsys):
    workbook = build_workbook({"S": build_row_xml("bdc_pgm") + build_row_xml(7)})
    write_tree(
        tmp_path,
        {
            "src/a": "old line",
            "list": "a",
            "rules": "OLD=new",
            "books/b.xlsx": workbook,
        },
    )
    run(
        "replace",
        tmp_path / "rules",
        tmp_path / "list",
        tmp_path / "src",
        tmp_path / "out",
    )
    run("grep", tmp_path / "list", tmp_path / "out", "new")
    assert "new line" in capsys.readouterr().out
    run("xlsx-to-csv", tmp_path / "books", "S", tmp_path / "csv")
    assert b"path,bdc_pgm\nb.xlsx,0007\n" in read_tree(tmp_path / "csv").values()
    run(
        "xlsx-export",
        tmp_path / "books",
        tmp_path / "all",
        "--pad",
        "bdc_pgm",
        "--width",
        2,
    )
    assert b"path,row_no,bdc_pgm\nb.xlsx,2,07\n" in read_tree(tmp_path / "all").values()
    run("reconcile", tmp_path / "list", tmp_path / "books", "old")
    assert "missing" in capsys.readouterr().out


def test_plain_sql_script_previews_or_saves_results(spark, tmp_path, capsys):
    write_tree(tmp_path, {"job.sql": "SELECT 'a result' AS Note"})
    run("sql", tmp_path / "job.sql", "--preview", "all")
    assert "a result" in capsys.readouterr().out
    run("sql", tmp_path / "job.sql", "--save-results", tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out/statement_1").first().note == "a result"


def test_job_and_query_results_can_be_saved(spark, tmp_path, small_data_dir):
    run(
        "job",
        "tickets.weekly.plain_names",
        small_data_dir,
        "--save",
        tmp_path / "names",
    )
    run(
        "query",
        "SELECT id FROM tickets",
        "--data-dir",
        small_data_dir,
        "--save",
        tmp_path / "ids",
    )
    assert (
        spark.read.parquet(str(tmp_path / "names")).count()
        == spark.read.parquet(str(tmp_path / "ids")).count()
        > 0
    )


def test_label_report_cleans_up_intermediate_table(spark, tmp_path, small_data_dir):
    run("label-report", tmp_path / "labels.xlsx", "--data-dir", small_data_dir)
    assert not spark.catalog.tableExists("label_week_us")


def test_invalid_input_exits_with_error_message(tmp_path, capsys):
    write_tree(
        tmp_path, {"job.json": '[{"op": "lod"}]', "job.sql": "broken-->SELECT nothing"}
    )
    error_cases = {
        "step 1: unknown kind": ["etl", tmp_path / "job.json"],
        "broken failed": ["sql", tmp_path / "job.sql"],
        "has no parameter": [
            "job",
            "tickets.weekly.plain_names",
            tmp_path,
            "--set",
            "a=1",
        ],
        "there is no job": ["job", "absent", tmp_path],
    }
    for message, arguments in error_cases.items():
        with pytest.raises(SystemExit) as exc_info:
            run(*arguments)
        assert exc_info.value.code == 1 and message in capsys.readouterr().err


def test_job_accepts_typed_parameters(spark, tmp_path, capsys):
    data_dir = write_tables(
        spark, tmp_path, tickets=[{"id": 4711, "created_at": datetime(2020, 5, 2)}]
    )
    for months, is_listed in (("1", False), ("2", True)):
        run(
            "job",
            "tickets.weekly.recently_created",
            data_dir,
            "--set",
            "as_of=2020-07-01",
            "--set",
            f"months={months}",
        )
        assert ("4711" in capsys.readouterr().out) == is_listed


def test_definitions_command_extracts_matching_ddl(tmp_path, capsys):
    dump = "".join(
        f"| CREATE EXTERNAL TABLE `{name}` (`{name}_key` int) | ROW FORMAT SERDE"
        for name in "ab"
    )
    run("definitions", write_tree(tmp_path, {"2024/dump.txt": dump}), "`b_key")
    output = capsys.readouterr().out
    assert "TABLE `b`" in output and "TABLE `a`" not in output


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        run("job", "--help")
    assert (
        "music.charts.top_tracks_by_week [size=5]\n    Rank each label"
        in capsys.readouterr().out
    )
