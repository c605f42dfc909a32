from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tallymill.plans.arguments import read_arguments
from tallymill.plans.results import preview_results, save_results
from tallymill.plans.scripts import (
    Statement,
    StatementFailed,
    read_script,
    run_in_batches,
    run_script,
    run_sql,
    split_script,
    iter_statements,
)
from tallymill.plans.sql_jobs import run_sql_job
from tallymill.plans.views import preview, query, show
from tests.sheets import parse_sheets, read_sheet_values
from tests.support import assert_rows_equal, write_tree


def test_split_script_recognizes_only_top_level_semicolons_and_leading_labels():
    script = """
        -- a comment; not a statement
        first-->SELECT 'a;b', "c;", `d;` FROM t;US plays-->SELECT 'it\\'s; --> so';
        ; /* nothing; /* nested; */ here */ ;
        SELECT 1 -- trailing; comment
        , r'\\'; SELECT 2 --> a remark
    """
    assert split_script(script) == [
        Statement("first", "SELECT 'a;b', \"c;\", `d;` FROM t"),
        Statement("US plays", "SELECT 'it\\'s; --> so'"),
        Statement("statement 3", "SELECT 1 -- trailing; comment\n        , r'\\'"),
        Statement("statement 4", "SELECT 2 --> a remark"),
    ]
    assert list(iter_statements(iter(script))) == split_script(script)


def test_labels_allow_spaces_and_punctuation(session, tmp_path):
    labels = ["US, weekly", "what's new", '#1 (5% "up") a-b', "q1 "]
    script = "".join(f"{label}-->SELECT 'it''s; fine' AS note;\n" for label in labels)
    assert [statement.label for statement in iter_statements(iter(script))] == [
        label.strip() for label in labels
    ]
    run_sql_job(
        session,
        "select",
        f"{write_tree(tmp_path, {'job': script})}/job",
        output=f"{tmp_path}/out.xlsx",
    )
    assert list(parse_sheets((tmp_path / "out.xlsx").read_bytes())) == [
        label.strip() for label in labels
    ]


@pytest.mark.parametrize(
    "sql", ["SELECT 'a-->b'", 'SELECT "a-->b"', "SELECT r'a-->b'", "SELECT 1 -- a-->b"]
)
def test_ignores_label_delimiter_in_strings_and_comments(sql):
    assert split_script(sql) == [Statement("statement 1", sql)]


def test_read_script_handles_large_files(tmp_path):
    insert_sql = f"INSERT INTO t VALUES ('{'é;' * 5000}')"
    write_tree(tmp_path, {"job.sql": "\ufeff" + f"{insert_sql};\r\n" * 2000})
    assert [
        statement.sql == insert_sql for statement in read_script(tmp_path / "job.sql")
    ] == [True] * 2000


def test_results_are_saved_or_previewed_until_first_failure(
    session, tmp_path, capsys, caplog
):
    script = "CREATE OR REPLACE TEMP VIEW v AS FROM range(50); all, of it-->SELECT id AS ID FROM v; bad-->FROM absent"
    write_tree(tmp_path, {"job.sql": script})
    with caplog.at_level("INFO", "tallymill"), pytest.raises(
        StatementFailed, match="bad failed"
    ):
        save_results(session, tmp_path / "job.sql", f"{tmp_path}/out")
    (result_dir,) = (tmp_path / "out").iterdir()
    saved_df = session.read.parquet(str(result_dir))
    assert (result_dir.name, saved_df.columns, saved_df.count()) == (
        "statement_2",
        ["id"],
        50,
    )
    assert "statement 1 has no result columns" in caplog.text
    with pytest.raises(StatementFailed):
        preview_results(session, tmp_path / "job.sql", rows=3)
    assert (
        "only showing top 3 rows"
        in capsys.readouterr().out.partition("all, of it\n")[2]
    )


@pytest.mark.parametrize(
    ("expression", "argument", "expected"),
    [
        ("{0}", "2024-02-29", date(2024, 2, 29)),
        ("1 -{0}", "-12", 13),
        ("{0}", "1.50", Decimal("1.50")),
        ("{0}", "0012", "0012"),
        ("'{0}'", "12", "12"),
        ("DATE '{0}'", "2024-02-29", date(2024, 2, 29)),
        ("date'{0}-01'", "2024-02", date(2024, 2, 1)),
        ("DATE '2024-01-01' + INTERVAL '{0}' DAY", "3", date(2024, 1, 4)),
        ("CASE {0} WHEN {0} THEN {0} ELSE {0} END", "3", 3),
        (
            "DISTINCT {0} FROM range(3) WHERE {0} BETWEEN {0} AND {0} AND NOT {0} < 0 LIMIT {0}",
            "3",
            3,
        ),
        ("'ab' LIKE '{0}%'", "a", True),
        ("IDENTIFIER('n_{0}') FROM VALUES (5) AS t (n_2024)", "2024", 5),
        ("'%{0}-{0}{0}'", "a", "%a-aa"),
        ("'it''s {0}'", "a", "it's a"),
        ("'''{0}'''", "a", "'a'"),
        ("'{0}'", "x' OR {1} \\ :p0; --", "x' OR {1} \\ :p0; --"),
        ("'{0}'", "", ""),
        ("'[0-9]{{4}} {\"a\":{}}' /* {7} */", "unused", '[0-9]{4} {"a":{}}'),
        ("''", "unused", ""),
    ],
)
def test_arguments_are_bound_as_literals(spark, expression, argument, expected):
    assert run_sql(spark, f"SELECT {expression}", [argument]).first()[0] == expected


def test_rejects_placeholder_without_argument(spark):
    with pytest.raises(ValueError, match=r"no argument for \{1\}"):
        run_sql(spark, "SELECT {1}", ["only one"])


@pytest.mark.parametrize("source", [None, "", "NA", "empty file"])
def test_arguments_default_to_current_date_in_pacific_time(tmp_path, source):
    source = (
        f"{write_tree(tmp_path, {'args': ''})}/args"
        if source == "empty file"
        else source
    )
    assert read_arguments(source, datetime(2024, 3, 26, 6, 30, tzinfo=UTC)) == [
        "2024-03-25"
    ]
    assert read_arguments(source, datetime(2024, 3, 26, 7, 0)) == ["2024-03-26"]


@pytest.mark.parametrize(
    "failure", ["SELECT * FROM absent", "SELECT raise_error('late') FROM t"]
)
def test_run_script_stops_at_first_failure(session, tmp_path, failure):
    script = f"""
        CREATE TABLE t (n INT) USING parquet;
        INSERT INTO t VALUES ({{0}});
        check-->{failure};
        INSERT INTO t VALUES (2)
    """
    write_tree(tmp_path, {"job.sql": script})
    with pytest.raises(StatementFailed, match="check failed"):
        run_script(session, tmp_path / "job.sql", ["1"])
    assert_rows_equal(session.table("t"), [(1,)])


def test_run_in_batches_reports_progress_and_stops_at_first_failure(session):
    session.sql("CREATE TABLE t (n INT) USING parquet")
    inserts = [f"INSERT INTO t VALUES ({n})" for n in range(5)]
    progress_updates = []
    run_in_batches(
        session, inserts, 2, lambda *progress: progress_updates.append(progress)
    )
    with pytest.raises(StatementFailed, match="statement 2"):
        run_in_batches(
            session,
            [inserts[0], "nonsense", *inserts],
            4,
            lambda *progress: progress_updates.append(progress),
        )
    assert progress_updates == [(1, 3), (2, 3), (3, 3), (1, 2)]
    assert_rows_equal(session.table("t"), [(0,), (0,), (1,), (2,), (3,), (4,)])


def test_report_snapshots_each_query_result_to_its_own_sheet(session, tmp_path):
    script = """
        setting-->SET spark.sql.shuffle.partitions = 4;
        make-->CREATE TABLE t USING parquet AS SELECT id FROM range(4);
        zebra-->SELECT id AS n FROM t WHERE id > {0} ORDER BY id DESC;
        wipe-->TRUNCATE TABLE t;
        aster-->SELECT id FROM t;
    """
    notes = "zebra=Big; x=y\nstray line\n"
    write_tree(
        tmp_path,
        {"job.sql": script, "args": "1\r\n", "notes": notes, "out.xlsx": "old"},
    )
    run_sql_job(
        session,
        "select",
        *(str(tmp_path / name) for name in ("job.sql", "args", "notes", "out.xlsx")),
    )
    content = (tmp_path / "out.xlsx").read_bytes()
    assert list(parse_sheets(content)) == ["zebra", "aster"]
    assert read_sheet_values(content, "zebra") == {
        1: {"A": "Big; x=y"},
        8: {"A": "N"},
        9: {"A": 3},
        10: {"A": 2},
    }
    assert read_sheet_values(content, "aster") == {8: {"A": "ID"}}


def test_failed_report_preserves_existing_workbook(session, tmp_path):
    write_tree(
        tmp_path,
        {
            "job.sql": "good-->SELECT 1; bad-->SELECT 1 / (id - 1) FROM range(3);",
            "out.xlsx": "old",
        },
    )
    with pytest.raises(StatementFailed, match="bad failed"):
        run_sql_job(
            session, "select", tmp_path / "job.sql", output=str(tmp_path / "out.xlsx")
        )
    assert (tmp_path / "out.xlsx").read_text() == "old"


def test_rejects_unknown_job_type(spark):
    with pytest.raises(ValueError, match="unknown job type"):
        run_sql_job(spark, "update", "job.sql")


def test_replaces_temp_views_and_previews_without_truncating_values(session, capsys):
    query(session, "SELECT * FROM numbers", {"numbers": session.range(1)})
    assert (
        query(
            session, "SELECT * FROM numbers", {"numbers": session.range(100_005)}
        ).count()
        == 100_005
    )
    assert preview(session, "SELECT * FROM numbers").count() == 10
    assert preview(session, "SELECT * FROM numbers", "all").count() == 99_999
    show(session, "SELECT repeat('x', 200) AS long_text")
    assert "x" * 200 in capsys.readouterr().out
