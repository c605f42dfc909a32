import json

import pytest

from tallymill.plans.etl import InvalidSteps, run_etl, run_steps
from tests.sheets import read_sheet_values
from tests.support import assert_rows_equal, read_tree, settings, write_tree

FILES = {
    "people.csv": "id,name,dept\n1,Ann,eng\n2, Bo|b ,eng\n3,Cy,ops\n4,Di,\n",
    "depts.csv": "dept,site\neng,north\n,east\n",
}
LOAD_STEP = {"op": "load", "inputs": {"people": "people.csv", "depts": ["depts.csv"]}}
SAVE_STEP = {"op": "save", "format": "csv", "path": "out"}


@pytest.fixture
def base(tmp_path):
    return write_tree(tmp_path, FILES)


def test_run_etl_from_config_writes_sorted_part_files(spark, tmp_path, base):
    steps = [
        LOAD_STEP,
        {"op": "filter", "where": "(id IN (2, 3, 4))"},
        {"op": "join", "right": "depts", "how": "LEFT", "on": ["dept"]},
        {"op": "select", "columns": ["site", "name", "id", "nope"]},
        {"op": "order_by", "column": "id", "direction": "desc"},
        {"op": "save", "format": "TEXT", "sep": "|", "path": "out"},
    ]
    write_tree(tmp_path, {"job.json": json.dumps(steps)})
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        run = run_etl(spark, tmp_path / "job.json", base)
    parts = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "out").glob("*.csv"))
    ]
    assert len(parts) > 1 and {part[0] for part in parts} == {"id|name|site"}
    assert [line for part in parts for line in part[1:]] == [
        "4|Di|",
        "3|Cy|",
        '2|" Bo|b "|north',
    ]
    assert_rows_equal(run.saved_rows(), run.current)


def test_sql_step_can_query_current_dataframe_and_inputs(spark, tmp_path, base):
    sql = "SELECT dept, count, 'a;b' AS tag FROM df WHERE dept IN (SELECT dept FROM depts);"
    steps = [
        LOAD_STEP,
        {"op": "count", "by": ["dept"]},
        {"op": "sql", "query": sql},
        {**SAVE_STEP, "format": "Excel"},
    ]
    run_steps(spark, steps, base)
    cells = read_sheet_values((tmp_path / "out").read_bytes(), "Sheet")
    assert cells == {
        1: {"A": "dept", "B": "count", "C": "tag"},
        2: {"A": "eng", "B": 2, "C": "a;b"},
    }


def test_explicit_schema_and_repeated_count_steps(spark, base):
    schemas = {"people": "id string, name string, dept string"}
    load_step = {"op": "load", "inputs": {"people": "people.csv"}, "schemas": schemas}
    sql_step = {"op": "sql", "query": "SELECT count AS size FROM df"}
    run = run_steps(
        spark,
        [
            load_step,
            {"op": "count", "by": ["dept"]},
            sql_step,
            {"op": "count", "by": ["size"]},
        ],
        base,
    )
    assert run.inputs["people"].dtypes[0] == ("id", "string")
    assert_rows_equal(run.current, [(1, 2), (2, 1)])


@pytest.mark.parametrize(
    ("step", "complaint"),
    [
        ({"op": "pivot"}, "unknown kind"),
        ({**SAVE_STEP, "format": "pdf"}, "unknown format"),
        ({"op": "join", "right": "sites", "on": ["dept"]}, "no input named"),
        (
            {"op": "join", "right": "depts", "on": ["dept"], "how": "near"},
            "unknown join type",
        ),
        ({"op": "join", "right": "depts", "on": []}, "on cannot be"),
        ({"op": "select", "columns": "id"}, "columns cannot be"),
        ({"op": "filter"}, "where"),
        ({"op": "filter", "where": "true", "limit": 3}, "limit"),
        ("save", ""),
    ],
)
def test_rejects_invalid_last_step_before_execution(
    spark, tmp_path, base, step, complaint
):
    with pytest.raises(InvalidSteps, match=f"step 3: .*{complaint}"):
        run_steps(spark, [LOAD_STEP, SAVE_STEP, step], base)
    assert not (tmp_path / "out").exists()


def test_rejects_step_without_preceding_load(spark):
    with pytest.raises(InvalidSteps, match="no table"):
        run_steps(spark, [SAVE_STEP])


@pytest.mark.parametrize("path", ["out", "./out/", "out/more"])
def test_rejects_overlapping_output_paths_before_execution(spark, tmp_path, base, path):
    with pytest.raises(InvalidSteps, match="overlap"):
        run_steps(spark, [LOAD_STEP, {**SAVE_STEP, "path": path}, SAVE_STEP], base)
    assert not (tmp_path / "out").exists()


def test_allows_output_names_with_common_prefix(spark, tmp_path, base):
    run_steps(spark, [LOAD_STEP, SAVE_STEP, {**SAVE_STEP, "path": "out2"}], base)
    assert {path.parent.name for path in tmp_path.glob("*/*.csv")} == {"out", "out2"}


def test_existing_output_is_not_overwritten(spark, tmp_path, base):
    write_tree(tmp_path, {"out/old": "kept"})
    with pytest.raises(FileExistsError):
        run_steps(spark, [LOAD_STEP, SAVE_STEP], base)
    assert read_tree(tmp_path / "out") == {"old": b"kept"}
