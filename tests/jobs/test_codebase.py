import pytest

from tallymill.jobs.codebase import definitions, editing, impact, usage
from tests.support import (
    assert_rows_equal,
    read_tree,
    write_tables,
    make_input_table,
    write_tree,
)

SOURCE_FILES = {
    "src/a.sql": "FROM Old_T\r\nold_t_2500\n",
    "src/sub dir/_b.md": "🎧\n\n",
    "src/empty": "",
    "src/unlisted": "old_t",
}
MANIFEST = "a.sql\nsub dir/_b.md\nempty\na.sql\ngone.sql\n"


@pytest.fixture
def listed(tmp_path):
    write_tree(
        tmp_path,
        {**SOURCE_FILES, "manifest": MANIFEST, "rules": "old_t=new_t\nnot a rule\n"},
    )
    return str(tmp_path / "manifest"), str(tmp_path / "src")


def test_rewrite_copies_manifest_files_and_logs_missing_files_and_invalid_rules(
    spark, tmp_path, listed, caplog
):
    originals = read_tree(tmp_path / "src")
    result_df = editing.rewrite_files(
        spark, tmp_path / "rules", *listed, str(tmp_path / "out")
    )
    assert read_tree(tmp_path / "out") == {
        "a.sql": b"FROM new_t\r\nnew_t_2500\n",
        "sub dir/_b.md": "🎧\n\n".encode(),
        "empty": b"",
    }
    assert read_tree(tmp_path / "src") == originals
    assert_rows_equal(
        result_df.select("path", "changed"),
        [("a.sql", True), ("sub dir/_b.md", False), ("empty", False)],
    )
    assert "gone.sql" in caplog.text and "not a rule" in caplog.text


def test_rewrite_preserves_non_utf8_bytes(spark, tmp_path, listed):
    # The Latin-1 file is synthetic test data.
    write_tree(tmp_path, {"src/a.sql": "café old_t".encode("latin-1")})
    editing.rewrite_files(spark, tmp_path / "rules", *listed, str(tmp_path / "out"))
    assert read_tree(tmp_path / "out")["a.sql"] == "café new_t".encode("latin-1")


@pytest.mark.parametrize("output", ["", "sub dir", ".."])
def test_rewrite_rejects_output_overlapping_source_dir(spark, tmp_path, listed, output):
    with pytest.raises(ValueError, match="originals"):
        editing.rewrite_files(
            spark, tmp_path / "rules", *listed, f"{listed[1]}/{output}"
        )


def test_search_reports_missing_files(spark, listed, caplog):
    assert_rows_equal(
        editing.search_files(spark, *listed, "_", "_2500"), [("a.sql", 1, "FROM Old_T")]
    )
    assert "gone.sql" in caplog.text


@pytest.mark.parametrize("missing", [1, 50])
def test_search_writes_all_missing_paths_to_csv(spark, tmp_path, caplog, missing):
    write_tree(tmp_path, {"manifest": "".join(f"gone{n}\n" for n in range(missing))})
    editing.search_files(spark, str(tmp_path / "manifest"), str(tmp_path), "x")
    assert caplog.messages[-1].startswith(f"{missing} listed paths")
    assert (
        spark.read.csv(caplog.messages[-1].split("listed in ")[1], header=True).count()
        == missing
    )


def test_audit_reports_stats_for_each_manifest_path(spark, listed):
    assert_rows_equal(
        editing.audit_manifest_files(spark, *listed),
        [
            ("a.sql", 2, True, 23, 2, 10),
            ("sub dir/_b.md", 1, True, 3, 2, 1),
            ("empty", 1, True, 0, 0, 0),
            ("gone.sql", 1, False, None, None, None),
        ],
    )


def test_column_catalog_parses_only_column_definitions(spark, tmp_path):
    columns = ["|  `a b` decimal(18,2),", "|`tight` int", "| `odd` 3d", "| `k` int)"]
    lines = ["| CREATE EXTERNAL TABLE `db.t`(", *columns, "| ROW FORMAT SERDE"]
    input_dir = write_tables(
        spark, tmp_path, script_files=[{"path": "d.txt", "text": "\r".join(lines)}]
    )
    assert_rows_equal(
        definitions.column_catalog(spark, input_dir),
        [("db.t", "a b", "decimal", 1), ("db.t", "k", "int", 1)],
    )


def test_table_lineage_matches_keywords_on_word_boundaries(spark):
    sql = "x-->INSERT\nINTO `A.b` SELECT valid_from c FROM from d JOIN(e); select 1 from f; reinsert into g from h"
    files_df = make_input_table(
        spark,
        "script_files",
        [{"path": "a.sql", "text": sql}, {"path": "a.md", "text": sql}],
    )
    assert_rows_equal(
        impact.extract_table_lineage(files_df),
        [("from", "a.b"), ("d", "a.b"), ("e", "a.b")],
    )


def test_rewrite_and_reconcile_normalize_find_style_paths(spark, tmp_path, listed):
    manifest, root = listed
    write_tree(
        tmp_path, {"manifest": f"./a.sql\n{root}/a.sql\n./sub dir//_b.md\n./gone.sql\n"}
    )
    editing.rewrite_files(
        spark, tmp_path / "rules", manifest, root, str(tmp_path / "out")
    )
    assert set(read_tree(tmp_path / "out")) == {"a.sql", "sub dir/_b.md"}
    assert_rows_equal(
        editing.reconcile(spark, manifest, root, "old_t"),
        [
            ("a.sql", "listed", 2, 2),
            ("sub dir/_b.md", "listed", 1, 0),
            ("gone.sql", "missing", 1, None),
            ("empty", "unlisted", 0, 0),
            ("unlisted", "unlisted", 0, 1),
        ],
    )


def make_table_ddl(table_name, *columns):
    column_lines = ",   |\n".join(f"|   {column}" for column in columns)
    return f"| CREATE EXTERNAL TABLE `{table_name}`( |\n{column_lines})   |\n| ROW FORMAT SERDE |\n"


def test_table_usage_counts_only_table_references(spark, tmp_path):
    scripts = {
        "a.sql": "-- copied from yesterday\n"
        "INSERT OVERWRITE TABLE db.t SELECT extract(year from d) FROM (SELECT * FROM db.a, db.b) x",
        "b.sql": "what's new from us-->INSERT INTO `DB`.`t` WITH w AS (SELECT 'from; x' FROM db.a), v AS (FROM w)\n"
        "SELECT a, b FROM (SELECT f(1, 2), c FROM v) q JOIN db.a ON a IS DISTINCT FROM b, db.c z, range(3)\n"
        "/* join y */ LATERAL VIEW explode(m) e AS k, l GROUP BY a, b;\n"
        "DELETE FROM db.d; SELECT * FROM VALUES (1), (2)",
        "c.sql": "CREATE TABLE IF NOT EXISTS db.e AS SELECT 1; MERGE INTO db.d AS d USING db.e ON 1 = 1 WHEN MATCHED "
        "THEN UPDATE SET a = 1, b = 2",
        "notes.md": "SELECT * FROM prose",
        "dump.txt": make_table_ddl("DB.A", "`k` int")
        + make_table_ddl("db.unused", "`k` int"),
    }
    assert_rows_equal(
        usage.table_usage(
            spark, write_tables(spark, tmp_path, script_files=scripts.items())
        ),
        [
            ("db.t", 0, 2, 0),
            ("db.a", 1, 0, 2),
            ("db.b", 0, 0, 1),
            ("db.c", 0, 0, 1),
            ("db.d", 0, 2, 0),
            ("db.e", 1, 1, 1),
            ("db.unused", 1, 0, 0),
        ],
    )


def test_schema_drift_compares_full_data_types(spark, tmp_path):
    old_columns = (
        "`m` decimal(18,2)",
        "`a` array<int>",
        "`same` map<string,int>",
        "`gone` int",
        "`k` int COMMENT 'a > b'",
    )
    new_columns = (
        "`k` INT",
        "`same` MAP<string, int>",
        "`a` array<string>",
        "`m` decimal(10,0)",
    )
    dumps = {
        "1.txt": make_table_ddl("t", *old_columns)
        + make_table_ddl("once", *old_columns),
        "2.txt": make_table_ddl("t", *new_columns),
    }
    drift_df = definitions.drifting_columns(
        spark, write_tables(spark, tmp_path, script_files=dumps.items())
    )
    assert_rows_equal(
        drift_df, [("t", "m", 2, 2, 2), ("t", "a", 2, 2, 2), ("t", "gone", 1, 1, 2)]
    )


def test_tables_mentioning_matches_only_complete_ddl(spark, tmp_path):
    matching_ddl = make_table_ddl("t", "`segment_key_2` int")
    uppercase_ddl = make_table_ddl("u", "`SEGMENT_KEY` int")
    truncated_ddl = make_table_ddl("v", "`segment_key` int").partition("| ROW")[0]
    dumps = {
        "b.txt": matching_ddl * 2 + uppercase_ddl,
        "a.txt": truncated_ddl + matching_ddl + make_table_ddl("t", "`k` int"),
        "empty.txt": "",
    }
    input_dir = write_tables(spark, tmp_path, script_files=dumps.items())
    assert_rows_equal(
        definitions.tables_mentioning(spark, input_dir), [("t", 3, 2, "a.txt")]
    )


def test_preview_lists_each_changed_line_once(spark, tmp_path):
    input_dir = write_tables(
        spark,
        tmp_path,
        script_files=[
            ("a", "keep\r\nOLD old\r\rback\nx=y"),
            ("unlisted", "old"),
            ("empty", ""),
        ],
        file_manifest=enumerate(["a", "a", "empty", "gone"]),
        replace_rules=enumerate(
            ["old=mid", "back=forth", "mid=new", "forth=back", "no rule", "x=a=b"]
        ),
    )
    assert_rows_equal(
        editing.changed_lines(spark, input_dir),
        [("a", 2, "OLD old", "new new"), ("a", 5, "x=y", "a=b=y")],
    )
