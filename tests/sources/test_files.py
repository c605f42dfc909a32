import pytest
from pyspark.errors import PythonException

from tallymill import storage
from tallymill.sources.files import list_files, read_files, write_files
from tallymill.sources.manifests import read_listed_files
from tests.support import (
    assert_rows_equal,
    read_tree,
    count_rows_per_partition,
    write_tree,
)

EDGE_CASE_FILES = {
    "top.txt": b"1",
    "a/_hidden": b"2",
    "a/b c/d[1]*.gz": b"3",
    "é/%20:x": b"4",
    "k=v/.empty": b"",
}


def test_round_trip_preserves_exact_file_names(spark, tmp_path):
    root = tmp_path / "a folder"
    assert (
        write_files(
            spark.createDataFrame(
                list(EDGE_CASE_FILES.items()), "path string, content binary"
            ),
            str(root),
        )
        == 5
    )
    assert read_tree(root) == EDGE_CASE_FILES
    assert_rows_equal(
        read_files(list_files(spark, f"file:{root}/"), str(root)),
        EDGE_CASE_FILES.items(),
    )


def test_list_files_requires_existing_directory(spark, tmp_path):
    assert list_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))


def test_list_files_skips_uncommitted_files(spark, tmp_path):
    with storage.publishing(*storage.resolve(tmp_path / "sub" / "report")) as stream:
        stream.write(b"half")
        assert_rows_equal(list_files(spark, str(tmp_path)), [])
    assert_rows_equal(list_files(spark, str(tmp_path)), [("sub/report",)])


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="inside the output folder"):
        write_files(
            spark.createDataFrame([("../escaped", "x")], "path string, content string"),
            str(tmp_path / "out"),
        )
    assert read_tree(tmp_path) == {}


def test_reports_all_manifest_entries_including_duplicate_and_missing(spark, tmp_path):
    missing = [
        "",
        "gone.sql",
        "a",
        "./a/x.sql",
        "../secret",
        "a/x.sql/below",
        "n" * 300,
    ]
    manifest = "\r\n".join(["a/x.sql", "a/x.sql", "empty", *missing])
    tree = {"tree/a/x.sql": "é\r\n", "tree/empty": "", "tree/unlisted": "u"}
    write_tree(tmp_path, {**tree, "secret": "s", "list": manifest})
    files_df = read_listed_files(
        spark, str(tmp_path / "list"), str(tmp_path / "tree"), exact=True
    )
    assert_rows_equal(
        files_df,
        [
            ("a/x.sql", 2, "é\r\n"),
            ("empty", 1, ""),
            *((path, 1, None) for path in missing),
        ],
    )


def test_normalizes_equivalent_manifest_paths_within_root(spark, tmp_path):
    root = f"{tmp_path}/my (tree)"
    variants = ["a/x", "./a/x", ".//a/./x", f"{root}/a//x", f"file://{root}/a/x"]
    unmatched = ["../secret", f"{tmp_path}/secret", f"{root}2/a/x", "A/x"]
    write_tree(
        tmp_path,
        {
            "my (tree)/a/x": "text",
            "secret": "s",
            "list": "\n".join([*variants, "", *unmatched]),
        },
    )
    files_df = read_listed_files(spark, str(tmp_path / "list"), f"{root}/")
    assert_rows_equal(
        files_df, [("a/x", 5, "text"), *((path, 1, None) for path in unmatched)]
    )


def test_small_manifest_distributes_reads_across_partitions(spark, tmp_path):
    write_tree(tmp_path, {"list": "".join(f"{i}.sql\n" for i in range(400))})
    files_df = read_listed_files(spark, str(tmp_path / "list"), str(tmp_path))
    assert max(count_rows_per_partition(files_df)) < 100


def test_failed_write_preserves_existing_file_and_removes_temp_file(tmp_path):
    write_tree(tmp_path, {"report": "old"})
    with pytest.raises(ConnectionError), storage.publishing(
        *storage.resolve(tmp_path / "report")
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert read_tree(tmp_path) == {"report": b"old"}
