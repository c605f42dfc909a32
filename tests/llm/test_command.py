from tallymill.llm.__main__ import main
from tallymill.llm.queries import page_verdicts
from tests.support import assert_rows_equal


def test_cli_writes_job_output_to_parquet(spark, small_data_dir, tmp_path):
    main(["url-verdicts", small_data_dir, f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), page_verdicts(spark, small_data_dir)
    )
