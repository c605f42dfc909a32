from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from tallymill.jobs.tickets.workload import upsert_ticket_states
from tallymill.streaming import sinks
from tallymill.streaming.inbox import Inbox
from tests.support import assert_rows_equal, make_input_table

FRIDAY = date(2024, 3, 1)
NEXT_FRIDAY = date(2024, 3, 8)
EARLY = datetime(2024, 3, 10, 2, 30)
LATE = datetime(2024, 5, 1)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(str(tmp_path / "inbox"), str(tmp_path / "progress"))


def append_input_batch(spark, inbox, table_name, rows):
    make_input_table(spark, table_name, rows).coalesce(1).write.parquet(
        inbox.folder, "append"
    )


def crash_before_checkpoint(monkeypatch, writer_name, run_stream):
    """Fail the stream after the sink write but before the checkpoint commit, so the batch is replayed on restart."""
    original_writer = getattr(sinks, writer_name)

    def write_then_crash(*args):
        original_writer(*args)
        raise ConnectionError("crashed for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed for the test"
    ):
        patch.setattr(sinks, writer_name, write_then_crash)
        run_stream()


def test_upsert_keeps_latest_version_after_batch_replay(
    spark, inbox, tmp_path, monkeypatch
):
    latest = {
        "id": 1,
        "state": "Closed",
        "component": "A",
        "created_at": EARLY,
        "modified_at": LATE,
    }
    stale = {
        **latest,
        "state": "Verify",
        "priority": 5,
        "created_at": datetime(2023, 1, 1),
        "modified_at": EARLY,
    }

    def run_upsert():
        return upsert_ticket_states(spark, inbox, str(tmp_path / "states"))

    append_input_batch(spark, inbox, "tickets", [latest, {**latest, "id": 2}])
    run_upsert()
    append_input_batch(
        spark, inbox, "tickets", [stale, {**latest, "id": 2, "priority": 1}]
    )
    crash_before_checkpoint(monkeypatch, "merge_rows", run_upsert)
    assert_rows_equal(
        run_upsert(),
        [(1, LATE, "Closed", "A", None, 2), (2, LATE, "Closed", "A", 1, 2)],
    )
