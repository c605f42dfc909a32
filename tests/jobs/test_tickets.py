from datetime import date, datetime

from tallymill.jobs.tickets import weekly, workload
from tests.sheets import read_sheet_values
from tests.support import (
    assert_rows_equal,
    to_multiset,
    connect_duckdb,
    write_tables,
    make_input_table,
)

CURRENT_TICKETS_SQL = """
SELECT id, title, nullif(event[39:-2], '') AS known_group,
       known_group IS NOT NULL AND created_at < TIMESTAMP '2023-11-01' AS is_example
FROM tickets
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY modified_at DESC, created_at DESC, title DESC, event DESC NULLS LAST
) = 1
"""


def ticket(ticket_id, state="Analyze", modified_at=datetime(2024, 1, 20), **overrides):
    defaults = {
        "title": "T",
        "component": "Maps",
        "created_at": datetime(2023, 7, 24, 23, 59),
    }
    return {
        "id": ticket_id,
        "state": state,
        "modified_at": modified_at,
        **defaults,
        **overrides,
    }


def make_group_event(group_name):
    return f"{'<' * 38}{group_name}>"


def test_open_report_sorts_labels_lexicographically_and_uses_team_config(
    spark, tmp_path
):
    rows = [
        ticket(9, owner=f"{'<' * 19}None Such>"),
        ticket(10, "ANALYZE"),
        ticket(11, "Analyze "),
        ticket(12, component="maps"),
    ]
    team = weekly.Team("Maps", "maps/", platform="Web")
    weekly.write_open_report(
        make_input_table(spark, "tickets", rows), str(tmp_path / "r.xlsx"), team
    )
    cells = read_sheet_values((tmp_path / "r.xlsx").read_bytes(), "Sheet")
    assert [(row["A"], row.get("E"), row["G"], row["I"]) for row in cells.values()] == [
        ("ID", "Enddate", "Assignee", "Platform"),
        ("<maps/10> T", None, "", "Web"),
        ("<maps/9> T", None, "None Such", "Web"),
    ]


def test_verify_report_starts_on_saturday(spark, tmp_path):
    rows = [
        ticket(1, "verify", datetime(2024, 1, 19, 23, 59)),
        ticket(2, "Verify"),
        ticket(3, "Closed"),
    ]
    tickets_df = make_input_table(spark, "tickets", rows)
    path = str(tmp_path / "r.xlsx")
    report_df = weekly.write_verify_report(
        tickets_df, path, date(2024, 1, 24), weekly.Team("Maps")
    )
    assert_rows_equal(
        report_df.select("ID", "Enddate"),
        [("<ticket://problem/2> T", date(2024, 1, 20))],
    )


def test_predictions_beat_majority_class_baseline_on_holdout_set(spark, data_dir):
    tickets = connect_duckdb(data_dir).sql(CURRENT_TICKETS_SQL).fetchall()
    (majority_group,), _ = to_multiset(
        (row[2],) for row in tickets if row[3]
    ).most_common(1)[0]
    predictions = workload.suggested_groups(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (row[0], row[2]) for row in tickets if not row[3]
    )
    assert to_multiset(predictions) == to_multiset(
        workload.suggested_groups(spark, data_dir)
    )

    labeled_rows = [row for row in predictions if row.known_group]
    gain = sum(
        (row.predicted_group == row.known_group) - (majority_group == row.known_group)
        for row in labeled_rows
    )
    assert gain / len(labeled_rows) >= 0.25


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    training_ticket = ticket(1, title="invoice", event=make_group_event("finance"))
    holdout_tickets = [
        ticket(
            n,
            title="invoice",
            event=make_group_event("legal"),
            created_at=datetime(2023, 11, 1),
        )
        for n in (2, 3)
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        tickets=[training_ticket, *holdout_tickets, ticket(4, event="<>")],
    )
    predictions_df = workload.suggested_groups(spark, input_dir)
    assert_rows_equal(
        predictions_df,
        [(2, "legal", "finance"), (3, "legal", "finance"), (4, None, "finance")],
    )
