"""A team's weekly ticket reports and six-month trends. Rows are not deduplicated, so older versions also count."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from tallymill.jobs.tables import read_table
from tallymill.jobs.tickets.fields import (
    ANALYZE,
    VERIFY,
    assignees,
    business_group,
    day_of,
    in_state,
    person,
)
from tallymill.operators.counts import count_by_category, count_by_month
from tallymill.operators.ordering import order_by
from tallymill.operators.selection import filter_since_last_week, filter_trailing_months
from tallymill.sources.workbooks import write_workbook
from tallymill.workspace import checkpoint, work_folder


@dataclass(frozen=True)
class Team:
    """Report configuration for a team: tracker component, ticket link prefix and constant column values.

    Set `wrapped_names` to False if group and person names are already unwrapped.
    """

    component: str = "Data Desk"
    link_prefix: str = "ticket://problem/"
    ticket_type: str = "MR"
    platform: str = "TD"
    request_type: str = "Ad-hoc"
    complexity: str = "Medium"
    remarks: str = ""
    wrapped_names: bool = True

    def tickets(self, tickets: DataFrame) -> DataFrame:
        """Filter tickets to the team's component."""
        return tickets.filter(col("component") == self.component)


DATA_DESK = Team()
REPORT_DAY = date(2024, 1, 24)


def report_rows(tickets: DataFrame, team: Team = DATA_DESK) -> DataFrame:
    """Map tickets to the report's twelve columns. Tickets in the `analyze` state have a null end date."""
    return tickets.select(
        concat(
            lit(f"<{team.link_prefix}"), col("id").cast("string"), lit("> "), "title"
        ).alias("ID"),
        lit(team.ticket_type).alias("TicketType"),
        col("title").alias("Title"),
        day_of("created_at").alias("Createdate"),
        when(~in_state(ANALYZE), day_of("modified_at")).alias("Enddate"),
        col("priority").alias("Priority"),
        assignees(team.wrapped_names).alias("Assignee"),
        business_group(team.wrapped_names).alias("Event"),
        lit(team.platform).alias("Platform"),
        lit(team.request_type).alias("TypeOfRequest"),
        lit(team.complexity).alias("Complexity"),
        lit(team.remarks).alias("Remarks"),
    )


def write_open_report(
    tickets: DataFrame, path: str, team: Team = DATA_DESK
) -> DataFrame:
    """Write the team's tickets in the `analyze` state to a workbook, and return its rows."""
    return _write_report(team.tickets(tickets).filter(in_state(ANALYZE)), path, team)


def write_verify_report(
    tickets: DataFrame, path: str, as_of: date, team: Team = DATA_DESK
) -> DataFrame:
    """Write the team's `verify` tickets modified since last weekend to a workbook, and return its rows."""
    verify_tickets = team.tickets(tickets).filter(in_state(VERIFY))
    return _write_report(
        filter_since_last_week(verify_tickets, "modified_at", as_of), path, team
    )


def open_report(
    spark: SparkSession, data_dir: str, team: Team = DATA_DESK
) -> DataFrame:
    """Write the report of open tickets."""
    path = f"{work_folder(spark, 'report')}/open_tickets.xlsx"
    return write_open_report(read_table(spark, data_dir, "tickets"), path, team)


def verify_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY, team: Team = DATA_DESK
) -> DataFrame:
    """Write the report of newly finished tickets."""
    path = f"{work_folder(spark, 'report')}/verified_tickets.xlsx"
    return write_verify_report(
        read_table(spark, data_dir, "tickets"), path, as_of, team
    )


def all_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows for all teams' tickets, sorted by `ID`, without a workbook's size limit."""
    return order_by(report_rows(read_table(spark, data_dir, "tickets")), "ID")


def trend_by_month(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    team: Team = DATA_DESK,
    months: int = 6,
) -> DataFrame:
    """Count the team's recent tickets per month number for the trend chart."""
    return count_by_month(
        team.tickets(_read_recent_tickets(spark, data_dir, as_of, months)),
        "created_at",
        "id",
        "tickets",
    )


def trend_by_group(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    team: Team = DATA_DESK,
    months: int = 6,
) -> DataFrame:
    """Count the team's recent tickets per requesting business group. A missing group maps to an empty string."""
    recent_tickets = team.tickets(
        _read_recent_tickets(spark, data_dir, as_of, months)
    ).withColumn("business_group", business_group())
    return count_by_category(recent_tickets, "business_group", "id", "tickets")


def recently_created(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY, months: int = 6
) -> DataFrame:
    """Return tickets created in the trailing months, across all teams."""
    return _read_recent_tickets(spark, data_dir, as_of, months).select(
        "id", "component", "state", "created_at"
    )


def changed_since_last_week(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return tickets modified since last weekend, across all teams."""
    changed_tickets = filter_since_last_week(
        read_table(spark, data_dir, "tickets"), "modified_at", as_of
    )
    return changed_tickets.select("id", "component", "state", "modified_at")


def plain_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ticket's group, owner and resolver names from the tracker's wrapped format."""
    return read_table(spark, data_dir, "tickets").select(
        "id",
        business_group().alias("business_group"),
        person("owner").alias("owner_name"),
        person("resolved_by").alias("resolver_name"),
    )


def ticket_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's owner and resolver in a single column."""
    return read_table(spark, data_dir, "tickets").select(
        "id", assignees().alias("assignees")
    )


def _read_recent_tickets(
    spark: SparkSession, data_dir: str, as_of: date, months: int
) -> DataFrame:
    return filter_trailing_months(
        read_table(spark, data_dir, "tickets"), "created_at", as_of, months
    )


def _write_report(tickets: DataFrame, path: str, team: Team) -> DataFrame:
    report = checkpoint(report_rows(tickets, team))
    write_workbook(order_by(report, "ID"), path)
    return report
