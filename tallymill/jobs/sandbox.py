"""Isolated sessions for running SQL scripts against the input tables without affecting other users' tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.tables import read_table
from tallymill.plans.views import register_views
from tallymill.session import SKEW_JOIN_SETTINGS, create_child_session
from tallymill.workspace import work_folder


def empty_sandbox(spark: SparkSession) -> SparkSession:
    """Create a session with no views and its own new database in the shared work directory."""
    session = create_child_session(spark, SKEW_JOIN_SETTINGS)
    database = f"tallymill_{uuid.uuid4().hex}"
    session.sql(
        f"CREATE DATABASE {database} LOCATION :folder",
        {"folder": work_folder(spark, "database")},
    )
    session.catalog.setCurrentDatabase(database)
    return session


def sandbox(spark: SparkSession, data_dir: str, *tables: str) -> SparkSession:
    """Create a sandbox session with the given input tables registered as views."""
    session = empty_sandbox(spark)
    register_views({name: read_table(session, data_dir, name) for name in tables})
    return session


def sandbox_table(
    spark: SparkSession, sandbox_session: SparkSession, table_name: str
) -> DataFrame:
    """Read a sandbox table using the caller's session."""
    return spark.table(f"{sandbox_session.catalog.currentDatabase()}.{table_name}")
