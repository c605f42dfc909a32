"""Report the inputs that a job skipped."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from tallymill.sources.delimited import read_export, write_csv
from tallymill.workspace import work_folder

log = logging.getLogger(__name__)

_MAX_LOGGED_FINDINGS = 20


def report_findings(findings: DataFrame, description: str) -> None:
    """Write all skipped inputs to CSV. If there are any, log a warning with the count, a sample and the output path."""
    output_dir = work_folder(findings.sparkSession, "findings")
    observation = Observation()
    write_csv(findings.observe(observation, count("*").alias("total")), output_dir)
    if total := observation.get["total"]:
        sample_rows = read_export(
            findings.sparkSession, output_dir, findings.schema
        ).take(_MAX_LOGGED_FINDINGS)
        examples = "; ".join(": ".join(map(str, row)) for row in sample_rows)
        log.warning(
            "%d %s: %s; all are listed in %s", total, description, examples, output_dir
        )
