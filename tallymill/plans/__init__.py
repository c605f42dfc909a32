"""Jobs defined in files: ETL pipelines, SQL scripts, reports and backfills."""
