"""Batch ETL, SQL jobs and spreadsheet reporting on PySpark."""
