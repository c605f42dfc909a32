"""Readers and writers: delimited text, date-partitioned Parquet, databases, workbooks and text file directories."""
