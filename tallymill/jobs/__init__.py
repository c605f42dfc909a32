"""Store reporting jobs, with one package per domain.

Functions with a `(spark, data_dir)` signature read the tables defined in `tallymill.jobs.tables` from `data_dir`
and return their result. Any writes go to a new subdirectory of the cluster's shared checkpoint directory. Companion
functions accept DataFrames, paths and connections to run the same logic against permanent locations.
"""
