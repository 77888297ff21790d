"""Built-in jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory contains ``<table>.parquet`` for the history tables and any inputs the job needs.
Jobs that write also accept an ``output`` directory. If it is omitted, they write to scratch
space instead. The data directory is never modified unless it is also the output.
"""
