"""Batch job definitions.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
also accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with equivalent DuckDB queries. The tests validate the
job results against these reference queries.
"""
