"""Streaming jobs that incrementally update stored tables as feed files arrive.

Each run processes the files added since the last run with the same `output_dir`, in several
micro-batches, and returns the table. Late data is never dropped, so there are no watermarks.
Long-lived state is persisted in tables; Spark's state store holds only aggregates whose
cardinality does not grow with feed volume. Every batch is idempotent, so an interrupted run
can simply be restarted.

The tables are partitioned by `period`, and a batch rewrites only the affected partitions. Use
`day` for a large feed.
"""
