"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and packing.

Each operator has its own module and takes and returns DataFrames; `jobs` applies them to the tables in a data
directory. The rest of windrun does not depend on this package.

All operators accept empty DataFrames and extra columns. When an operator returns its input columns, output
columns overwrite input columns of the same name, and all others pass through unchanged.
"""
