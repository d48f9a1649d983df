"""Baseball totals analytics on Spark: builds game tables, weather reports and models from raw feeds."""

__version__ = "0.1.0"
