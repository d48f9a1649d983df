"""Pipeline stages: DataFrame transformations that build game tables from the raw feeds."""
