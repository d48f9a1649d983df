"""Data I/O: explicit schemas, landing-zone feeds, job output and incrementally updated tables."""
