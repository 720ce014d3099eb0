"""Table-level building blocks over DataFrames: flattening, deduplication,
dimension lookups, type-2 history, upserts, run-over-run comparison and
data-quality checks.  They take column names as parameters and know nothing
about football."""
