"""Generic DataFrame transforms: dedup, lookups, top-k, merges, quality checks, partitioned tables."""
