"""DataFrame operators: load checks, keyed merges, lookup joins, time windows."""
