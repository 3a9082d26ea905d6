"""DataFrame operators: validation, zones, window aggregates, quality and latency reports."""
