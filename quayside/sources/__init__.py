"""Table schemas and readers, the feed message schema, month-partitioned staging,
warehouse snapshots and bucketed tables."""
