"""Feature store backfills, incremental refreshes and lookups."""
