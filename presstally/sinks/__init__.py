"""Writers for tables, exports and statements. All writes are idempotent."""
