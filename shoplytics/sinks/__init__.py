"""Writers for the serving tables: partition overwrites and idempotent keyed merges."""
