"""Writers: routed text folders, idempotent partition loads and compaction."""
