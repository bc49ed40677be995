"""Table maintenance: retention, compaction, catalog sync and file layout."""
