"""Table scans, bulk-file parsing, the versioned table store and sinks."""
