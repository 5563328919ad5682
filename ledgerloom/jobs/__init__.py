"""Jobs that write data: ingestion, refreshes, merges and full runs. All are idempotent and resumable."""
