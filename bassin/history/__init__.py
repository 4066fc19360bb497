"""Track changes to metrics and territories across snapshots, and merge them into warehouse tables."""
