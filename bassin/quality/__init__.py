"""Data quality checks, quarantine, reconciliation of published totals and profiling."""
