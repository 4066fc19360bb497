"""Multi-step jobs: warehouse builds with data quality checks, and the end-to-end initial load."""
