"""Data sources: input tables, paginated services and the landing folder they are collected into."""
