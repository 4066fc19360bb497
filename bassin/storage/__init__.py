"""Storage layer: shared scratch space, restart-safe tables and the layered warehouse."""
