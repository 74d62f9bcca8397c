"""Warehouse setup, full loads and incremental batch loads."""
