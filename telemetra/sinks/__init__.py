"""Append-only committed Parquet tables for the hub's outputs."""
