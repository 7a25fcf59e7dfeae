"""Readers and writers for Parquet tables, JSON Lines evaluation sets, tool files and agent endpoints."""
