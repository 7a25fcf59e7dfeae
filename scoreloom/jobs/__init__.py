"""Batch jobs that write data. Interrupted jobs are safe to rerun."""
