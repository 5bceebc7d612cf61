"""Batch jobs that move data through the database and the lake. Each job is safe to rerun."""
