"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and returns the running query. With `every_s`, the
query triggers at that interval until stopped; otherwise it processes the available data and terminates.
Every job keeps its own checkpoint in the lake and resumes from it.
"""
