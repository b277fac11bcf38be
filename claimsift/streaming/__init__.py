"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a folder, and returns the running query. The folder holds the checkpoint and
the output tables. Restarting a job on the same folder resumes it without losing or duplicating rows.
No job sets a watermark, so late-arriving rows are processed like any others.
"""
