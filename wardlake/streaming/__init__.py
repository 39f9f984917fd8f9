"""Structured Streaming jobs that keep warehouse tables up to date.

Messages can arrive weeks late and must not be lost, so no job drops rows behind a watermark. Each
job takes streaming DataFrames and a warehouse and returns a `StreamJob` that is ready to start.
Functions taking `(spark, data_dir)` replay a stored dataset through a job and return its table.
"""
