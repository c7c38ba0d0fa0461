"""Structured Streaming jobs.

Each ``*_job`` function builds a job from a feed, an output directory and a checkpoint directory. The job can
run continuously, or process the available data and stop. A companion function taking ``(spark, data_dir)``
streams a stored table through the job and returns its output.
"""
