"""Predefined queries: functions of ``(spark, data_dir)`` that read a directory of input tables.

Queries that run a write job give it a new output directory in the shared workspace and build their
result from the job's output.
"""
