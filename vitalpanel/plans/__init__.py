"""Resumable multi-step batch jobs that persist their results.

Each job takes an input directory and, optionally, an output directory and a database name.
Without an output directory, it creates one under ``spark.checkpoint.dir``. When rerun with the same
output directory, it skips the steps that have already completed for the same input files.
"""
