"""Batch jobs.

Each module exposes its logic as DataFrame functions, followed by entry points with the signature
``(spark, data_dir)`` that run them on the tables in a data directory.
"""
