"""Batch jobs.

Each module provides reusable DataFrame transformations, plus jobs with the signature
`job(spark, data_dir)` that apply them to the tables in a data directory.
"""
