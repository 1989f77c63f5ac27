"""Preconfigured runs of every job and report over a directory of billing tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans never modify the
input directory: all job output is written to scratch space and read back, so a plan is a dry run
of its job against real data.

A companion ``<module>_sql`` module defines the equivalent DuckDB queries. The tests validate the
plans against those reference queries.
"""
