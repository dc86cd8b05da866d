"""Predefined pipelines that run the jobs against a directory of recorded tables.

A plan takes a SparkSession and that directory, replays the recorded data through real streaming queries, and returns
the final sink contents. Plans serve as cluster acceptance tests and as examples: replace the recorded sources and
sinks with live ones to run the same code in production.

Where a plan's result can be expressed in SQL, a DuckDB reference query is defined next to it, and the tests compare
the two results.
"""
