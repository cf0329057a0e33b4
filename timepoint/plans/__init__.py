"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job write its outputs to a scratch directory on shared storage; call the job
directly to keep them. Each ``*_sql`` module is an independent DuckDB SQL reference implementation
of the corresponding query module, which the tests compare against.
"""
