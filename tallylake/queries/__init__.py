"""Built-in queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries run the operators and jobs against the tables and dates defined in :mod:`tallylake.queries.inputs`.
A query that needs a lake or a checkpoint creates a new one in the shared scratch directory. The ``sql``
directory contains the reference SQL for each query with an exact result.
"""
