"""Predefined reports and job runs over a directory of input tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job write its
tables and exports to a new scratch directory; call the job directly to use persistent locations.
The ``*_sql`` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
