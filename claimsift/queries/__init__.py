"""Predefined queries over a folder of the standard tables.

Each query takes ``(spark, tables)`` and returns a DataFrame. Intermediate files are written to a new scratch folder on
shared storage. The ``*_sql`` modules provide equivalent DuckDB SQL where possible, and the tests compare each query's
output with that of its reference SQL.
"""
