"""Named queries over a folder of tables.

Each query is a function that takes a SparkSession and that folder, defined in the `queries` module
for its subject area. Queries that can be expressed in SQL have a DuckDB SQL file of the same name
alongside them, and the tests compare the two results.
"""
