"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, folder)``.

Each module has a companion ``_sql`` module with equivalent queries in plain DuckDB SQL. That
reference SQL favors readability over scalability, and the tests compare the results of the two.
"""
