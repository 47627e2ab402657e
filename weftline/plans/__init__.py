"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

They demonstrate how to compose the operators, jobs and streams, using fixed parameters. Queries
that can be expressed in SQL have an adjacent ``.sql`` file of the same name in DuckDB's dialect.
"""
