"""Built-in queries. Each takes ``(spark, data_dir)``; ``data_dir`` holds named Parquet tables.

Queries that write data use a new workspace in the shared scratch space. Queries expressible in SQL
have an adjacent constant with the equivalent DuckDB SQL; the tests compare the two results.
"""
