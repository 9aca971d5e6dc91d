"""Predefined queries over a folder of the standard Parquet tables. Each takes ``(spark, data_dir)``.

Queries that run a job write to a new output folder under ``spark.checkpoint.dir``; call the job in ``plans`` to
choose the folder yourself. The ``sql`` folder contains equivalent DuckDB queries, used as an independent check.
"""
