"""Predefined queries for every job and analysis, as functions of ``(spark, data_dir)``.

``data_dir`` is a read-only input folder with the layout described in ``sources.market``. Queries
that write tables use a new warehouse under ``spark.checkpoint.dir`` and operate on copies of
the stored bars. Tables are partitioned by day, or by month for queries that only overwrite or
append. Partitioning never depends on data size. Each module's companion
``<module>_sql`` defines the same results in DuckDB SQL.
"""
