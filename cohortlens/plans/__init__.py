"""Built-in queries. Each is a function of ``(spark, data_dir)`` that returns a DataFrame; a few take options.

``data_dir`` contains the six trial tables, as a store or as ``<table>.parquet``. Some queries also
need the raw feeds ``intake_rows.parquet``, ``csv_lines.parquet`` and ``panel_counts.parquet`` there.
Queries never modify ``data_dir``; any writes go to a new location under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference for the Spark results.
"""
