"""Named queries that run operators, jobs and streams on a data directory with default settings.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the inputs
listed in ``sources.inputs``. Queries that write tables use a new directory under
``spark.checkpoint.dir`` and do not modify the inputs.

Each query module has a ``_sql`` counterpart with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests compare every query against its reference SQL.
"""
