"""Predefined queries over a folder of tables, each a function of ``(spark, data_dir)``.

The tables are described in :mod:`tonewatch.sources.tables`. A query that needs to persist data
writes to a new folder under the session's shared work folder. Each query module has a ``*_sql``
counterpart with equivalent DuckDB SQL, and the tests compare the results of the two.
"""
