"""Predefined queries over the tables of a crawl.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output also take
``out``, the output directory, which defaults to a scratch directory kept for the lifetime of the application.
If ``out`` already has data, they either resume from it, as merges and streams do, or fail unless ``replace`` is set.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a reference in the tests.
"""
