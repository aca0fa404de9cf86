"""Runnable jobs.  Each is a function of ``(spark, data_dir)`` returning a
DataFrame; some take extra keyword arguments (limits, a publish root, a
named pull).  ``*_SQL`` constants restate jobs in DuckDB SQL for tests."""
