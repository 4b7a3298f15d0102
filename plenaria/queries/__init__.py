"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take
an ``output_dir``, which defaults to shared scratch space kept for the lifetime of the application.
"""
