"""Predefined queries that use the default settings.

Each query takes a SparkSession and a data directory containing the ``pulseloom.schemas`` tables as
``<name>.parquet``, and returns a DataFrame. Intermediate outputs are written to a new directory
under the cluster's shared directory, which exists for the lifetime of the application. To persist
these outputs, call the underlying job with your own output location.
"""
