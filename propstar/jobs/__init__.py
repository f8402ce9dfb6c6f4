"""Ready-to-run jobs over a folder of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an ``output`` folder,
which defaults to a new folder in the shared scratch space.

Each module's companion ``<module>_sql`` defines the expected results in DuckDB SQL, which the tests compare with the
job output.
"""
