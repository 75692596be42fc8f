"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job module has a companion ``<module>_sql`` with DuckDB reference
queries for the results that SQL can express. The tests validate the jobs against those queries.
"""
