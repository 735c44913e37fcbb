"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``, the workspace path; see ``sources.workspace``.
Each module has a companion ``<module>_sql`` with DuckDB reference queries for the tests.
"""
