"""End-to-end jobs. Each takes a SparkSession and the input directory and returns a DataFrame.

Jobs that write output also take ``output_dir``; see :class:`packcast.sources.runs.Run`.
A companion ``<module>_sql`` module holds DuckDB SQL reference queries for the results that can be
reproduced exactly, and the tests compare the two implementations.
"""
