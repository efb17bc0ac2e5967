"""Ready-to-run jobs: each takes a SparkSession and a directory of tables and returns a DataFrame.

Jobs that write output take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference queries for the tests.
"""
