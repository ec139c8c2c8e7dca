"""Jobs that read input tables, compose operators, write outputs and return their main result.

Most take a Spark session and `data_dir`, the input table directory. Jobs that write output also take
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The functions in a module's
`__all__` are exposed as `python -m stintwise` commands.

Each module has a companion `<module>_sql` with equivalent DuckDB queries that the tests use as a reference.
"""
