"""Entry points for running each job and report on an extract: `query(spark, sf_dir) -> DataFrame`.

`sf_dir` is a directory with one Parquet file per table (see `starkeep.sources.extract`). It is
never modified. Jobs that write use an isolated warehouse in the cluster's shared directory.

Where a query's result can be expressed in SQL, the constant next to it holds an independent
reference implementation in DuckDB SQL, which the tests compare with the Spark result.
"""
