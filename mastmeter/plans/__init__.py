"""Plans: functions of (spark, data_dir) that each run a job or report on an export and return its result.

An export is a read-only directory with one NAME.parquet per table (see `mastmeter.sources.export`). Plans that write
output use a new directory under `spark.checkpoint.dir` and return the data read back from it.

Plans with an exact expected result are followed by reference DuckDB SQL over the same tables. Tests compare the two.
"""
