"""Named queries and jobs, grouped by subject area.

Each takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
