"""Job entry points.

Each job takes a Spark session and `data_dir`, the directory of the input tables, and returns its result. Jobs that
write also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Jobs are idempotent:
rerunning one on the same output, even after an interruption, neither loses nor duplicates data.
"""
