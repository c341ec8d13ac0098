"""Job entry points. Each is a function of (spark, data_dir, ...) that returns a DataFrame.

Jobs that write take `out`, the output folder. They are idempotent: calling one again with the same folder resumes or
reruns it without duplicating work. Without `out`, a job writes to a new folder under spark.checkpoint.dir.
"""
