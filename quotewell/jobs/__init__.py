"""Built-in jobs that run on a directory of input tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write data accept an `output`
directory, which defaults to a new directory under `spark.checkpoint.dir`. If a job can be expressed in
plain SQL, its reference query is stored in `sql/` under the job's name.
"""
