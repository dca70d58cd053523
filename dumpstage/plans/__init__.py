"""Built-in jobs. Each takes a SparkSession and the folder of input tables, and returns a DataFrame.

Jobs that write tables accept a ``target`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. Where a job's output can be expressed in SQL, ``sql/<job>.sql`` holds a
DuckDB reference query, and the tests compare the job against it.
"""
