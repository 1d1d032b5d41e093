"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write data also take ``output``, the output directory. If it is omitted, the job writes
to a new directory under ``spark.checkpoint.dir``.
"""
