"""Predefined queries over a telemetry dataset, grouped by subject.

Each query takes a SparkSession and the dataset directory and returns a DataFrame. Queries that write tables also
take an ``output`` directory. Rerunning with the same ``output`` either resumes or is a no-op; if it is omitted, a
new directory under ``spark.checkpoint.dir`` is used. Most queries have a companion ``.sql`` file with equivalent SQL.
"""
