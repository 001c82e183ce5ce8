"""Predefined queries. Each takes a Spark session and a landing directory and returns a DataFrame.

They run the jobs in ``plans`` and ``streaming`` against a landing zone. Queries that write tables use
a new scratch zone under ``spark.checkpoint.dir``; call the job directly to write to a permanent location.
"""
