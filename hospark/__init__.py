"""Hospital-operations reporting on Apache Spark.

Reports are plain functions from DataFrames to DataFrames (``hospark.plans``);
``hospark.sources`` loads the source tables and parses the mail archive,
``hospark.functions`` holds column expressions, ``hospark.operators`` the
reusable reshaping steps, and ``hospark.streaming`` the continuous jobs.
"""

__version__ = "0.1.0"
