"""Profiling, cleaning, feature marts and exploratory statistics on Apache Spark.

``functions`` holds column expressions, ``operators`` holds DataFrame transformations, ``sources``
reads and writes data, and ``plans`` and ``streaming`` combine them into batch and streaming jobs.
"""

__version__ = "0.1.0"
