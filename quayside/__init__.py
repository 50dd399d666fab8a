"""quayside: vessel tracking and port-call analytics on Apache Spark.

Packages: ``sources`` (tables, feed, staging and warehouse storage),
``functions`` (column expressions), ``operators`` (DataFrame-to-DataFrame
steps), ``plans`` (jobs over a data folder) and ``streaming`` (Structured
Streaming jobs). See the README for the jobs and how they scale.
"""
