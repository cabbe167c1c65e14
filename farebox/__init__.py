"""farebox: taxi-trip ELT and analytics on Spark.

Layers: ``sources`` (input tables, landing area, bronze, zone lookup),
``plans`` (staging, silver, gold, reports, audits, coverage, jobs, analytics),
``operators`` (dedup, merges, keys, checks, pivots), ``functions`` (column
expressions), ``streaming`` (file-stream jobs) and ``queries`` (ready jobs of
the form ``job(spark, data_dir)``).
"""
