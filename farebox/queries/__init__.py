"""Ready-to-run jobs: each takes (spark, data_dir) and returns its result DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs
that keep state (landing area, bronze, silver, gold, ledger) write it under a
fresh folder inside the session's ``spark.checkpoint.dir``.
"""
