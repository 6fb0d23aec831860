"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

These are the entry points a data team schedules. Each reads the input tables
of the folder (``<folder>/<table>.parquet``), runs the operators of
``ledgerflow.operators`` and ``ledgerflow.plans``, writes what the job must
persist into a fresh run folder, and returns its result with fixed columns.
"""
