"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Jobs read the stored tables, run the plans of :mod:`ticklake.plans` and
return a DataFrame.  Where a job's result can be stated as plain SQL, the
module keeps that statement beside it as a constant ending in ``_SQL``,
written over views named like the tables, as an independent check.
"""
