"""End-to-end jobs: read the raw tables from a folder, run operators, write outputs.

Every job takes ``(spark, data_dir)`` and returns the result DataFrame.  Jobs
that have side outputs (per-user tables, reports, saved models) write them on
every call: to ``out_dir``, or to a fresh folder under the checkpoint folder.
"""
