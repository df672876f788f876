"""Whole jobs over a folder of input tables.

Each job is a function ``(spark, root, **parameters) -> DataFrame`` where ``root`` is the
folder holding the input tables as ``<name>.parquet``. Jobs that must write output put it
under :func:`corpusflow.workspace.job_folder` and return what they read back.
"""
