"""Warehouse jobs, organised into one package per subject area.

Every job is a function ``job(spark, source_dir, ...) -> DataFrame``. It reads raw tables from
``source_dir``, writes its output tables under ``warehouse_dir`` and returns the written data.
Metrics are computed by plain DataFrame transformations defined alongside each job, which can also
be used independently.
"""
