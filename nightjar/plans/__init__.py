"""Named analyses over a folder of fleet tables.

Every job is a function ``(spark, base) -> DataFrame`` that reads the tables it needs
under ``base`` and returns a lazy result. Parameters default to the values the
analysis is defined with and can be overridden by keyword. Where a job's result can
be stated in SQL, the module holds that SQL as a constant named after the job
(``<JOB>_SQL``), written for DuckDB over views named like the tables.
"""
