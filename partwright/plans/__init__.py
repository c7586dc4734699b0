"""The named jobs. Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
folders place them under the session's checkpoint folder (see
:mod:`partwright.session`) and return what they read back.
"""
