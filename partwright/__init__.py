"""partwright: batch ETL on partitioned tables, built on Spark DataFrames.

The package audits delimited extract files, enriches them with joins, finds
skewed keys, routes records into one directory per key, reloads partitions
idempotently, and compacts small files. Every job is a Spark DataFrame plan;
rows never pass through the driver.

Layout:

* ``functions`` - column expressions (record parsing, typed conversion).
* ``sources`` - readers: Parquet tables, landed text files, file inventories.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``sinks`` - writers: routed text folders, partition loads, compaction.
* ``streaming`` - Structured Streaming forms of the loads.
* ``plans`` - the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
