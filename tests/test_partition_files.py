"""Many small partitions: what tasks write is what they and Spark read back."""

from collections import Counter

from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partwright.sinks.partition_files import read_partitions, write_partitions


def test_each_partition_gets_one_file_that_spark_reads_too(spark, scratch):
    names = F.element_at(F.array(*map(F.lit, ["a b", "x/y=1", "50%", "é"])), (F.col("id") % 4 + 1).cast("int"))
    rows = spark.range(25_000).select(F.col("id").alias("n"), F.when(F.col("id") % 5 > 0, F.col("id").cast("string")).alias("line"),
                                      names.alias("name"), (F.col("id") % 7 % 3).cast("int").alias("part"))
    want = Counter(rows.collect())
    written = write_partitions(rows, f"{scratch}/t", ["name", "part"])
    assert Counter((r.name, r.part, r.n_rows) for r in written.collect()) == Counter(
        (r.name, r.part, r["count"]) for r in rows.groupBy("name", "part").count().collect())
    back = read_partitions(written, F.lit(f"{scratch}/t"), ["name", "part"], StructType.fromDDL("n LONG, line STRING"))
    assert Counter(back.select("n", "line", "name", "part").collect()) == want
    listed = spark.read.schema("n LONG, line STRING, name STRING, part INT").parquet(f"{scratch}/t")
    assert Counter(listed.collect()) == want
    assert len(listed.inputFiles()) == 12


def test_nothing_to_write(spark, scratch):
    rows = spark.createDataFrame([], "line STRING, part INT")
    written = write_partitions(rows, f"{scratch}/t", ["part"])
    assert written.count() == 0
    assert read_partitions(written, F.lit(f"{scratch}/t"), ["part"], StructType.fromDDL("line STRING")).count() == 0


def test_many_shuffle_partitions_do_not_make_many_tasks(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    few = max(3 * spark.sparkContext.defaultParallelism, 24)
    spark.conf.set("spark.sql.shuffle.partitions", 4 * few)
    try:
        rows = spark.range(2000).select(F.col("id").cast("string").alias("line"), (F.col("id") % 1000).alias("part"))
        written = write_partitions(rows, f"{scratch}/t", ["part"], text=True)
        assert len(written.inputFiles()) <= few
        back = read_partitions(written, F.lit(f"{scratch}/t"), ["part"], StructType.fromDDL("line STRING"), text=True)
        assert back.rdd.getNumPartitions() <= few
        assert Counter(back.select("line", "part").collect()) == Counter(rows.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_small_files_hold_little_besides_their_rows(spark, scratch):
    rows = spark.range(20).select(F.col("id").cast("string").alias("line"), (F.col("id") % 2).alias("part"))
    write_partitions(rows, f"{scratch}/t", ["part"])
    file = parquet.read_metadata(f"{scratch}/t/part=0/part-00000.parquet")
    column = file.row_group(0).column(0)
    assert file.num_rows == 10 and not file.metadata
    assert column.statistics is None and not column.has_dictionary_page
