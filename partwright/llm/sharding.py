"""Shards of near-equal bytes by sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partwright.session import stored

#: Key ranges per shard that the sample cuts; more ranges even out the shards.
RANGES_PER_SHARD = 32
#: Expected sampled keys per range.
SAMPLES_PER_RANGE = 20
#: Rows of a range that are numbered in one task. Larger ranges are subdivided.
CELL_ROWS = 200_000


def shards(docs: DataFrame, shard_count: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    A row's size is its text's UTF-8 bytes plus 1, so null and empty texts
    have size 1. Keys are text hashes: equal texts are neighbours. Keys drawn
    in proportion to size give the splitters of many small ranges; the rows of
    a range, or of each part of an overfull one, are laid end to end, and each
    shard takes an equal stretch of bytes. A group of equal texts stays in one
    shard unless it is larger than a hundredth of a shard or has over ``cell_rows`` rows. Slots number a
    shard's rows from 0 without gaps. Repeated rows each get a slot; an empty
    table gives no rows. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    rows = stored(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-rows",
    )
    placed = stored(_placed(rows, _splitters(rows, shard_count), shard_count, cell_rows), "shard-places")
    before = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("shard", "range", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    cells = cells.select("shard", "range", "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("slots"))
    return placed.join(cells, ["shard", "range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slots") + F.col("at") - F.col("first")).alias("slot")
    )


def _splitters(rows: DataFrame, shard_count: int) -> list[int]:
    """Keys that cut the sample, drawn by size, into ranges of equal weight."""
    ranges = shard_count * RANGES_PER_SHARD
    total = rows.agg(F.sum("size")).first()[0] or 1
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("key", "doc_id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    sample = F.array_sort(F.collect_list("key")).alias("keys")  # about ranges * SAMPLES_PER_RANGE keys
    step = F.greatest(F.size("keys") / F.lit(ranges), F.lit(1.0))
    cuts = F.transform(F.sequence(F.lit(1), F.lit(ranges - 1)), lambda i: F.get("keys", F.floor(i * step).cast("int")))
    return rows.where(draw < chance).agg(sample).select(F.array_distinct(F.array_compact(cuts))).first()[0]


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at most ``key``, by bisection."""
    cuts = F.array(*(F.lit(k) for k in splitters)).cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))), F.lit(0))
    further = lambda at, step: F.when((step > 0) & (F.get(cuts, at + step - 1) <= key), at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), further)


def _placed(rows: DataFrame, splitters: list[int], shard_count: int, cell_rows: int) -> DataFrame:
    """Each row with its shard, its range's part and its place there."""
    rows = rows.withColumn("range", _range_of(F.col("key"), splitters))
    full = rows.groupBy("range").agg(F.ceil(F.count("*") / cell_rows).alias("parts"))
    rows = rows.join(F.broadcast(full), "range")
    # Equal texts go to one part; only a text that alone overfills a part is spread over several.
    crowds = rows.where("parts > 1").groupBy("key").count().where(F.col("count") > cell_rows)
    crowds = crowds.select(F.col("key").alias("crowd"))
    rows = rows.join(crowds, F.col("key").eqNullSafe(F.col("crowd")) & (F.col("parts") > 1), "left")
    part = F.pmod(F.xxhash64("key", F.when(F.col("crowd").isNotNull(), F.col("doc_id"))), F.col("parts"))
    rows = rows.withColumn("part", part).drop("parts", "crowd")

    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"))
    cells = cells.select(
        "range", "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    group = Window.partitionBy("range", "part", "key")
    rows = rows.join(cells, ["range", "part"]).select(
        "*",
        (F.row_number().over(order) - 1).alias("at"),
        (F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("offset"),
    )
    small = F.sum("size").over(group) * shard_count * 100 <= F.col("total")
    start = F.when(small, F.min("offset").over(group)).otherwise(F.col("offset"))
    return rows.select("doc_id", "size", "text_crc32", "range", "part", "at", _shard(start, shard_count))


def _shard(start: Column, shard_count: int) -> Column:
    return F.floor(start.cast("decimal(38,0)") * shard_count / F.col("total")).cast("int").alias("shard")
