import zlib
from collections import defaultdict

from partwright.llm import jobs, sharding


def test_near_equal_bytes_and_gapless_slots(spark, corpus_dir):
    rows = jobs.document_shards(spark, corpus_dir).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    load, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in rows)
    share = sum(load.values()) / 16
    assert set(load) <= set(range(16)) and all(abs(x - share) <= 2 * largest for x in load.values())


def test_a_dominant_text_is_split_evenly(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'same', CONCAT('t', id)) AS text")
    rows = sharding.shards(docs, 8, cell_rows=300).collect()
    load, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    share = sum(load.values()) / 8
    assert len(load) == 8 and all(abs(x - share) < 0.03 * share for x in load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_small_groups_stay_together(spark):
    docs = spark.range(30000).selectExpr("id AS doc_id", "CONCAT('text', id div 3) AS text")
    placed = sharding.shards(docs, 4).groupBy("text_crc32").agg({"shard": "max", "*": "count"})
    shards = sharding.shards(docs, 4).groupBy("text_crc32").agg({"shard": "min"})
    assert placed.join(shards, "text_crc32").where("`max(shard)` <> `min(shard)`").count() == 0


def test_small_groups_stay_together_in_overfull_ranges(spark):
    docs = spark.range(30000).selectExpr("id AS doc_id", "CONCAT('text', id div 3) AS text")
    placed = sharding.shards(docs, 4, cell_rows=20)
    assert placed.count() == 30000
    assert placed.groupBy("text_crc32").agg({"shard": "min"}).join(
        placed.groupBy("text_crc32").agg({"shard": "max"}), "text_crc32").where("`min(shard)` <> `max(shard)`").count() == 0


def test_odd_rows(spark, odd_docs):
    rows = sharding.shards(odd_docs, 16).collect()
    assert len(rows) == odd_docs.count()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert sharding.shards(odd_docs.limit(0), 16).count() == 0
