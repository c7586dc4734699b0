"""Near-duplicate documents by a join on MinHash coordinates.

Documents with equal shingle sets form one class. A class is posted under some
of its signature's coordinate values; for classes that meet under a value, all their
equal coordinates are counted, and pairs with enough of them are candidates.
Candidates become links when their full shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.llm.components import connected_components
from partwright.llm.words import SPACED, find_words, mixed, text_slices
from partwright.session import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Signature coordinates, one byte each. At similarity 0.75 a pair agrees on 288
#: of 384 with a standard deviation of 8.5.
COORDINATES = 384
#: Equal coordinates of a candidate: 3.9 standard deviations below that mean.
MIN_EQUAL = 255
#: Coordinates a class is posted under; a pair at 0.75 shares two or fewer of
#: them once in 26,000 pairs.
POSTED = 12
#: A value with more classes is frequent. A class is posted under frequent
#: values only if it has at least ``MIN_FREQUENT`` of them: others that are
#: similar to it share one of its rarer values.
LIST_ROWS = 2000
MIN_FREQUENT = 3
#: Classes whose sets hold more shingles together are compared in several tasks.
LIST_SHINGLES = 4_000_000

_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mixed(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_PAIR = "a long, b long"


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    for texts in text_slices(column):
        words = find_words(texts, SPACED)
        n = len(words.hashes)
        shingles = np.zeros(n, np.uint64)
        for k, place in enumerate(_PLACES):
            shingles[: max(n - k, 0)] += words.hashes[k:] * place
        shingles = mixed(shingles)
        for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield mixed((words.hashes[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words.hashes[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, ~np.uint64(0))
    for i in range(0, len(shingles), 4096):
        np.minimum(least, np.multiply.outer(_SEEDS, shingles[i : i + 4096]).min(axis=1), out=least)
    return mixed(least + _SEEDS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for s in _shingle_sets(batch["text"]):
            signature = _signature(s) if len(s) else None
            rows.append((
                len(s), int(s.sum().view(np.int64)) if len(s) else 0, int(np.bitwise_xor.reduce(mixed(s)).view(np.int64)) if len(s) else 0,
                signature.astype(np.uint8).tobytes() if len(s) else None,
                signature[:POSTED].view(np.int64).tolist() if len(s) else None,
            ))
        n, total, parity, signature, values = zip(*rows) if rows else ((),) * 5
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()), "total": pa.array(total, pa.int64()),
            "parity": pa.array(parity, pa.int64()), "signature": pa.array(signature, pa.binary()),
            "posted": pa.array(values, pa.list_(pa.int64())),
        })


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bounds, ids, components, signatures and posted values of a batch of posting lists."""
    members = batch["members"]
    bounds = members.offsets.to_numpy()
    flat = members.flatten()
    column = lambda name: flat.field(name)
    signatures = np.frombuffer(b"".join(column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
    posted = column("posted").flatten().to_numpy().reshape(-1, POSTED)
    return bounds - bounds[0], column("id").to_numpy(), column("component").to_numpy(), signatures, posted


def _meet_first(a: np.ndarray, b: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether ``value`` is the first that both rows of posted values hold.

    Similar classes meet in many lists; only the first one yields their pair.
    """
    shared = a == b
    first = shared.argmax(axis=-1)
    return (np.take_along_axis(b, first[..., None], -1)[..., 0] == value) | ~shared.any(axis=-1)


def _tree(ids: np.ndarray, signatures: np.ndarray) -> Iterator[tuple[int, int]]:
    """A spanning forest of the candidate pairs, the most similar first."""
    n = len(ids)
    best, nearest = np.full(n, -1), np.zeros(n, int)
    outside = np.ones(n, bool)
    for _ in range(n):
        at = int(np.where(outside, best, -2).argmax())
        if best[at] >= MIN_EQUAL:
            yield int(ids[nearest[at]]), int(ids[at])
        outside[at] = False
        equal = (signatures == signatures[at]).sum(axis=1)
        closer = outside & (equal > best)
        best[closer], nearest[closer] = equal[closer], at


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of each posting list's candidate pairs."""
    for batch in batches:
        bounds, ids, _, signatures, posted = _lists(batch)
        first, size, values = bounds[:-1], np.diff(bounds), batch["value"].to_numpy()
        two = first[size == 2]
        alike = (signatures[two] == signatures[two + 1]).sum(axis=1) >= MIN_EQUAL
        two = two[alike & _meet_first(posted[two], posted[two + 1], values[size == 2])]
        trees = [pair for start, n in zip(first[size > 2], size[size > 2]) for pair in _tree(ids[start : start + n], signatures[start : start + n])]
        a, b = np.array(trees, np.int64).reshape(-1, 2).T
        a, b = np.append(ids[two], a), np.append(ids[two + 1], b)
        yield pa.record_batch({"a": pa.array(np.minimum(a, b), pa.int64()), "b": pa.array(np.maximum(a, b), pa.int64())})


class _Members:
    """Classes of one posting list; ``apart`` are those outside its main component."""

    def __init__(self, value: int, main: int, ids: np.ndarray, components: np.ndarray, signatures: np.ndarray, posted: np.ndarray):
        self.value, self.ids, self.components, self.signatures, self.posted = value, ids, components.copy(), signatures, posted
        self.apart = np.flatnonzero(components != main)

    def candidates(self, x: int) -> np.ndarray:
        """The candidates of member ``x`` in other components that it meets here first."""
        others = np.flatnonzero(self.components != self.components[x])
        others = others[(self.signatures[others] == self.signatures[x]).sum(axis=1) >= MIN_EQUAL]
        return others[_meet_first(self.posted[x], self.posted[others], self.value)]


def _member_lists(batch: pa.RecordBatch) -> Iterator[_Members]:
    bounds, *columns = _lists(batch)
    for start, stop, value, main in zip(bounds, bounds[1:], batch["value"].to_numpy(), batch["main"].to_numpy()):
        yield _Members(value, main, *(c[start:stop] for c in columns))


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each list that have candidates in other components."""
    for batch in batches:
        rows, ids = [], []
        for row, members in enumerate(_member_lists(batch)):
            needed = np.zeros(len(members.ids), bool)
            for x in members.apart:
                others = members.candidates(x)
                needed[others] = True
                needed[x] |= len(others) > 0
            ids.append(members.ids[needed])
            rows.append(np.full(needed.sum(), row))
        if rows:
            found = batch.select(["value", "low", "high", "main"]).take(pa.array(np.concatenate(rows)))
            yield found.append_column("id", pa.array(np.concatenate(ids), pa.int64()))


def _links_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the components of a list, found by comparing the full sets of candidates."""
    for batch in batches:
        links = []
        sets = batch["members"].flatten().field("shingles")
        at = 0
        for members in _member_lists(batch):
            own = sets.slice(at, len(members.ids))
            at += len(own)
            bounds = own.offsets.to_numpy() - own.offsets[0].as_py()
            known, codes = np.unique(own.flatten().to_numpy(), return_inverse=True)
            sizes, inside = np.diff(bounds), np.zeros(len(known), bool)
            for x in members.apart:
                others = members.candidates(x)
                inside[codes[bounds[x] : bounds[x + 1]]] = True
                shared = np.array([np.count_nonzero(inside[codes[bounds[y] : bounds[y + 1]]]) for y in others], np.int64)
                inside[codes[bounds[x] : bounds[x + 1]]] = False
                for y in others[100 * shared >= MIN_PERCENT * (sizes[x] + sizes[others] - shared)]:
                    if members.components[y] != members.components[x]:
                        links.append((members.ids[x], members.ids[y]))
                        members.components[members.components == members.components[y]] = members.components[x]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, shingles in enumerate(_shingle_sets(batch["text"])):
            yield pa.record_batch({"id": batch["doc_id"].slice(i, 1), "shingles": pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar."""
    for batch in batches:
        links = []
        for x, y in zip(_shingle_sets(batch["text_a"]), _shingle_sets(batch["text_b"])):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            links.append(100 * shared >= MIN_PERCENT * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, _PAIR), "near-links")


def _postings(classes: DataFrame) -> DataFrame:
    """``value, parts, id, posted``: values that several classes share, and their classes.

    ``parts`` is over 1 where a value's list is split over that many tasks.
    ``posted`` has the values of a class. Where some were left out, it has values
    that no other class has instead.
    """
    postings = classes.select("id", F.explode("posted").alias("value"))
    shared = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    postings = stored(postings.join(shared, "value").select("value", "id", F.ceil(F.col("n") / LIST_ROWS).alias("parts")), "postings")
    frequent = postings.where("parts > 1").groupBy("id").agg(F.count("*").alias("frequent"))
    few = F.coalesce(F.col("frequent") < MIN_FREQUENT, F.lit(False))
    own = F.transform("posted", lambda v, i: F.xxhash64("id", i))
    posted = classes.join(frequent, "id", "left").select("id", few.alias("few"), F.when(few, own).otherwise(F.col("posted")).alias("posted"))
    return postings.join(posted, "id").where("parts = 1 OR NOT few").select("value", "parts", "id", "posted")


def _across(postings: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between classes of different components that meet in a posting list.

    A list's main component and its other classes are each dealt to cells of a
    bounded size. A task compares two cells, at least one of them with other classes.
    """
    listed = postings.join(classes, "id")
    cells = lambda n, shingles: F.ceil(F.greatest(n / LIST_ROWS, shingles / LIST_SHINGLES))
    sizes = listed.groupBy("value", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = F.max_by(F.struct("component", "n", "shingles"), F.struct("n", "component")).alias("m")
    sizes = sizes.groupBy("value").agg(largest, F.sum("n").alias("n"), F.sum("shingles").alias("shingles")).where("n > m.n")
    sizes = sizes.select(
        "value", F.col("m.component").alias("main"), cells(F.col("m.n"), F.col("m.shingles")).alias("main_cells"),
        cells(F.col("n") - F.col("m.n"), F.col("shingles") - F.col("m.shingles")).alias("other_cells"))

    listed = listed.join(sizes, "value")
    in_main, place = F.col("component") == F.col("main"), F.xxhash64("id", "value")
    cell = F.when(in_main, F.pmod(place, "main_cells")).otherwise(F.col("main_cells") + F.pmod(place, "other_cells"))
    partners = F.sequence(F.when(in_main, F.col("main_cells")).otherwise(F.lit(0)), F.col("main_cells") + F.col("other_cells") - 1)
    listed = listed.withColumn("cell", cell).withColumn("partner", F.explode(partners)).where("cell <> partner")
    listed = listed.withColumn("low", F.least("cell", "partner")).withColumn("high", F.greatest("cell", "partner"))

    group, member = ["value", "low", "high", "main"], ["id", "component", "signature", "posted"]
    lists = listed.groupBy(*group).agg(F.collect_list(F.struct(*member)).alias("members")).where(F.size("members") > 1)
    kinds = "value long, low long, high long, main long, id long"
    undecided = stored(lists.mapInArrow(_undecided, kinds), "undecided")
    sets = texts.join(undecided.select(F.col("id").alias("doc_id")).distinct(), "doc_id").select("doc_id", "text")
    sets = sets.mapInArrow(_sets, "id long, shingles array<long>")
    posted = postings.select("id", "value", "posted")
    full = undecided.join(posted, ["id", "value"]).join(classes, "id").join(sets, "id")
    lists = full.groupBy(*group).agg(F.collect_list(F.struct(*member, "shingles")).alias("members"))
    return stored(lists.mapInArrow(_links_across, _PAIR), "near-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked when their sets of 5-word shingles (words between
    spaces, A-Z as a-z) have a Jaccard similarity of at least 0.75. A component
    is named by its smallest id, whose document is kept. Shorter texts have one
    shingle of all their words. Texts without words, null ones included, are
    linked with nothing. Rows without an id take no part and are kept. Rows that
    share an id share its component.

    First, each posting list links its classes by a spanning tree, so a large
    group yields about one candidate for each member. Classes that are still
    apart after confirming those are then compared with all their candidates in
    other components, and each list yields only the links that join components.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sets = stored(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, total long, parity long, signature binary, posted array<long>"), "signatures")
    same = ["n_shingles", "total", "parity"]
    usable = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    least = F.min(F.struct("doc_id", "signature", "posted")).alias("c")
    classes = stored(usable.groupBy(*same).agg(least).select(*same, F.col("c.doc_id").alias("id"), "c.signature", "c.posted"), "classes")
    postings = stored(_postings(classes), "postings")
    texts = docs.where("doc_id IS NOT NULL")

    listed = postings.join(classes.select("id", "signature"), "id")
    member = F.collect_list(F.struct("id", "component", "signature", "posted")).alias("members")
    part = F.pmod(F.xxhash64("id", "value"), F.col("parts"))
    lists = listed.withColumn("component", F.col("id")).groupBy("value", part.alias("part")).agg(member).where(F.size("members") > 1)
    tested = stored(lists.select("value", "members").mapInArrow(_pairs, _PAIR).distinct(), "near-pairs")
    links = _confirmed(tested, texts)
    found = connected_components(links)

    components = classes.join(found, "id", "left").select(
        "id", "n_shingles", "signature", F.coalesce("component_id", "id").alias("component"))
    across = _across(postings, components, texts)
    found = connected_components(links.union(across))

    named = classes.select(*same, "id").join(found, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    result = sets.select("doc_id", *same).join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    return result.select("doc_id", "n_shingles", component).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, columns unchanged.

    Rows that repeat another's id and text go as well.
    """
    gone = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti").dropDuplicates(["doc_id", "text"])
