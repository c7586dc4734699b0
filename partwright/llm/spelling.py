"""Spelling variants: words one edit apart, found by composing finite automata.

The vocabulary is a minimised acceptor. Composed with a transducer that makes one
edit, and with the acceptor again, it accepts exactly the pairs of words that
differ by one inserted, deleted or replaced code point. The composition is split
by the state it starts from: words that share a prefix form a partition, and the
prefix grows until a partition is small. Pairs that differ inside such a prefix
agree in all the rest, so they meet under that rest as a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.llm.words import Texts, letters, runs_of, text_slices
from partwright.session import stored

#: Words of a partition, which one task composes.
PARTITION_WORDS = 20_000
#: A word is a variant of a near word that is at least this many times as frequent.
FORM_FACTOR = 2


def vocabulary(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: the words of all texts with A-Z in lower case, and how often they occur.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF. Those with fewer
    code points or occurrences are left out. Null texts have no words; repeated
    rows count again. Other columns are ignored.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, counts, words = [], [], []
        for texts in text_slices(batch.column(0)):
            found = runs_of(texts, letters(texts.data))
            keys, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            hashes.append(keys)
            counts.append(n)
            words += _lowered(texts, found.starts[first], found.ends[first])
        if not words:
            continue
        _, first, group = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        totals = np.bincount(group, np.concatenate(counts)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in first], pa.string()), pa.array(totals)], ["word", "n"])


def _lowered(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    data = texts.data.tobytes().lower()  # bytes change A-Z only
    return [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]


class Acceptor:
    """Minimised acceptor of sorted, distinct words, which also gives each word's rank.

    State ``s`` has the arcs ``first[s]:first[s + 1]``, sorted by label. ``before``
    counts the words of the state that sort before those of the arc.
    """

    def __init__(self, words: list[str]):
        states: dict[tuple, int] = {}
        path: list[list] = [[False]]  # open states: whether they accept, then their arcs
        last = ""
        for word in [*words, ""]:
            shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            while len(path) > shared + 1:
                closed = states.setdefault(tuple(path.pop()), len(states))
                path[-1].append((ord(last[len(path) - 1]), closed))
            path += [[False] for _ in word[shared:]]
            path[-1][0] |= bool(word)
            last = word
        self.root = states.setdefault(tuple(path[0]), len(states))
        self.accepts = np.array([s[0] for s in states])
        arcs = [s[1:] for s in states]
        self.first = np.concatenate([[0], np.cumsum([len(a) for a in arcs])])
        self.label = np.array([label for a in arcs for label, _ in a], np.int64)
        self.target = np.array([target for a in arcs for _, target in a], np.int64)
        sizes: list[int] = []
        before: list[int] = []
        for accepts, state_arcs in zip(self.accepts.tolist(), arcs):  # targets come before their sources
            n = int(accepts)
            for _, target in state_arcs:
                before.append(n)
                n += sizes[target]
            sizes.append(n)
        self.before = np.array(before, np.int64)
        self._keys = np.repeat(np.arange(len(arcs)), np.diff(self.first)) << 21 | self.label

    def arcs(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs of the states, each with the place of its state."""
        n = self.first[states + 1] - self.first[states]
        place = np.repeat(np.arange(len(states)), n)
        return place, np.arange(len(place)) - np.repeat(np.cumsum(n) - n, n) + self.first[states][place]

    def follow(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a state has an arc with the label, and those arcs."""
        keys = states << 21 | labels
        at = np.searchsorted(self._keys, keys)
        found = np.flatnonzero(self._keys[np.minimum(at, len(self._keys) - 1)] == keys)
        return found, at[found]


def near_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all pairs of the sorted, distinct words that are one edit apart, each once.

    Follows all paths of the composition symbol by symbol. ``same`` are its states
    before the edit, which stand for a prefix; ``x`` and ``y`` are the two
    acceptors' states after it, ``i`` and ``j`` the ranks that their paths add up to.
    """
    a = Acceptor(words)
    same, rank = np.array([a.root]), np.array([0])
    x = y = i = j = np.empty(0, np.int64)
    accepted = []
    while len(same) or len(x):
        done = a.accepts[x] & a.accepts[y]
        accepted.append((i[done], j[done]))
        place, p = a.arcs(x)
        found, q = a.follow(y[place], a.label[p])
        place, p = place[found], p[found]
        edited = [(a.target[p], a.target[q], i[place] + a.before[p], j[place] + a.before[q])]

        node, p = a.arcs(same)
        dropped = a.accepts[same[node]] & a.accepts[a.target[p]]  # the last code point is deleted
        accepted.append((rank[node][dropped] + a.before[p][dropped], rank[node][dropped]))
        one, q = a.arcs(same[node])
        other = p[one] != q
        one, q = one[other], q[other]
        at, p2 = rank[node][one], p[one]
        half = p2 < q
        edited.append((a.target[p2][half], a.target[q][half], (at + a.before[p2])[half], (at + a.before[q])[half]))
        found, r = a.follow(a.target[p2], a.label[q])  # p's code point is deleted, then both go on
        p2, q, at = p2[found], q[found], at[found]
        edited.append((a.target[r], a.target[q], at + a.before[p2] + a.before[r], at + a.before[q]))
        x, y, i, j = (np.concatenate(parts) for parts in zip(*edited))
        same, rank = a.target[p], rank[node] + a.before[p]
    first, second = (np.concatenate(parts) for parts in zip(*accepted))
    return first, second


def _near_in_partition(table: pa.Table) -> pa.Table:
    """Each word's number of near words in the partition and the most frequent of them."""
    table = table.select(["word", "n"]).sort_by("word")
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    first, second = near_pairs(words)
    order = np.lexsort((np.arange(len(n)), -n))
    preference = np.empty(len(n), np.int64)
    preference[order] = np.arange(len(n))
    best = np.full(len(n), len(n))
    np.minimum.at(best, first, preference[second])
    np.minimum.at(best, second, preference[first])
    near = np.bincount(first, minlength=len(n)) + np.bincount(second, minlength=len(n))
    best = pa.array(np.append(order, 0)[best], mask=near == 0)
    return pa.table({"word": table["word"], "n": table["n"], "n_near": near, "form": table["word"].take(best), "form_n": table["n"].take(best)})


def near_words(words: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """``word, n, n_near, form, form_n`` for distinct ``word, n``.

    ``n_near`` counts the words one edit away; ``form`` is the most frequent of
    them, the first in code-point order among equals, and null if there is none.
    """
    depth = F.lit(0)
    placed = words.select("word", "n")
    for d in count():
        prefix = F.substring("word", 1, d)
        full = words.where(F.char_length("word") >= d).groupBy(prefix.alias("prefix")).count().where(F.col("count") > partition_words)
        if full.isEmpty():
            break
        full = full.select("prefix", F.lit(1).alias(f"full_{d}"))
        placed = placed.join(full, (F.char_length("word") >= d) & (prefix == F.col("prefix")), "left").drop("prefix")
        depth = depth + F.coalesce(F.col(f"full_{d}"), F.lit(0))
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.select("word", "n", depth.alias("depth")).repartition(tasks, "word")  # a word makes many rows
    columns = "word string, n long, n_near long, form string, form_n long"
    later = placed.groupBy("depth", F.expr("substring(word, 1, depth)")).applyInArrow(_near_in_partition, columns)
    found = later.unionByName(_near_by_prefix(placed.where("depth > 0")))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form"))).alias("best")
    found = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def _near_by_prefix(placed: DataFrame) -> DataFrame:
    """Near words that first differ within the prefixes of their partitions.

    Under a key stand the words that equal it with one code point put in at its
    gap, and the word that equals it without the gap: as many as there are letters,
    and one. A word whose next letter is the one put in differs later.
    """
    gap = "concat(substring(word, 1, at), '|', substring(word, at + {}))"
    keys = F.expr(f"""flatten(transform(sequence(0, least(depth - 1, char_length(word))), at -> array(
        struct({gap.format(2)} AS key, substring(word, at + 1, 1) AS letter, false AS whole),
        struct({gap.format(1)} AS key, substring(word, at + 1, 1) AS letter, true AS whole))))""")
    rows = placed.select("word", "n", F.explode(keys).alias("at")).where("at.whole OR at.letter <> ''")
    groups = rows.groupBy("at.key").agg(F.collect_list(F.struct("word", "n", "at.letter", "at.whole")).alias("words"))
    near = """filter(words, o -> o.word <> w.word AND o.letter <> w.letter)"""
    best = "array_min(transform(near, o -> struct(-o.n AS n, o.word AS word)))"
    return (
        groups.where("size(words) > 1").selectExpr("words", "explode(words) AS w").selectExpr("w", f"{near} AS near")
        .where("size(near) > 0").selectExpr("w", "size(near) AS n_near", f"{best} AS best")
        .selectExpr("w.word", "w.n", "CAST(n_near AS long) AS n_near", "best.word AS form", "-best.n AS form_n")
    )


def spelling_variants(words: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a vocabulary of distinct ``word, n``.

    A word's form is its most frequent near word, if that is at least twice as
    frequent; else null, as is ``form_n``. Its root is where the forms lead to, or
    the word itself. Words have only letters. An empty vocabulary gives no rows.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    is_form = F.col("form_n") >= FORM_FACTOR * F.col("n")
    near = near_words(words, partition_words).withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))})
    near = stored(near, "near-words")
    steps = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the steps taken; frequencies double with each step, so there are few
        steps = stored(steps, "roots")
        next_steps = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = steps.join(next_steps, "root", "left")
        if joined.where("further IS NOT NULL").isEmpty():
            break
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
    return near.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
