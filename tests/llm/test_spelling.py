import random
import re
from collections import Counter

import pytest

from partwright.llm.spelling import near_pairs, spelling_variants, vocabulary


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, counts[w], len(near[w]), counts[forms[w]] if forms[w] else None))
    return sorted(rows)


def made_up_words(letters, n, longest, seed):
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.randint(1, longest))) for _ in range(n)})


@pytest.mark.parametrize("letters, longest", [("ab", 6), ("abcéÿ", 5)])
def test_pairs_one_edit_apart(letters, longest):
    words = made_up_words(letters, 300, longest, 1)
    found = [tuple(sorted(p)) for p in zip(*map(list, near_pairs(words)))]
    assert len(found) == len(set(found))
    assert set(found) == {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}
    assert len(near_pairs(["w" * 50_000, "w" * 50_001])[0]) == 1


@pytest.mark.parametrize("partition_words", [3, 40, 10_000])
def test_forms_do_not_depend_on_partitions(spark, partition_words):
    words = made_up_words("abcé", 250, 7, 2)
    draw = random.Random(3)
    counts = {w: draw.choice([3, 4, 6, 9, 20, 50]) for w in words}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), partition_words)
    assert sorted(map(tuple, found.collect())) == expected(counts)


def test_vocabulary(spark, corpus_dir, odd_docs):
    for docs in (spark.read.parquet(f"{corpus_dir}/documents.parquet"), odd_docs):
        counts = Counter()
        for row in docs.collect():
            counts.update(re.findall("[A-Za-zÀ-ÿ]+", (row.text or "").encode().lower().decode()))
        found = vocabulary(docs).collect()
        assert {w: n for w, n in found} == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert spelling_variants(vocabulary(odd_docs.limit(0))).count() == 0
