"""Personal data and credentials in texts.

Fixed formats (mail and IP addresses, payment cards, phone numbers) are found
by pattern and check digits. For credentials, generators with high recall
propose overlapping candidates; boosted trees score their format and context,
and a calibrated threshold selects. All documents are processed with column
expressions; the trees are trained on a bounded sample and become one too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwright.llm.boosting import Tree, fit_trees, tree_scores
from partwright.llm.columns import computed_once, without_spans

KINDS = ("email", "ip", "card", "phone", "secret")

# Matches start at the end of the previous one or where their first run starts,
# and runs are possessive, so the time stays linear in a text's length.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidates for credentials: values assigned to a telling name, and long words with a digit.
_NAMES = "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|credential|api[_-]?key|access[_-]?key)"
_GENERATORS = (
    rf"(?<={_NAMES}[\x22']?\x20?[=:]\x20?[\x22']?)[^\s\x22'=:,;]{{6,}}+",
    r"(?<![^\s\x22'=:,;()])(?=[^\s\x22'=:,;()0-9]{0,64}[0-9])[^\s\x22'=:,;()]{12,}+",
)
#: Formats that are certainly credentials: cloud key ids and assigned hexadecimal strings.
_CERTAIN = r"^(?:AK|AS)IA[0-9A-Z]{16}$"
_CERTAIN_ASSIGNED = r"^[0-9a-f]{16,128}$"
#: Every text with a certain credential matches this, and few others do.
_MAY_HOLD_CERTAIN = (
    r"(?:AK|AS)IA[0-9A-Z]{16}(?![^\s\x22'=:,;()])"
    r"|[=:]\s*+[\x22']?[0-9a-f]{16,128}+(?![^\s\x22'=:,;()])"
)

#: Candidates that the trees learn from, at most this many; half of them at most are credentials.
TRAINING_CANDIDATES = 20_000
#: Fewer other candidates than this share of them need a larger sample of documents.
ENOUGH_OTHERS = 0.02
#: Share of selected held-out candidates that must be credentials.
MIN_PRECISION = 0.98
_MARK = "\u0001"
_SPAN = "array<struct<start: int, end: int, value: string, before: string>>"
_FEATURES = ("size", "digits", "capitals", "letters", "marks", "variety", "switches", "named", "assigned")


class CandidateModel(NamedTuple):
    trees: list[Tree]
    threshold: float


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost matches with their characters' places and the 24 characters before."""
    # ``text`` holds no mark itself, so every second part is a match.
    parts = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.lit(False).alias("inside"), F.array().cast(_SPAN).alias("found"))

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), F.right(state["last"], F.lit(24)).alias("before"))
        found = F.when(state["inside"], F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), part.alias("last"), (~state["inside"]).alias("inside"), found.alias("found"))

    return F.when(F.size(parts) > 1, F.aggregate(parts, start, add)["found"]).otherwise(F.array().cast(_SPAN))


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -1 - i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.translate(value, " ().-+", "")
    size = F.char_length(digits)
    return size.between(9, 15) if kind == "phone" else F.when(size.between(12, 19), _luhn(digits)).otherwise(False)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _with_candidates(rows: DataFrame) -> DataFrame:
    """``rows`` (``text``) with ``base``, the spans of fixed formats, and ``candidates``."""
    text = F.coalesce(F.col("given").cast("string"), F.lit(""))
    rows = computed_once(rows.withColumnRenamed("text", "given"), text=F.when(text.contains(_MARK), F.translate(text, _MARK, "\u0002")).otherwise(text)).drop("given")
    found = {
        "email": F.when(F.col("text").contains("@"), _matches(F.col("text"), _PATTERNS["email"])).otherwise(F.array().cast(_SPAN)),
        "phone": F.when(F.col("text").contains("+"), _matches(F.col("text"), _PATTERNS["phone"])).otherwise(F.array().cast(_SPAN)),
        "ip": _matches(F.col("text"), _PATTERNS["ip"]),
        "card": _matches(F.col("text"), _PATTERNS["card"]),
        "candidates": F.concat(*(_matches(F.col("text"), g) for g in _GENERATORS)),
    }
    rows = computed_once(rows, **found)
    spans = lambda kind: F.transform(F.filter(kind, lambda s: _valid(kind, s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end")))
    return computed_once(rows, base=F.array_sort(F.concat(*map(spans, KINDS[:4])))).drop(*KINDS[:4])


def _described(candidate: Column) -> Column:
    value, before = candidate["value"], candidate["before"]
    size = F.char_length(value)
    count = lambda characters: size - F.char_length(F.translate(value, characters, ""))
    lower = "abcdefghijklmnopqrstuvwxyz"
    digits, capitals, letters = count("0123456789"), count(lower.upper()), count(lower)
    switches = F.char_length(F.regexp_replace(value, "[0-9]+", "0")) - size + digits
    features = {
        "size": size, "digits": digits / size, "capitals": capitals / size, "letters": letters / size,
        "marks": (size - digits - capitals - letters) / size, "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "switches": switches / size, "named": before.rlike(_NAMES), "assigned": before.rlike(r"[=:]\s*[\x22']?$"),
    }
    return F.struct(candidate["start"].alias("start"), candidate["end"].alias("end"), value.alias("value"),
                    *(features[name].cast("double").alias(name) for name in _FEATURES))


def _score(candidate: Column, trees: list[Tree]) -> Column:
    """The trees' log odds as an expression."""

    def branch(tree: Tree, node: int) -> Column:
        if node >= len(tree.feature):
            return F.lit(float(tree.value[node - len(tree.feature)]))
        if np.isinf(tree.threshold[node]):
            return branch(tree, 2 * node + 1)
        right = candidate[_FEATURES[tree.feature[node]]] > float(tree.threshold[node])
        return F.when(right, branch(tree, 2 * node + 2)).otherwise(branch(tree, 2 * node + 1))

    return sum((branch(tree, 0) for tree in trees), F.lit(0.0))


def _certain(described: Column) -> Column:
    value = described["value"]
    return value.rlike(_CERTAIN) | (value.rlike(_CERTAIN_ASSIGNED) & (described["assigned"] > 0))


def _examples(texts: DataFrame, certain: bool, limit: int) -> np.ndarray:
    """Features of up to ``limit`` candidates that are certainly credentials, or of other known ones."""
    rows = _with_candidates(texts).select("base", F.explode("candidates").alias("candidate"))
    rows = rows.select(_described(F.col("candidate")).alias("c"), _overlaps(F.col("candidate"), F.col("base")).alias("other"))
    known = rows.where(_certain(F.col("c")) & ~F.col("other") if certain else F.col("other")).select(*(f"c.{f}" for f in _FEATURES))
    found = known.orderBy(F.xxhash64(*_FEATURES)).limit(limit).collect()
    return np.array([tuple(r) for r in found]).reshape(-1, len(_FEATURES))


def train_candidate_model(docs: DataFrame, candidates: int = TRAINING_CANDIDATES) -> CandidateModel:
    """Trees and threshold from up to ``candidates`` candidates of ``docs``.

    Candidates in formats that are certainly credentials are the positive
    examples; as they can be rare, they come from all documents. Those inside
    mail addresses, card numbers and the like are the negative ones, from a
    sample that grows until it has enough of them. The trees see neither rule,
    only format and context.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    positive = _examples(texts.where(F.col("text").rlike(_MAY_HOLD_CERTAIN)), True, candidates // 2)
    share = min(1.0, candidates / 2 / max(docs.count(), 1))
    while True:
        draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share * (1 << 40)
        negative = _examples(texts.where(draw), False, candidates // 2)
        if share == 1 or len(negative) >= ENOUGH_OTHERS * candidates:
            break
        share = min(1.0, 16 * share)
    label, features = np.repeat([1.0, 0.0], [len(positive), len(negative)]), np.concatenate([positive, negative])
    held = np.arange(len(label)) % 4 == 0
    trees = fit_trees(features[~held], label[~held], rounds=25, depth=2, rate=0.4)
    scores, truth = tree_scores(trees, features[held]), label[held]
    order = np.argsort(-scores, kind="stable")
    scores, truth = scores[order], truth[order]
    # Equal scores are selected together; the threshold is just above the first group left out.
    last = np.append(scores[1:] != scores[:-1], True)[: len(scores)]
    precise = np.flatnonzero(last & (np.cumsum(truth) >= MIN_PRECISION * np.arange(1, len(truth) + 1)))
    learned = len(precise) > 0 and 0 < label.sum() < len(label)
    threshold = float(np.nextafter(np.append(scores, -np.inf)[precise[-1] + 1], np.inf)) if learned else np.inf
    return CandidateModel(trees, max(threshold, 0.0))


def with_personal_data(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """``docs`` as ``row``, with ``base`` and ``spans``, sorted lists of ``start, rank, end``.

    ``rank`` is the kind's place in ``KINDS``; places are characters, end
    exclusive. ``base`` has the fixed formats and ``spans`` also the selected
    credentials, which overlap neither those nor each other. Candidates in
    certain formats are selected whatever the model says. Null and empty texts
    have no spans. Every row is treated by itself.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    rows = _with_candidates(rows)
    free = F.filter("candidates", lambda c: ~_overlaps(c, F.col("base")))
    rows = computed_once(rows, described=F.transform(free, _described))
    scored = F.transform("described", lambda c: F.struct(
        F.when(_certain(c), float("-inf")).otherwise(-_score(c, model.trees)).alias("cost"), c["start"].alias("start"), c["end"].alias("end")))
    likely = F.array_sort(F.filter(scored, lambda c: c["cost"] <= -model.threshold))
    rows = computed_once(rows, likely=likely)
    chosen = F.aggregate("likely", F.array().cast("array<struct<start: int, rank: int, end: int>>"), lambda done, c: F.when(
        _overlaps(c, done), done).otherwise(F.array_append(done, F.struct(c["start"].alias("start"), F.lit(4).alias("rank"), c["end"].alias("end")))))
    return rows.select("row", "base", F.array_sort(F.concat("base", chosen)).alias("spans"))


def redacted(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one, named after the first. Other texts and all
    other columns stay as they are.
    """
    rows = with_personal_data(docs, model)

    def join(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), last["rank"].alias("rank"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(F.coalesce(last["end"] > span["start"], F.lit(False)), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.array_append(done, span))

    apart = F.aggregate("spans", F.array().cast("array<struct<start: int, rank: int, end: int>>"), join)
    rows = computed_once(rows, apart=apart)
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    marks = F.transform("apart", lambda s: F.get(names, s["rank"]))
    text = F.when(F.size("apart") == 0, F.col("row.text")).otherwise(without_spans(F.col("row.text"), F.col("apart"), marks))
    return rows.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
