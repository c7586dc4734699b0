"""Document quality rules, made stricter for hosts whose documents often fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwright.llm.columns import computed_once
from partwright.session import stored

MIN_WORDS = 50
#: A document fails when more than half of its words repeat 3-word windows.
MAX_REPEATED = 0.5
#: Warning signs: shares of a document that clean prose stays below.
MAX_SYMBOLS_PER_WORD = 0.1
#: More symbols than this are a second sign: menus, tables and mark-up.
MANY_SYMBOLS_PER_WORD = 0.3
MAX_DUPLICATE_LINES = 0.3
MAX_MARKS_PER_WORD = 0.5
MAX_CAPITALS = 0.5
#: A host whose shrunken failure rate is higher is distrusted.
MAX_HOST_RATE = 0.25

_SPACE = "[ \\t\\n\\x0B\\f\\r]"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def measured(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``row`` (the ``carried`` columns) and measures of each document's whole text.

    ``n_repeat_words`` counts words inside 3-word windows that the text holds
    at least twice. Windows are sorted once per document, so the work grows as
    n log n with a text's length. Null texts have no words.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in carried)).alias("row")
    rows = docs.select(row, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = F.filter(F.split("text", f"{_SPACE}+"), lambda w: w != "")
    # Few characters of prose are left without lower-case letters and spaces.
    rows = computed_once(rows, words=words, rest=F.translate("text", f"{_LOWER} ", ""))
    n = F.size("words")
    windows = F.when(n >= 3, F.transform(
        F.slice("words", 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("key"), i.alias("at")),
    )).otherwise(F.array().cast("array<struct<key: bigint, at: int>>"))
    count = lambda characters: (F.char_length("rest") - F.char_length(F.translate("rest", characters, ""))).cast("long")
    rows = computed_once(
        rows,
        n_words=n.cast("long"),
        word_chars=F.char_length(F.array_join("words", "")).cast("long"),
        n_symbols=count("#*$%&|<>"),
        n_marks=count("#*$%&|<>!?=_~^{}[]\\"),
        n_capitals=count(_LOWER.upper()),
        lines=F.filter(F.split("text", "\n"), lambda line: F.translate(line, " \t\x0b\f\r", "") != ""),
        windows=F.sort_array(windows),
    ).drop("words", "text", "rest")

    def repeated(window: Column, i: Column) -> Column:
        earlier = F.when(i > 0, F.get("windows", i - 1)["key"])
        later = F.get("windows", i + 1)["key"]
        return F.coalesce(window["key"] == earlier, F.lit(False)) | F.coalesce(window["key"] == later, F.lit(False))

    rows = computed_once(
        rows,
        n_lines=F.size("lines").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        places=F.sort_array(F.transform(F.filter("windows", repeated), lambda w: w["at"])),
    ).drop("lines", "windows")
    gap = lambda at, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1), at + 3) - at)
    covered = F.aggregate(F.transform("places", gap), F.lit(0).cast("long"), lambda total, x: total + x)
    return rows.withColumn("n_repeat_words", covered).drop("places")


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def host_rates(judged: DataFrame) -> DataFrame:
    """Per ``host`` of ``judged`` (``host, failed``): rows, failures, shrunk rate.

    The beta prior's mean and strength come from the hosts' own rates by the
    method of moments, so a host with few documents stays near the mean.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    found = hosts.agg(F.sum("k") / F.sum("n"), F.var_pop(F.col("k") / F.col("n")), F.avg(1 / F.col("n"))).first()
    mean, spread, noise = (x or 0.0 for x in found)
    pure = mean * (1 - mean)
    between = max(spread - pure * noise, pure * 1e-4)
    strength = max(pure / between - 1, 1.0) if pure else 1.0
    return hosts.withColumn("host_rate", (F.col("k") + mean * strength) / (F.col("n") + strength))


def judged_documents(docs: DataFrame, host_column: str = "source", carried: list[str] | None = None) -> DataFrame:
    """``row``, the measures, ``base_failed``, ``host_rate`` and ``kept`` of each document.

    ``row`` holds the ``carried`` columns, by default all. A document with under
    ``MIN_WORDS`` words or mostly repeated words is rejected. The others may show
    warning signs: symbols, marks, capitals or repeated lines. Two signs reject a
    document; on a distrusted host, one does. Clean documents are kept on every
    host. A null host is a host of its own. Each row, repeated ones included, gets
    its own verdict, and an empty table gives no rows.
    """
    carried = docs.columns if carried is None else carried
    rows = measured(docs.withColumn("text", F.col("text").cast("string")), list(dict.fromkeys([*carried, host_column])))
    repeated = F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    signs = [
        _share("n_symbols", "n_words") > MAX_SYMBOLS_PER_WORD,
        _share("n_symbols", "n_words") > MANY_SYMBOLS_PER_WORD,
        _share("n_marks", "n_words") > MAX_MARKS_PER_WORD,
        _share("n_capitals", "word_chars") > MAX_CAPITALS,
        _share("n_dup_lines", "n_lines") > MAX_DUPLICATE_LINES,
    ]
    rows = stored(rows.select(
        "*",
        F.col("row")[host_column].cast("string").alias("host"),
        ((F.col("n_words") < MIN_WORDS) | repeated).alias("base_failed"),
        sum((s.cast("int") for s in signs), F.lit(0)).alias("signs"),
    ), "quality-measures")
    rates = host_rates(rows.select("host", (F.col("base_failed") | (F.col("signs") > 0)).alias("failed")))
    rates = rates.select(F.col("host").alias("rated_host"), "host_rate")
    allowed = F.when(F.col("host_rate") > MAX_HOST_RATE, 0).otherwise(1)
    judged = rows.join(rates, F.col("host").eqNullSafe(F.col("rated_host"))).drop("rated_host")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("signs") <= allowed))


def kept_documents(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    judged = judged_documents(docs, host_column).where("kept")
    return judged.select(*(F.col("row")[c].alias(c) for c in docs.columns))
