"""Management chains over current employee records, by pointer doubling.

Each employee has at most one manager, so the links form trees below *top*
managers (no manager, or one without a current record) and a few chains that
loop. Every pass doubles the distance that a pointer spans, so the number of
passes grows with the logarithm of the longest chain, and passes end when they
have nothing left to do. Each pass writes its result to shared storage: a lost
executor recomputes one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.session import stored


def parent_links(cur: DataFrame) -> DataFrame:
    """(empno, parent): parent is mgr when mgr names a current record, else null."""
    known = cur.select(F.col("empno").alias("mgr")).withColumn("_known", F.lit(True))
    return cur.select("empno", "mgr").join(known, "mgr", "left").select(
        "empno", F.when(F.col("_known"), F.col("mgr")).alias("parent")
    )


def _ahead(state: DataFrame, *columns: str) -> DataFrame:
    """``state`` keyed by the pointer that leads to it, with renamed columns."""
    return state.select(F.col("empno").alias("ptr"), *[F.col(c).alias(f"next_{c}") for c in columns])


def place_below_tops(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(empno, root, depth) of all employees below a top, and (empno, ptr) of the rest.

    Before each pass, those placed are less than 2^k steps below their top, and
    the others point 2^k steps up. A pass that places nobody shows that the
    others reach no top: their chains loop.
    """
    columns = ("root", "depth", "ptr", "steps")
    none = F.lit(None).cast("int")
    placed = links.filter("parent IS NULL").select(
        "empno", F.col("empno").alias("root"), F.lit(0).alias("depth"), none.alias("ptr"), F.lit(0).alias("steps"))
    rest = links.filter("parent IS NOT NULL").select(
        "empno", none.alias("root"), none.alias("depth"), F.col("parent").alias("ptr"), F.lit(1).alias("steps"))
    found = 1
    while found:
        ahead = _ahead(placed.unionByName(rest), *columns)
        moved = stored(rest.select("empno", "ptr", "steps").join(ahead, "ptr").select(
            "empno", F.col("next_root").alias("root"),
            F.when(F.col("next_root").isNotNull(), F.col("steps") + F.col("next_depth")).alias("depth"),
            F.col("next_ptr").alias("ptr"), (F.col("steps") + F.col("next_steps")).alias("steps"),
        ), "placed")
        found = moved.filter("root IS NOT NULL").count()
        placed, rest = placed.unionByName(moved.filter("root IS NOT NULL")), moved.filter("root IS NULL")
    return placed.select("empno", "root", "depth"), rest.select("empno", "ptr")


def loop_members(rest: DataFrame) -> DataFrame:
    """(empno) of the employees on a loop, among chains that reach no top.

    Following a pointer for as many steps as the longest tail ends on a loop,
    from every loop member too. The set of places reached shrinks until then.
    """
    reached = rest.select(F.col("ptr").alias("empno")).distinct()
    n = reached.count()
    while n:
        rest = stored(rest.join(_ahead(rest, "ptr"), "ptr").select("empno", F.col("next_ptr").alias("ptr")), "loop-pointers")
        reached = rest.select(F.col("ptr").alias("empno")).distinct()
        before, n = n, reached.count()
        if n == before:
            break
    return reached


def loop_labels(loops: DataFrame) -> DataFrame:
    """Each loop member (empno, parent) with its loop's smallest empno as label.

    After pass k a label is the minimum over the next 2^k members; when no
    label changes it covers the whole loop.
    """
    state = stored(loops.select("empno", F.col("parent").alias("ptr"), F.least("empno", "parent").alias("label")), "loops")
    changed = state.limit(1).count()
    while changed:
        moved = stored(state.join(_ahead(state, "ptr", "label"), "ptr").select(
            "empno", F.col("next_ptr").alias("ptr"), F.least("label", "next_label").alias("label"),
            (F.col("next_label") < F.col("label")).alias("_changed"),
        ), "loops")
        changed = moved.filter("_changed").limit(1).count()
        state = moved.drop("_changed")
    return state.select("empno", "label")


def subtree_sizes(links: DataFrame) -> DataFrame:
    """(empno, size): employees in each subtree, itself included; links have no loop.

    After pass k a size covers everyone less than 2^k steps below, and each
    employee adds its own to the one 2^k steps above.
    """
    state = stored(links.select("empno", F.col("parent").alias("ptr"), F.lit(1).cast("bigint").alias("size")), "subtrees")
    while state.filter("ptr IS NOT NULL").limit(1).count():
        below = state.filter("ptr IS NOT NULL").groupBy(F.col("ptr").alias("empno")).agg(F.sum("size").alias("_below"))
        further = state.filter("ptr IS NOT NULL").join(_ahead(state, "ptr"), "ptr").select("empno", "next_ptr")
        state = stored(state.join(further, "empno", "left").join(below, "empno", "left").select(
            "empno", F.col("next_ptr").alias("ptr"), (F.col("size") + F.coalesce("_below", F.lit(0))).alias("size")
        ), "subtrees")
    return state.select("empno", "size")


def management_chain(cur: DataFrame) -> DataFrame:
    """Per current employee: top manager, chain length, and whether it loops."""
    placed, rest = place_below_tops(stored(parent_links(stored(cur.select("empno", "mgr"), "managers")), "managers"))
    return placed.select(
        "empno", F.col("root").alias("top_empno"), F.col("depth").cast("int").alias("depth"), F.lit(False).alias("reaches_cycle")
    ).unionByName(rest.select(
        "empno", F.lit(None).cast("int").alias("top_empno"), F.lit(None).cast("int").alias("depth"), F.lit(True).alias("reaches_cycle")
    ))


def reports_rollup(cur: DataFrame) -> DataFrame:
    """Per current employee: direct reports and all reports through any chain.

    Members of a loop report to each other, so each has the whole loop and
    everyone below it. With the loops' own links cut, the rest are trees.
    """
    cur = stored(cur.select("empno", "mgr"), "managers")
    links = stored(parent_links(cur), "managers")
    _, rest = place_below_tops(links)
    loops = loop_members(rest).join(links, "empno")
    labels = loop_labels(loops)
    cut = links.join(labels, "empno", "left").select("empno", F.when(F.col("label").isNull(), F.col("parent")).alias("parent"), "label")
    sizes = subtree_sizes(cut).join(labels, "empno", "left")
    whole = sizes.filter("label IS NOT NULL").groupBy("label").agg(F.sum("size").alias("_whole"))
    sizes = sizes.join(whole, "label", "left").select("empno", F.coalesce("_whole", "size").alias("size"))
    direct = cur.filter("mgr <> empno").groupBy(F.col("mgr").alias("empno")).agg(F.count(F.lit(1)).alias("n_direct"))
    return sizes.join(direct, "empno", "left").select(
        "empno", F.coalesce("n_direct", F.lit(0)).cast("bigint").alias("n_direct"), (F.col("size") - 1).cast("bigint").alias("n_total")
    )
