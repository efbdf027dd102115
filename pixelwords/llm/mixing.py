"""Mixing sources to target weights by iterative proportional fitting.

Everything here is DataFrame work: one pass counts the tokens of each cell (a
combination of source, language and topic), the fit runs on the table of cells,
and one more pass samples the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: The fit ends when no margin is further from its target than this share of it, or when a round moves
#: less than STILL of all weight: targets that contradict each other can't all be met.
TOLERANCE = 1e-4
STILL = 1e-6

#: Cells that one task fits. Up to so many, a round of the fit needs no shuffle.
CELLS_PER_TASK = 200_000

#: Topics by words that mark them, first match first; all other texts are "general".
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|warranty",
    "access": r"(?i)password|secret|api[_ -]?key",
    "contact": r"\w@\w",
}


def topic_of(text: str | Column, topics: dict[str, str] | None = None) -> Column:
    """The first topic whose pattern occurs in the text, else "general"."""
    text = F.col(text) if isinstance(text, str) else text
    found = reduce(
        lambda rest, t: F.when(text.rlike(t[1]), F.lit(t[0])).otherwise(rest),
        reversed(list((TOPICS if topics is None else topics).items())),
        F.lit("general"),
    )
    return F.when(text.isNull(), F.lit("general")).otherwise(found)


def token_weight(text: str | Column) -> Column:
    """Words between spaces and line feeds, and one for the end of the document; so it is never zero."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, " \n", "")) + 2).cast("double")


def save_together(table: DataFrame, path: str, tasks: int) -> DataFrame:
    """Save a table of cells or levels in ``tasks`` files and read it back in as many parts."""
    return save_stage(table.coalesce(tasks), path).coalesce(tasks)


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """``margin``, ``target``: shares of tokens raised to ``power`` and scaled to sum to one.

    1 keeps the natural shares, 0 makes all levels equal; values between favour small levels.
    """
    shares = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    return shares.crossJoin(shares.agg(F.sum("share").alias("total"))).select(
        margin, (F.col("share") / F.col("total")).alias("target")
    )


def reachable_targets(cells: DataFrame, margin: str, target: DataFrame, keep: float) -> DataFrame:
    """``target`` for a sample of the share ``keep`` of all tokens, which no level can exceed with what it has.

    Levels with too few tokens give all of them, which ``full`` marks; the others share the rest in
    proportion to their targets.
    """
    levels = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).crossJoin(cells.agg(F.sum("tokens").alias("total")))
    levels = levels.select(margin, (F.col("tokens") / F.col("total") / keep).alias("most"))
    levels = levels.join(target.filter("target > 0"), margin, "right").withColumn("most", F.coalesce("most", F.lit(0.0)))
    # From the scarcest level on: what is left for this level and the more plentiful ones, over their targets.
    # That rises while levels are too small and falls after, so its maximum scales all others.
    order = Window.orderBy(F.col("most") / F.col("target"), margin)
    given = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("target").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = levels.withColumn("rate", (F.sum("target").over(Window.partitionBy()) - given) / rest)
    levels = levels.crossJoin(levels.agg(F.max("rate").alias("scale")))
    levels = levels.withColumn("asked", F.col("target") * F.col("scale"))
    found = levels.select(margin, F.least("most", "asked").alias("target"), (F.col("most") <= F.col("asked")).alias("full"))
    return found.filter("target > 0").unionByName(target.filter("target = 0").select(margin, "target", F.lit(False).alias("full")))


def fit_margins(cells: DataFrame, targets: dict[str, DataFrame], keep: float | None = None) -> DataFrame:
    """Add ``weight`` to ``cells`` so that its sums over each margin match the targets.

    ``cells`` has the margins and ``tokens``; ``targets`` maps each margin to a table of
    its levels and their ``target`` shares. In turn for each margin, weights are
    scaled to its targets, until all margins hold. Levels without a target keep
    what they weigh. ``deviation`` is the largest relative distance from a target
    that was left; it is over ``TOLERANCE`` only where targets contradict each other.

    With ``keep``, no cell weighs more than all its tokens do in a sample of that share
    of all tokens, and the targets come from :func:`reachable_targets`. Cells of a level
    that gives all it has get their full weight first, and only the others are fitted,
    to what is then left of the targets.
    """
    folder = new_run_dir(cells.sparkSession, "margins")
    tasks = 1 + cells.count() // CELLS_PER_TASK
    total = cells.agg(F.sum("tokens").alias("total"))
    cells = cells.crossJoin(total).withColumn("weight", F.col("tokens") / F.col("total")).drop("total")
    cells = cells.withColumn("most", F.col("weight") / keep if keep else F.lit(float("inf")))
    fixed = F.lit(False)
    for margin, target in targets.items():
        full = F.col("full") if keep else F.lit(False)
        cells = cells.join(target.select(margin, F.col("target").alias(f"target_{margin}"), full.alias(f"full_{margin}")), margin, "left")
        fixed = fixed | F.coalesce(f"full_{margin}", F.lit(False))
    cells = cells.withColumn("fixed", fixed).withColumn("weight", F.when(F.col("fixed"), F.col("most")).otherwise(F.col("weight")))
    for margin in targets:
        taken = F.sum(F.when(F.col("fixed"), F.col("weight")).otherwise(0.0)).over(Window.partitionBy(margin))
        cells = cells.withColumn(f"target_{margin}", F.when(F.col(f"target_{margin}").isNotNull(), F.greatest(F.lit(0.0), F.col(f"target_{margin}") - taken)))
    cells = save_together(cells.drop(*(f"full_{m}" for m in targets)), f"{folder}/start", tasks)
    given, free = cells.filter("fixed"), cells.filter("not fixed")
    moves = [f"move_{m}" for m in targets]
    turn = 0
    while True:
        free = free.withColumn("before", F.col("weight"))
        for margin, move in zip(targets, moves):
            # Sums over windows read the weights once, so the plan of a round stays short.
            level = F.sum("weight").over(Window.partitionBy(margin))
            free = free.withColumn(move, F.coalesce(F.when(level > 0, F.col(f"target_{margin}") / level), F.lit(1.0)))
            free = free.withColumn("weight", F.least("most", F.col("weight") * F.col(move)))
        free = save_together(free, f"{folder}/{turn}", tasks)
        turn += 1
        furthest = F.max(F.greatest(F.lit(0.0), *(F.abs(F.col(m) - 1) for m in moves)))
        left, moved = free.agg(furthest, F.sum(F.abs(F.col("weight") - F.col("before")))).first()
        free = free.drop("before", *moves)
        if left is None or left <= TOLERANCE or moved <= STILL:
            break
    return given.unionByName(free).drop("most", "fixed", *(f"target_{m}" for m in targets)).withColumn("deviation", F.lit(left or 0.0))


def mix_documents(
    docs: DataFrame,
    targets: dict[str, DataFrame] | float = 0.9,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    topics: dict[str, str] | None = None,
    keep: float = 0.5,
) -> DataFrame:
    """Give every document its probability under the target mix, and sample by it.

    Returns ``row`` (the whole input row), ``source``, ``lang``, ``topic``, ``tokens``,
    ``probability``, ``sampled``, ``shortfall`` and ``deviation`` (see :func:`fit_margins`). ``targets`` maps ``source``, ``lang`` and ``topic`` to
    tables of target shares; a number stands for natural shares raised to that power.

    The sample has the share ``keep`` of all tokens in expectation. A cell's probability is
    its fitted weight in the sample over its tokens, at most one. A level with too few tokens
    for its target gives all of them and leaves the others as they are; ``shortfall`` tells for the
    document's ``source``, ``lang`` and ``topic`` what share of the target is missing. Whether a document is drawn depends on
    its id, its text and the seed alone, so a task that runs twice draws the same.
    Null source or language is a level of its own, "(none)"; a null text counts as empty.
    """
    level = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("(none)"))
    rows = docs.select(
        F.struct("*").alias("row"),
        level(source_col).alias("source"),
        level(lang_col).alias("lang"),
        topic_of(text_col, topics).alias("topic"),
        token_weight(text_col).alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"),
    )
    margins = ["source", "lang", "topic"]
    cells = rows.groupBy(*margins).agg(F.sum("tokens").alias("tokens"))
    folder = new_run_dir(docs.sparkSession, "cells")
    counted = save_stage(cells, f"{folder}/counted")
    tasks = 1 + counted.count() // CELLS_PER_TASK
    cells = save_together(counted, f"{folder}/cells", tasks)
    if not isinstance(targets, dict):
        # Saved, since every round of the fit reads them.
        targets = {m: save_together(tempered_targets(cells, m, targets), f"{folder}/{m}", tasks) for m in margins}
    reachable = {m: save_together(reachable_targets(cells, m, t, keep), f"{folder}/reachable-{m}", tasks) for m, t in targets.items()}
    rates = fit_margins(cells, reachable, keep).crossJoin(cells.agg(F.sum("tokens").alias("total")))
    rates = rates.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * keep * F.col("total") / F.col("tokens")))
    fitted = rates = save_together(rates, f"{folder}/fitted", tasks)
    missing = []
    for m in margins:
        if m in targets:
            sums = fitted.groupBy(m).agg(F.sum("weight").alias("sum")).join(targets[m].filter("target > 0"), m)
            sums = sums.select(m, F.greatest(F.lit(0.0), 1 - F.col("sum") / F.col("target")).alias(f"missing_{m}"))
            rates = rates.join(sums, m, "left")
        missing.append(F.coalesce(f"missing_{m}" if m in targets else F.lit(0.0), F.lit(0.0)).alias(m))
    rates = save_together(rates.select(*margins, "probability", F.struct(*missing).alias("shortfall"), "deviation"), f"{folder}/rates", tasks)
    # 53 bits of the hash as a number from 0 up to 1.
    drawn = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return rows.join(rates, margins).select(
        "row", *margins, "tokens", "probability", (drawn < F.col("probability")).alias("sampled"), "shortfall", "deviation"
    )
