"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the total budget in proportion to its weight, but
never more than ``max_epochs`` times its own size.  What the clamped sources
leave is reshared among the others by weight until no source is above its
limit.  A source's target is then met by whole repetitions of all its documents
plus a seeded draw of documents for the fractional repetition.

Everything is a DataFrame plan: per-source work happens on pre-aggregated
tables (one row per source, or per source and hash cell), so a source that
holds most of the corpus is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsift.llm.common import WORD, stored

#: A source's documents are spread by hash over this many cells (a power of two).
CELL_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text as a long; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(*weights: float) -> Column:
    """Weights dealt to the sources in code-point order (null last), over and over."""
    values = F.array(*[F.lit(float(w)) for w in weights])
    return F.get(values, (F.col("rank") % len(weights)).cast("int"))


def named_weights(weights: Mapping[str, float], other: float = 0.0) -> Column:
    """Weights by source name; sources not listed, and null, get ``other``."""
    column = F.lit(float(other))
    for name, weight in weights.items():
        column = F.when(F.col("source") == name, F.lit(float(weight))).otherwise(column)
    return column


def water_fill(sources: DataFrame, max_epochs: float, total: float | None = None) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight), one row per source.

    Going through the sources by how soon their limit binds (limit / weight), a
    source is clamped if its share of what is left exceeds its limit; the first
    source that is not clamped fixes the level for all that follow.  This is the
    point at which clamping and resharing would settle.  ``total`` defaults to
    the sum of all sizes.  The table has one row per source, so the ordered pass
    stays small whatever the corpus holds.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy("_binds", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.lit(float(total)) if total is not None else F.sum("source_size").over(everything)
    filled = (
        sources.withColumn("_limit", limit)
        .withColumn("_binds", F.when(F.col("weight") > 0, F.col("_limit") / F.col("weight")).otherwise(float("inf")))
        .withColumn("_left", budget - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.when(F.col("_weights") > 1e-12, F.greatest(F.col("_left"), F.lit(0.0)) / F.col("_weights")))
        .withColumn("_clamped", F.coalesce(F.col("_binds") <= F.col("_level"), F.lit(False)))
        .withColumn("_level", F.first(F.when(~F.col("_clamped"), F.col("_level")), ignorenulls=True).over(whole))
    )
    share = F.least(F.coalesce(F.col("_level") * F.col("weight"), F.lit(0.0)), F.col("_limit"))
    return filled.withColumn("target", F.when(F.col("_clamped"), F.col("_limit")).otherwise(share)).select(
        "source", "source_size", "weight", "target"
    )


def _in_span(span: Column) -> Column:
    """Whether a document is taken in one pass over its source (see ``_draws``)."""
    later = (F.col("draw") > span["after"]) & (F.col("size") > 0) & (F.col("size") <= span["room"])
    return (span["after"].isNull() | later) & (span["cut"].isNull() | (F.col("draw") < span["cut"]))


def _pass(docs: DataFrame, state: DataFrame) -> DataFrame:
    """Take documents in the order of their draw up to the first that does not fit.

    ``state`` has (s, part, room, after, spans): the source, the size of its
    fractional repetition, what is missing of it, the draw that the last pass
    ended at, and all passes so far.  ``after`` is null once everything that
    fits is taken.
    """
    cell = F.shiftright("draw", 64 - CELL_BITS)
    span = F.struct("after", F.lit(None).cast("long").alias("cut"), "room")
    going = state.where(F.col("after").isNotNull() | (F.size("spans") == 0)).select("s", "room", "after")
    left = docs.join(going, F.col("source").eqNullSafe(F.col("s"))).where(_in_span(span))
    by_cell = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    #: The first cell that no longer fits whole, and what is taken in the cells before it.
    edge = (
        left.groupBy("source", "room", cell.alias("cell"))
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(by_cell))
        .groupBy("source")
        .agg(
            F.min(F.when(F.col("upto") > F.col("room"), F.struct("cell", (F.col("upto") - F.col("size")).alias("before")))).alias("edge"),
            F.max("upto").alias("all"),
        )
        .select(F.col("source").alias("e"), "edge.cell", "edge.before", "all")
    )
    edge = stored(edge, "mix-edge-cells")
    by_draw = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        left.join(edge, F.col("source").eqNullSafe(F.col("e")) & (cell == F.col("cell")))
        .groupBy("source", "room", "before", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(by_draw))
        .where(F.col("upto") > F.col("room"))
        .groupBy("source")
        .agg(F.min(F.struct("draw", (F.col("upto") - F.col("size")).alias("taken"))).alias("cut"))
        .select(F.col("source").alias("c"), F.col("cut.draw").alias("cut"), "cut.taken")
    )
    passed = (
        state.join(edge, F.col("s").eqNullSafe(F.col("e")), "left")
        .join(cut, F.col("s").eqNullSafe(F.col("c")), "left")
        .select(
            "s",
            "part",
            (F.col("room") - F.coalesce("taken", "all", F.lit(0))).alias("room"),
            F.col("cut").alias("after"),
            F.when(F.col("all").isNull(), F.col("spans"))  # nothing was left to take
            .otherwise(F.concat("spans", F.array(F.struct("after", "cut", "room"))))
            .alias("spans"),
        )
    )
    return stored(passed, "mix-passes")


def _draws(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source: whole repetitions, and which documents join the fractional one.

    ``docs`` has (source, size, draw).  Documents are taken in the order of their
    draw while they fit in the fractional part.  One that is longer than what is
    missing is passed over, and the later ones that are not are taken in the same
    way, until under a thousandth of the part is missing or nothing fits.  Then
    the one document whose size comes nearest to what is still missing is added,
    if that helps.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", epochs.cast("long")).withColumn(
        "part", F.col("target") - F.col("whole") * F.col("source_size")
    )
    state = plan.where(F.col("part") > 0).select(
        F.col("source").alias("s"),
        "part",
        F.col("part").alias("room"),
        F.lit(None).cast("long").alias("after"),
        F.array().cast("array<struct<after:long,cut:long,room:double>>").alias("spans"),
    )
    while True:
        state = _pass(docs, state)
        if state.where(F.col("after").isNotNull() & (F.col("room") > F.col("part") / 1000)).isEmpty():
            break
    missing = F.col("room")
    filler = (
        docs.join(state, F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("size") > 0) & (F.col("size") < 2 * missing) & ~F.exists("spans", _in_span))
        .groupBy("source", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .where(F.abs(missing - F.col("size")) < missing)
        .groupBy("source")
        .agg(F.min(F.struct(F.abs(missing - F.col("size")).alias("off"), "draw"))["draw"].alias("filler"))
        .select(F.col("source").alias("f"), "filler")
    )
    return (
        plan.join(state.select("s", "spans"), F.col("source").eqNullSafe(F.col("s")), "left")
        .join(filler, F.col("source").eqNullSafe(F.col("f")), "left")
        .select(F.col("source").alias("plan_source"), "source_size", "target", "whole", "spans", "filler")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    max_epochs: float = 3.0,
    total: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc`` (the input row), ``size`` (its words),
    ``source_size``, ``target`` (both of its source) and ``repeats``.  ``weight``
    is an expression over a table with one row per source and the columns
    ``source`` and ``rank`` (see ``cyclic_weights`` and ``named_weights``).

    The draw depends on the seed, the id and the text only, so reruns agree and
    equal rows are taken alike.  A null source is a source of its own; texts
    without words have size 0 and are repeated like their source.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        docs[source_col].alias("source"),
        word_count(docs[text_col]).alias("size"),
        F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]).alias("draw"),
    )
    slim = stored(rows.select("source", "size", "draw"), "mix-sizes")
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        slim.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(ranked) - 1)
        .withColumn("weight", weight)
    )
    plan = stored(water_fill(sources, max_epochs, total), "mix-targets")
    draws = stored(_draws(slim, plan), "mix-draws")
    extra = F.coalesce(F.exists("spans", _in_span), F.lit(False)) | F.coalesce(F.col("draw") == F.col("filler"), F.lit(False))
    return rows.join(draws, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc", "size", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("repeats")
    )


def sample_mix(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, columns unchanged."""
    mixed = mix_sources(docs, weight, **options).where(F.col("repeats") > 0)
    copies = mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("_copy"))
    return copies.select("doc.*")
