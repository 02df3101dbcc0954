"""Mixing sources to target weights by capped water-filling.

Every source may be repeated up to a maximum number of epochs. Targets follow
the weights; a source whose target would pass its cap is clamped there, and
what it cannot give is shared among the others by weight until none is above
its cap. A target of 1.3 epochs takes every document once and a seeded 30% of
the source's words once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellpulse.llm.tables import documents
from cellpulse.sinks.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that a source's documents are dealt into before one part is sorted.
BUCKETS = 1024
#: Up to so many sources, their plan is sent to every task.
BROADCAST_SOURCES = 100_000


def n_words(text: Column) -> Column:
    """Number of words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``).

    The targets sum to ``share`` of all sizes, or to all caps if that is less.
    Sources reach their caps in ascending order of cap per weight. The level at
    which the others stay is what the full ones leave, over the weights left.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_fullness = Window.orderBy(cap / F.col("weight"), "source")
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    behind = by_fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    ) / F.sum("weight").over(behind)
    return (
        sources.withColumn("level", level)
        # The first source that stays below its cap sets the level for all behind it.
        .withColumn("open_level", F.when(F.col("level") * F.col("weight") < cap, F.col("level")))
        .withColumn("final_level", F.first("open_level", True).over(by_fullness.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("target", F.coalesce(F.least(F.col("final_level") * F.col("weight"), cap), cap))
        .drop("level", "open_level", "final_level")
    )


def mixing_plan(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int) -> DataFrame:
    """One row per source: its size, target, whole epochs, and the hash up to
    which documents are taken once more.

    Sources in ascending order, null last, take ``weights`` in turn. Documents
    are ordered by a seeded hash of their id. Sums over hash ranges find the
    range in which the fraction ends, and only that range is sorted, so no task
    holds a whole source.
    """
    sized = materialize(
        docs.select("source", n_words(F.col("text")).alias("size"), _draw(seed).alias("draw")), "mixing_sizes"
    )
    buckets = sized.groupBy("source", _bucket().alias("bucket")).agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    plan = (
        water_fill(sizes.withColumn("weight", weight), share, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor("epochs"))
        .withColumn("extra", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint"))
    )
    plan = materialize(plan.select("source", "source_size", "target", "whole", "extra"), "mixing_plan")

    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends_in = (
        _by_source(buckets.withColumn("through", F.sum("bucket_size").over(so_far)), plan)
        .where((F.col("through") >= F.col("extra")) & (F.col("through") - F.col("bucket_size") < F.col("extra")))
        .select("source", "bucket", (F.col("extra") - F.col("through") + F.col("bucket_size")).alias("rest"))
    )
    in_range = _by_source(sized.withColumn("bucket", _bucket()), ends_in, also=["bucket"])
    draws = in_range.groupBy("source", "draw").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
    so_far = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        draws.withColumn("through", F.sum("size").over(so_far))
        .where((F.col("through") >= F.col("rest")) & (F.col("through") - F.col("size") < F.col("rest")))
        .select(
            "source",
            F.col("draw").alias("last_draw"),
            ((F.col("rest") - F.col("through") + F.col("size")) / F.col("size")).alias("last_part"),
        )
    )
    return _by_source(plan, last, how="left")


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def _bucket() -> Column:
    return F.shiftright("draw", 64 - BUCKETS.bit_length() + 1)


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner", also: list[str] | None = None) -> DataFrame:
    """Join on the source, where null is a source like any other."""
    keys = ["source", *(also or [])]
    other = right.select(*[F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in right.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "source" else F.col(c) == F.col(f"_{c}") for c in keys]
    return left.join(other, same, how).drop(*[f"_{c}" for c in keys])


def mix(
    docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """Add to every row of ``docs`` how many of its words the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; columns called ``size``,
    ``source_size``, ``target`` or ``taken`` are replaced. ``taken`` counts
    repetitions: the text as often as the source has whole epochs, and once more
    if the seeded draw takes it. One document of a source ends its fraction and
    gives only its first words then, so a source's taken words meet its target.
    Empty and null texts have size 0, and nothing is taken from them. Rows with
    the same id and source are drawn together. The result is the same each time.
    """
    plan = materialize(mixing_plan(docs, weights, share, max_epochs, seed), "mixing_draws")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    rest = docs.drop("size", "source_size", "target", "taken")
    drawn = _by_source(rest.withColumn("size", n_words(F.col("text"))).withColumn("_draw_of_row", _draw(seed)), plan)
    extra = (
        F.when(F.col("_draw_of_row") < F.col("last_draw"), F.col("size"))
        .when(F.col("_draw_of_row") == F.col("last_draw"), F.round(F.col("size") * F.col("last_part")).cast("bigint"))
        .otherwise(0)
    )
    taken = (F.col("whole") * F.col("size") + extra).cast("bigint")
    return drawn.withColumn("taken", taken).drop("_draw_of_row", "whole", "extra", "last_draw", "last_part")


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixed texts themselves: every row as often as it was taken, the last
    time perhaps only its first words. ``n_chars``, if there, follows the text."""
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    row = mixed.where(F.col("taken") > 0).withColumn(
        "_words", F.explode(F.transform(F.sequence(F.lit(1), copies), lambda k: F.least(
            F.col("size"), F.col("taken") - (k - 1) * F.col("size"))))
    )
    # Cut behind words; a part is the white space in front of a word and the word.
    parts = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("_words") == F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(parts, F.lit(1), F.col("_words").cast("int")), "")
    )
    out = row.withColumn("text", text)
    if "n_chars" in mixed.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(mixed.schema["n_chars"].dataType))
    return out.drop("_words")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with the words taken from each in a mix of 150% of the
    corpus at weights 5, 2, 1 in turn and at most two epochs."""
    taken = mix(documents(spark, data_dir), [5, 2, 1])
    return taken.select("doc_id", "size", "source_size", "target", "taken")
