"""Mix sources to target weights by Pareto order sampling.

Every source gets a share of the mix. The whole part of a source's target over
its size is certain for each of its documents. The chance of one more copy grows
with the binary digits of a document's length, since fragments teach less than
whole texts, and is scaled so that the source meets its target; where it reaches
one, that copy is certain too. For the last copies, documents are ranked by
random odds divided by inclusion odds, and the lowest ranks fill the source's
target. Sizes are words, so the sample has a fixed number of words.

The cut in each source's ranking comes from a histogram of the ranks and the
rows of one bucket, so no source is ever sorted whole and a source with a third
of all rows costs no more per task than any other. Random numbers are hashes of
the document, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import WORD, aside, read_documents, same, stored, text_or_empty


@dataclass(frozen=True)
class Mix:
    """What a mix should hold.

    ``weights`` go to the sources in code-point order, null last, repeating.
    ``share`` is the mix's size over all documents' size, ``copies`` the most
    that any document is repeated, ``buckets`` the ranking's resolution.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    copies: int = 2
    buckets: int = 65536
    seed: int = 17


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Per source its ``source_size`` and ``target``.

    Shares follow the weights; a target stops at ``copies`` times its source's
    size and the excess goes to the others by weight, until none is above.
    These windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(mix.weights)
    weight = F.element_at(F.array(*map(F.lit, mix.weights)), place + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = F.col("source_size") * F.lit(float(mix.copies))
    # Sources reach their limit in the order of limit over weight. Once those
    # before a source are full, each unit of weight gets ``level``; the level
    # at which sharing ends is the largest of these.
    after = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    rest = after.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    full_before = F.sum(limit).over(everything) - F.sum(limit).over(rest)
    total = F.sum("source_size").over(everything) * F.lit(float(mix.share))
    level = (total - full_before) / F.sum("weight").over(rest)
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _draw(mix: Mix) -> Column:
    """A document's random number, above 0 and below 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), "doc_id", "text"), 11)
    return (bits + 0.5) / float(2**53)


def _rank() -> Column:
    """Random odds over inclusion odds, brought into 0..1; small ranks win."""
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("chance")) / F.col("chance")
    return F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(F.lit(1.0))


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``: the number of words, 0 for a null text."""
    return docs.withColumn("size", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long"))


def _digits() -> Column:
    """The binary digits of a document's size, 0 for an empty one."""
    return F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)


def chances(classes: DataFrame, mix: Mix) -> DataFrame:
    """Per source and ``digits`` the ``whole`` copies, the ``chance`` of one more, and
    the words that such copies ``fill`` in the source.

    ``classes`` has the total ``size`` of the documents of each source and number
    of digits. These windows run over the few classes of a source.
    """
    targets = source_targets(classes, mix).withColumnRenamed("source", "_source")
    whole = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(mix.copies))
    source = Window.partitionBy("source")
    longest_first = source.orderBy(F.desc("digits"))
    before = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = longest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # As with the sources' shares: once the classes before one are certain, each
    # digit is worth ``level``, and the largest level holds.
    left = F.col("target") - F.col("whole") * F.col("source_size") - F.coalesce(F.sum("size").over(before), F.lit(0))
    level = F.try_divide(left, F.sum(F.col("size") * F.col("digits")).over(rest))
    certain = F.col("chance") > 1 - 1e-9
    return (
        classes.join(targets, same(F.col("source"), F.col("_source")))
        .drop("_source")
        .withColumn("whole", F.coalesce(whole, F.lit(0)).cast("long"))
        .withColumn("level", level)
        .withColumn("chance", F.coalesce(F.max("level").over(source), F.lit(0.0)) * F.col("digits"))
        .withColumn("whole", F.col("whole") + certain.cast("long"))
        .withColumn("chance", F.when(certain, 0.0).otherwise(F.greatest("chance", F.lit(0.0))))
        .withColumn("fill", F.col("target") - F.sum(F.col("whole") * F.col("size")).over(source))
        .drop("level", "size")
    )


def _of_class() -> Column:
    """Joins documents to their class, whose keys are named ``_source`` and ``_digits``."""
    return same(F.col("source"), F.col("_source")) & (F.col("digits") == F.col("_digits"))


def plan_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """One row per source and number of digits: how many copies are certain and which ranks get one more."""
    slim = stored(sized(docs).select("source", "size", _digits().alias("digits"), _draw(mix).alias("draw")), "mix-sizes")
    classes = stored(slim.groupBy("source", "digits").agg(F.sum("size").alias("size")), "mix-classes")
    targets = stored(chances(classes, mix), "mix-targets")
    ranked = (
        slim.join(targets.withColumnsRenamed({"source": "_source", "digits": "_digits"}), _of_class())
        .where((F.col("size") > 0) & (F.col("chance") > 0))
        .select("source", "size", "fill", _rank().alias("rank"))
        .withColumn("bucket", F.floor(F.col("rank") * mix.buckets))
    )
    filled = Window.partitionBy("source").orderBy("bucket")
    crossing = (
        ranked.groupBy("source", "fill", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn("through", F.sum("size").over(filled))
        .where(F.col("through") > F.col("fill"))
        .groupBy("source", "fill")
        .agg(F.min_by(F.struct("bucket", (F.col("through") - F.col("size")).alias("before")), "bucket").alias("at"))
        .select(F.col("source").alias("_source"), F.col("at.bucket").alias("_bucket"), "at.before")
    )
    crossing = stored(crossing, "mix-crossing")
    # The crossing bucket's rows are few: a share of 1/buckets of their source.
    near = ranked.join(
        crossing, same(F.col("source"), F.col("_source")) & (F.col("bucket") == F.col("_bucket"))
    )
    upto = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("through", F.col("before") + F.sum("size").over(upto))
    cut = near.groupBy("source").agg(
        F.max(F.when(F.col("through") <= F.col("fill"), F.struct("rank", "through"))).alias("last"),
        F.first("before").alias("before"),
        F.first(F.col("_bucket") / float(mix.buckets)).alias("floor"),
    )
    cut = stored(
        cut.select(
            F.col("source").alias("_source"),
            F.coalesce("last.rank", F.col("floor") - 2.0**-60).alias("cut"),
            F.coalesce("last.through", "before").alias("reached"),
        ),
        "mix-cuts",
    )
    # One more document closes what is left of the target most nearly.
    gap = F.abs(F.col("fill") - F.col("reached") - F.col("size"))
    closing = (
        ranked.join(cut, same(F.col("source"), F.col("_source")))
        .where((F.col("rank") > F.col("cut")) & (gap < F.col("fill") - F.col("reached")))
        .groupBy("source")
        .agg(F.min_by("rank", F.struct(gap, F.col("rank"))).alias("closing"))
    )
    return stored(
        targets.join(cut, same(F.col("source"), F.col("_source")), "left")
        .drop("_source")
        .join(closing.withColumnRenamed("source", "_source"), same(F.col("source"), F.col("_source")), "left")
        # Without a crossing every document with a chance gets its copy.
        .withColumn("cut", F.coalesce("cut", F.lit(1.0)))
        .select("source", "digits", "source_size", "target", "whole", "chance", "cut", "closing"),
        "mix-plan",
    )


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Documents that the mix leaves out have 0 copies. Null texts have no words
    and no copies; a null source is a source of its own. Rows equal in id and
    text share their random number and so their fate. Input columns named like
    the added ones are replaced.
    """
    docs, original = aside(docs.drop("size", "source_size", "target", "copies"), "doc_id", "text", "source")
    plan = plan_mix(docs, mix).withColumnsRenamed({"source": "_source", "digits": "_digits"})
    rows = sized(docs).withColumn("digits", _digits()).withColumn("draw", _draw(mix))
    more = (F.col("chance") > 0) & ((_rank() <= F.col("cut")) | (_rank() == F.col("closing")))
    copies = F.col("whole") + F.coalesce(more, F.lit(False)).cast("long")
    return (
        rows.join(plan, _of_class(), "left")
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(0)).cast("long"))
        .select(*original, "size", "source_size", "target", "copies")
    )


def mix_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the mix itself, each document as often as it has copies.

    Null and empty texts have no words and leave; all columns keep their values.
    """
    docs, original = aside(docs, "doc_id", "text", "source")
    drawn = mixed(docs).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return drawn.select(*original)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words the mix takes from it, beside its source's size and target."""
    rows = mixed(read_documents(spark, folder))
    return rows.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
