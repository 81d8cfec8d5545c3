"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellscope.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Slices of the sampling order, summed apart so that no source has to be sorted by one task.
SLICES = 4096


def cleanness(text: Column) -> Column:
    """A document's quality weight, 0.25 to 1: less for each symbol that prose rarely holds."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(F.lit(0.25), F.coalesce(1 - 4 * symbols / F.greatest(F.length(text), F.lit(1)), F.lit(1.0)))


def source_targets(sizes: DataFrame, max_epochs: int, weights: tuple[int, ...]) -> DataFrame:
    """Words to take from each source: one row for each source, with its size and target.

    Sources in code point order, null last, have the given weights in turn and
    share the size of all. No target exceeds ``max_epochs`` times its source:
    with sources sorted by how soon they reach that limit, the share for a unit
    of weight rises as long as sources are full and falls after, so its peak is
    the share of those that are not full.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("limit", F.lit(max_epochs) * F.col("source_size")).withColumn("weight", weight))
    full = F.coalesce(F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = (F.sum("source_size").over(total) - full) / F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("share", share).withColumn("share", F.max("share").over(total))
            .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
        max_epochs: int = 3, weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Say how often the mix takes each document; sizes are counted in words.

    Every source gives complete epochs first. What its target needs beyond them
    comes from documents in the order of exponential keys, -ln(u) / weight with
    u from a hash of the document: clean documents tend to come first, and
    reruns agree. Documents are taken whole, up to the one that brings the sum
    nearest to the target.

    Returns the id, size, source_size, target, taken (words, repeats counted)
    and copies. Null and empty texts have size 0. A null source is a source of
    its own. Repeated rows are documents of their own. Other columns are left out.
    """
    text = F.col("text")
    uniform = (F.xxhash64(F.lit(seed), "id", "text").bitwiseAND(F.lit(2**52 - 1)) + 0.5) / 2.0**52
    sizes = materialize(
        docs.select(docs[id_column].alias("id"), docs[source_column].alias("source"), docs[text_column].alias("text"))
        .select("id", "source", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                (-F.log(uniform) / cleanness(text)).alias("key"))
        .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES)), "sizes")
    targets = source_targets(sizes, max_epochs, weights).withColumnRenamed("source", "s")
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    before = F.coalesce(F.sum("in_slice").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = materialize(
        sizes.groupBy("source", "slice").agg(F.sum("size").alias("in_slice")).withColumn("before", before)
        .join(targets, F.col("source").eqNullSafe(F.col("s")))
        .select("s", F.col("slice").alias("at"), "before", "source_size", "target", epochs.alias("epochs"),
                (F.col("target") - epochs * F.col("source_size")).alias("rest")), "slices")
    earlier = Window.partitionBy("s", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2
    return (sizes.join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("at")))
            .withColumn("copies", F.col("epochs") + (reached < F.col("rest")).cast("long"))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))
