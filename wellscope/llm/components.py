"""Connected components of links between 64-bit codes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellscope.session import materialize


def star_links(links: np.ndarray) -> np.ndarray:
    """Replace links (two rows of codes) by one link from each code to the smallest of its component."""
    codes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(codes))
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        for x in (a, b):
            np.minimum.at(label, before[x], low)
            np.minimum.at(label, x, low)
        label = label[label]
        if (label == before).all():
            break
    moved = label != np.arange(len(codes))
    return np.stack([codes[moved], codes[label[moved]]])


def smallest_labels(links: DataFrame) -> DataFrame:
    """Give each linked code the smallest code of its component: columns code, label.

    ``links`` has columns a and b. Each pass hangs the larger neighbours of a
    code, then the smaller ones, below its smallest neighbour; components become
    stars in few passes. Every pass is a written table, so lineage stays short.
    """
    spark, last = links.sparkSession, None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = materialize(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = materialize(small.select("a", F.col("low").alias("b"))
                            .union(small.where("b <> low").select("b", "low")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return links.select(F.col("a").alias("code"), F.col("b").alias("label")).union(
        links.select("b", "b").distinct())
