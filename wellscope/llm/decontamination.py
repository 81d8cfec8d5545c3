"""Find documents that hold passages of a benchmark, also with some words replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellscope.session import materialize

# Tokens that count (1) and that are ignored (0). Whichever two tokens of 13 are replaced, one of the masks fits somewhere.
MASKS = ("11101011", "11001111")
SPAN = len(MASKS[0])
WINDOW, LEAST_EQUAL = 13, 11
# Benchmark seeds that every executor may hold (about 30 bytes each); more are joined by a shuffle.
BROADCAST_SEEDS = 4_000_000


def tokens(text: Column) -> Column:
    """Letters and digits between other characters, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def seeds(texts: DataFrame, *keep: str) -> DataFrame:
    """Masked hashes at every place of the column ``tokens``: columns ``keep``, at, seed."""
    counted = [i for i in range(SPAN) if any(mask[i] == "1" for mask in MASKS)]
    ahead = F.arrays_zip(*[F.slice("tokens", i + 1, F.greatest(F.size("tokens") - i, F.lit(0))).alias(f"t{i}") for i in counted])
    masked = [F.xxhash64(F.lit(n), *[f"near.t{i}" for i in counted if mask[i] == "1"]) for n, mask in enumerate(MASKS)]
    return (texts.select(*keep, F.posexplode_outer(ahead).alias("at", "near"))
            .where(F.col(f"near.t{counted[-1]}").isNotNull())
            .select(*keep, "at", F.explode(F.array(*masked)).alias("seed")))


def benchmark_places(items: DataFrame) -> DataFrame:
    """Seeds of the benchmark with their places; ``first`` is the first place with the same surroundings."""
    around = F.slice("tokens", F.greatest(F.col("at") + 1 - WINDOW, F.lit(0)) + 1, 2 * WINDOW + SPAN)
    begins = F.least("at", F.lit(WINDOW - 1))
    places = materialize(seeds(items, "item", "tokens").select("seed", "item", "at", F.xxhash64(around, begins).alias("around")), "item_places")
    first = places.groupBy("seed", "around").agg(F.min(F.struct("item", "at")).alias("first"))
    return places.join(first, ["seed", "around"]).select("seed", "item", "at", "first")


def equal_tokens(passage: Column, item: Column) -> Column:
    """1 for each token of an item that stands at the same place of the passage, else 0."""
    return F.zip_with(passage, item, lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))


def most_in_window(equal: Column, size: int) -> Column:
    """The most equal tokens among ``size`` successive ones."""
    places = F.sequence(F.lit(1), F.greatest(F.size(equal) - size + 1, F.lit(1)))
    return F.array_max(F.transform(places, lambda i: F.aggregate(F.slice(equal, i, size), F.lit(0), lambda total, x: total + x)))


def verified(texts: DataFrame, hits: DataFrame, items: DataFrame) -> DataFrame:
    """The hits whose item lies in the text at ``first_token``, for each row of ``texts``, with the tokens that are equal."""
    found = (materialize(hits, "seed_hits").join(items, "item")
             .groupBy(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
             .agg(F.collect_list(F.struct("item_id", "first_token", F.col("item").alias("number"), F.col("tokens").alias("item"))).alias("hits")))
    missing = F.greatest(-F.col("hit.first_token"), F.lit(0))
    rest = F.slice("hit.item", missing + 1, F.size("hit.item"))

    def passage(hit: Column) -> Column:
        return F.slice("tokens", F.greatest(hit["first_token"], F.lit(0)) + 1,
                       F.size(hit["item"]) + F.least(hit["first_token"], F.lit(0))).alias("passage")

    n_item = F.size("hit.item")
    return (texts.join(found, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")))
            .select("id", "text_hash", "hits", tokens(F.col("text")).alias("tokens"))
            .select("id", "text_hash", F.explode_outer(F.transform("hits", lambda hit: F.struct(hit.alias("hit"), passage(hit)))).alias("x"))
            .select("id", "text_hash", "x.hit", "x.passage")
            .withColumn("equal", equal_tokens(F.col("passage"), rest))
            .where(most_in_window(F.col("equal"), WINDOW) >= F.when(n_item < WINDOW, n_item).otherwise(LEAST_EQUAL))
            .select("id", "text_hash", F.col("hit.number").alias("item"), "hit.item_id", "hit.first_token",
                    F.aggregate("equal", F.lit(0), lambda total, x: total + x).alias("n_equal"), n_item.alias("n_item")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Passages of benchmark items in documents.

    A passage is a leak if 11 of 13 successive tokens equal those of an item;
    items of 8 to 12 tokens must occur whole, and shorter ones prove nothing.
    Returns one row for each place where an item lies in a document: the
    document's id, ``text_hash``, item_id, first_token (may be negative if the
    document lacks the item's start), n_equal and n_item (tokens).

    Documents without a leak give no row. Null and empty texts on either side
    match nothing. Null ids are ids like any other; repeated rows each give
    their rows. Other columns are left out.
    """
    items = materialize(benchmark.select(benchmark[item_id_column].alias("item_id"), tokens(benchmark[item_text_column]).alias("tokens"))
                        .where(F.size("tokens") >= SPAN).distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    places = materialize(benchmark_places(items), "item_seeds")
    known = places.where("item = first.item and at = first.at").select("seed", "item", F.col("at").alias("item_at"))
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    texts = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("text_hash"), docs[text_column].alias("text"))
    hits = (seeds(texts.select("id", "text_hash", tokens(F.col("text")).alias("tokens")), "id", "text_hash")
            .join(known, "seed").select("id", "text_hash", "item", (F.col("at") - F.col("item_at")).alias("first_token")).distinct())
    # Only the first of the places with the same surroundings was sought; what lies there also holds the items at the others.
    firsts = materialize(verified(texts, hits, items).select("id", "text_hash", "item", "first_token").distinct(), "first_leaks")
    same = (places.select(F.col("first.item").alias("item"), F.col("item").alias("other"), (F.col("first.at") - F.col("at")).alias("shift"))
            .where("item <> other or shift <> 0").distinct())
    others = firsts.join(same, "item").select("id", "text_hash", F.col("other").alias("item"), (F.col("first_token") + F.col("shift")).alias("first_token"))
    return (verified(texts, firsts.union(others).distinct(), items)
            .select(F.col("id").alias(id_column), "text_hash", "item_id", "first_token", "n_equal", "n_item"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    leaks = materialize(find_leaks(docs, benchmark, id_column, text_column)
                        .select(F.col(id_column).alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct(), "leaks")
    return docs.join(leaks, docs[id_column].eqNullSafe(F.col("leak_id")) & (F.xxhash64(docs[text_column]) == F.col("leak_hash")), "left_anti")
