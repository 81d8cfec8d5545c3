"""Delete passages that stand earlier in the corpus already, found by winnowing over line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellscope.session import materialize, shuffle_partitions

WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
# A line is LINE_WORDS words from the word of least hash among START_AMONG successive ones.
# The line of least hash among CHOSEN_AMONG successive lines becomes a fingerprint.
# Of a line's words, those at the places HASHED count.
LINE_WORDS, START_AMONG, CHOSEN_AMONG = 10, 8, 4
HASHED = (0, 1, 2, 4, 6, 9)
# Any passage of so many words holds a fingerprint that depends on its own words only.
LEAST_PASSAGE = START_AMONG - 1 + START_AMONG * CHOSEN_AMONG + LINE_WORDS - 1


def words(text: Column) -> Column:
    """Words between white space."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_key(text: Column) -> Column:
    """96 bits that tell texts apart."""
    return F.struct(F.xxhash64(text).alias("long"), F.hash(text).alias("short"))


def least_places(frame: DataFrame, column: str, among: int) -> DataFrame:
    """Replace an array of hashes by the places of the least of every ``among`` (a power of 2) successive ones, the first of equals."""
    frame = frame.withColumn(column, F.transform(column, lambda x, i: F.shiftleft(x, 32) + i))
    for step in (2**k for k in range(among.bit_length() - 1)):
        frame = frame.withColumn(column, F.transform(column, lambda x, i: F.least(x, F.get(column, i + step))))
    return (frame.withColumn(column, F.array_distinct(column))
            .withColumn(column, F.transform(column, lambda x: x.bitwiseAND(2**32 - 1).cast("int"))))


def fingerprints(texts: DataFrame, min_words: int) -> DataFrame:
    """Texts of ``min_words`` at least: id, key (of the text), n (words) and prints (hash, and at: a word's place).

    Passages are wrapped differently from text to text, so lines are drawn anew, by the words alone.
    """
    frame = (texts.where(F.length("text") >= 2 * min_words - 1).select("id", text_key(F.col("text")).alias("key"), words(F.col("text")).alias("words"))
             .select("id", "key", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
             .select("id", "key", F.size("hashes").alias("n"), "hashes", F.col("hashes").alias("starts")))
    frame = (least_places(frame, "starts", START_AMONG)
             .withColumn("starts", F.filter("starts", lambda at: at + LINE_WORDS <= F.col("n")))
             .withColumn("lines", F.transform("starts", lambda at: F.xxhash64(*[F.get("hashes", at + i) for i in HASHED])))
             .select("id", "key", "n", "starts", "lines", F.col("lines").alias("chosen")))
    prints = F.transform("chosen", lambda i: F.struct(F.get("lines", i).alias("print"), F.get("starts", i).alias("at")))
    # Written before it is filtered, since Spark would count the words once more in a filter on the texts.
    return materialize(least_places(frame, "chosen", CHOSEN_AMONG).select("id", "key", "n", prints.alias("prints")), "line_prints").where(F.col("n") >= min_words)


def first_documents(index: DataFrame) -> DataFrame:
    """The first document of each text: key, first_id and base, the words of all first documents before it."""
    order = ("no_id", "first_id", "key")
    firsts = (index.groupBy("key").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), F.col("id").alias("first_id"))).alias("x"), F.max("n").alias("n"))
              .select("key", "x.*", "n").repartitionByRange(shuffle_partitions(index.sparkSession), *order).withColumn("range", F.spark_partition_id()))
    firsts = materialize(firsts, "first_documents")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = firsts.groupBy("range").agg(F.sum("n").alias("words")).select("range", F.sum("words").over(earlier.orderBy("range")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return materialize(firsts.withColumn("inside", inside).join(ranges, "range")
                       .select("key", "first_id", (F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))).alias("base")), "numbered_documents")


def shared_places(index: DataFrame) -> DataFrame:
    """For each text, the places of fingerprints that stand elsewhere, too: key, places (ascending)."""
    prints = index.select("key", F.explode("prints").alias("x")).select("key", "x.print", "x.at")
    shared = (prints.groupBy("print")
              .agg(F.min("key.long").alias("text"), F.max("key.long").alias("other_text"), F.min("at").alias("at"), F.max("at").alias("other_at"))
              .where("text < other_text or at < other_at").select("print"))
    return prints.join(shared, "print", "left_semi").groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("places"))


def windows_around(texts: DataFrame, size: int) -> DataFrame:
    """Hashes of the windows of ``size`` words that hold one of ``places``: base, start, window."""
    low = F.transform("places", lambda at, i: F.greatest(F.lit(0), at + LINE_WORDS - size, F.get("places", i - 1) + 1))
    starts = F.flatten(F.zip_with("low", "places", lambda a, b: F.when(a <= F.least(b, F.size("words") - size), F.sequence(a, F.least(b, F.size("words") - size)))
                                  .otherwise(F.array().cast("array<int>"))))
    hashed = F.transform("starts", lambda at: F.struct(at.alias("start"), F.xxhash64(F.slice("hashes", at + 1, size)).alias("window")))
    return (texts.select("base", "places", words(F.col("text")).alias("words")).withColumn("low", low)
            .select("base", starts.alias("starts"), F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
            .select("base", F.explode_outer(hashed).alias("x")).where("x is not null").select("base", "x.start", "x.window"))


def joined_windows(starts: str, size: int) -> Column:
    """Ascending starts of windows as runs (start, end) without gaps."""
    opens = F.filter(starts, lambda at, i: (i == 0) | (at > F.get(starts, i - 1) + size))
    closes = F.filter(starts, lambda at, i: (i == F.size(starts) - 1) | (at + size < F.get(starts, i + 1)))
    return F.zip_with(opens, closes, lambda a, b: F.struct(a.alias("start"), (b + size).alias("end")))


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """Runs of ``min_words`` words or more that stand earlier in the corpus, in a document of smaller id or further up in the same one.

    Returns the id, key (tells apart texts of one id), first_id (the document
    that keeps the words) and start and end (places of words, end exclusive).
    Fingerprints that occur twice give the places to search. Every window of
    ``min_words`` words around them is hashed; all windows but the first of
    each kind, and what overlaps that one, are repeated, and windows in a row
    make a run. Windows are equal if their 64-bit hashes are.

    Null ids come after all others. Rows that repeat both id and text count as
    one document. Texts that differ are documents of their own, also under one
    id. Null, empty and short texts have no runs. Other columns are left out.
    """
    if min_words < LEAST_PASSAGE:
        raise ValueError(f"min_words must be {LEAST_PASSAGE} at least")
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    index = fingerprints(texts, min_words)
    firsts = first_documents(index)
    copies = (index.select("id", "key", "n").join(firsts, "key").where(~F.col("id").eqNullSafe(F.col("first_id")))
              .select("id", "key", "first_id", F.lit(0).alias("start"), F.col("n").alias("end")))
    sought = materialize(shared_places(index).join(firsts, "key"), "places")
    around = (texts.withColumn("text_key", text_key(F.col("text")))
              .join(sought, (F.col("text_key") == F.col("key")) & F.col("id").eqNullSafe(F.col("first_id"))))
    windows = materialize(windows_around(around, min_words), "windows")
    at = F.col("base") + F.col("start")
    kept = (windows.groupBy("window").agg(F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.min_by("base", at).alias("first_base"))
            .where(F.col("last_at") >= F.col("first_at") + min_words).drop("last_at"))
    runs = (windows.join(kept, "window").where(at >= F.col("first_at") + min_words)
            .groupBy("base", "first_base").agg(F.sort_array(F.collect_set("start")).alias("starts"))
            .select("base", "first_base", F.explode(joined_windows("starts", min_words)).alias("run")))
    runs = (runs.join(firsts.select("base", "key", F.col("first_id").alias("id")), "base")
            .join(firsts.select(F.col("base").alias("first_base"), "first_id"), "first_base")
            .select("id", "key", "first_id", "run.start", "run.end"))
    return copies.union(runs).distinct().withColumnRenamed("id", id_column)


def without_runs(docs: DataFrame, id_column: str, text_column: str, min_words: int, how: str) -> DataFrame:
    """Rows of ``docs`` in the column ``row`` with their runs, the text that is left and n_deleted (words)."""
    runs = materialize(find_runs(docs, id_column, text_column, min_words).groupBy(F.col(id_column).alias("run_id"), F.col("key").alias("run_key"))
                       .agg(F.sort_array(F.collect_list(F.struct("start", "end", "first_id"))).alias("runs")), "runs")
    parts = F.when(F.col("runs").isNotNull(), F.regexp_extract_all("text", F.lit(WORD_AND_SPACE), F.lit(0)))
    left = F.filter("parts", lambda part, i: ~F.exists("runs", lambda run: (run["start"] <= i) & (i < run["end"])))
    return (docs.select(F.struct(*[docs[x] for x in docs.columns if x != text_column]).alias("row"), docs[text_column].alias("text"))
            .withColumn("key", text_key(F.col("text")))
            .join(runs, F.col(f"row.{id_column}").eqNullSafe(F.col("run_id")) & (F.col("key") == F.col("run_key")), how)
            .select("row", "text", "runs", parts.alias("parts")).withColumn("left", left)
            .select("row", "runs", F.coalesce(F.array_join("left", ""), "text").alias("text"), (F.size("parts") - F.size("left")).alias("n_deleted")))


def delete_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """Documents that lose words to ``find_runs``: id, the text that is left, n_deleted (words) and the runs.

    Documents without such runs stay as they are and give no row.
    """
    changed = without_runs(docs, id_column, text_column, min_words, "inner")
    return changed.select(F.col(f"row.{id_column}").alias(id_column), "text", "n_deleted", "runs")


def without_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """All rows and columns of ``docs``, with texts that have lost the words in ``find_runs`` (a copy is left empty)."""
    rest = without_runs(docs, id_column, text_column, min_words, "left")
    return rest.select(*[F.col("text").alias(x) if x == text_column else F.col(f"row.{x}") for x in docs.columns])
