"""Benchmark decontamination: which documents hold passages of benchmark items.

A window is a run of ``size`` consecutive words of an item (a shorter item is one
window).  A document is contaminated if it holds a window word for word.  This is a
containment join, done with a prefix filter:

1. Windows and documents become sets of short shingles (three words).  Documents keep
   only shingles that some item has, which leaves few.
2. A document holds a window only if it holds all of the window's shingles, so looking
   for one is enough to find candidates.  The shingles of a window are put in order of
   how rare they are in all documents, and the first one, the shortest prefix that
   containment allows, is joined.
3. The place of that shingle fixes where the window would have to start.  The candidate
   is verified by looking up each of the window's other shingles at its exact place.

Windows are told apart by their words alone.  Which items have a window is looked up once
it is found, so items may share keys, or have none.

Everything runs as DataFrame operations.  Shingles are compared by 64-bit hashes, and a
window only counts where all of its overlapping shingles agree at once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters and all characters beyond ASCII,
    with A-Z in lower case.  Null has none."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def shingles_of(words: Column, widths: list[int]) -> Column:
    """An array of (at, shingle) for every run of ``width`` words; ``at`` counts from 0."""

    def runs(width: int) -> Column:
        places = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(
            i.alias("at"), F.xxhash64(F.lit(width), *[F.get(words, i + n) for n in range(width)]).alias("shingle")
        ))

    return F.concat(*[runs(w) for w in widths]) if len(widths) > 1 else runs(widths[0])


def item_windows(items: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """One row for each window of each item: ``item``, ``window`` (a digest of its words)
    and ``words``."""
    words = items.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    windows = words.select("item", "words", F.explode(starts).alias("start")).select("item", F.slice("words", F.col("start") + 1, size).alias("words"))
    return windows.select("item", F.md5(F.array_join("words", " ")).alias("window"), "words")


def window_shingles(windows: DataFrame) -> DataFrame:
    """One row for each shingle of each different window: ``window``, ``n_words`` of the
    window, ``place`` of the shingle in it, ``shingle``."""
    width = F.least(F.size("words"), F.lit(SHINGLE))
    by_width = [F.when(width == w, shingles_of(F.col("words"), [w])) for w in range(1, SHINGLE + 1)]
    return windows.select("window", "words").distinct().select(
        "window", F.size("words").alias("n_words"), width.alias("width"), F.explode(F.coalesce(*by_width)).alias("s")
    ).select("window", "n_words", "width", F.col("s.at").alias("place"), "s.shingle")


def find_passages(
    docs: DataFrame, items: DataFrame, folder: str, size: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Where windows of ``items`` occur in ``docs``.

    Returns two tables.  The first has a row per document: its ``key``, ``n_words`` and
    ``digest``, which is the same for equal texts.  The second has a row per occurrence:
    ``digest``, ``at`` (the first word), ``n_words`` and ``item`` (the item's key as a
    string, null if it has none).  Equal texts are searched once.  Tables made on the way
    go to ``folder``, which all executors must reach.
    """
    spark = docs.sparkSession
    of_items = item_windows(items, size, item_key, item_text)
    of_items.select("window", "item").distinct().write.parquet(f"{folder}/items")
    window_shingles(of_items).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    widths = [r["width"] for r in windows.select("width").distinct().collect()] or [SHINGLE]
    source = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.md5(source).alias("digest"), words_of(F.col(text)).alias("words"))

    found = rows.select("digest", F.explode(shingles_of(F.col("words"), widths)).alias("s")).select("digest", "s.*")
    # Written, so that the size of the benchmark's shingles is known: they mostly fit a broadcast.  Equal
    # texts are merged in a step of their own, as one dealt by shingle could not split a common one.
    windows.select("shingle").distinct().write.parquet(f"{folder}/wanted")
    found.join(spark.read.parquet(f"{folder}/wanted"), "shingle").write.parquet(f"{folder}/held")
    spark.read.parquet(f"{folder}/held").distinct().write.parquet(f"{folder}/shingles")
    found = spark.read.parquet(f"{folder}/shingles")

    rarity = found.groupBy("shingle").agg(F.count("*").alias("documents"))
    window = ["window", "n_words"]
    # Written, so that its size is known: it mostly fits a broadcast, and a shingle that
    # very many documents share then stays where it is.
    windows.join(rarity, "shingle", "left").groupBy(*window).agg(
        F.min(F.struct(F.coalesce("documents", F.lit(0)).alias("documents"), "shingle", "place")).alias("first"), F.count("*").alias("shingles")
    ).where("first.documents > 0").select(*window, "first.shingle", "first.place", "shingles").write.parquet(f"{folder}/rarest")
    rarest = spark.read.parquet(f"{folder}/rarest")
    candidates = found.join(rarest, "shingle").where("at >= place").select(
        "digest", (F.col("at") - F.col("place")).alias("start"), *window, "shingles"
    )
    wanted = candidates.join(windows, window).select("digest", "start", *window, "shingles", (F.col("start") + F.col("place")).alias("at"), "shingle")
    verified = (
        wanted.join(found, ["digest", "at", "shingle"]).groupBy("digest", "start", *window, "shingles").count()
        .where(F.col("count") == F.col("shingles"))
    )
    passages = verified.join(spark.read.parquet(f"{folder}/items"), "window").select("digest", F.col("start").alias("at"), "n_words", "item")
    return rows.select("key", "digest", F.size("words").alias("n_words")), passages


def contamination(docs: DataFrame, items: DataFrame, folder: str, size: int = 10, **columns: str) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit`` (words inside an occurrence
    of a window) and ``items``, the sorted keys of the items they come from."""
    rows, passages = find_passages(docs, items, folder, size, **columns)
    passages.write.parquet(f"{folder}/passages")
    passages = docs.sparkSession.read.parquet(f"{folder}/passages")
    hit = passages.select("digest", F.explode(F.sequence("at", F.col("at") + F.col("n_words") - 1)).alias("word")).distinct()
    hits = hit.groupBy("digest").agg(F.count("*").alias("n_hit"))
    items_hit = passages.groupBy("digest").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits.join(items_hit, "digest").write.parquet(f"{folder}/hits")
    found = rows.join(docs.sparkSession.read.parquet(f"{folder}/hits"), "digest", "left")
    return found.select("key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, folder: str, size: int = 10, text: str = "text", **columns: str) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    _, passages = find_passages(docs, items, folder, size, text=text, **columns)
    passages.select("digest").distinct().write.parquet(f"{folder}/digests")
    hit = docs.sparkSession.read.parquet(f"{folder}/digests")
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.md5(F.coalesce(F.col(text), F.lit(""))).alias("digest"))
    return own.join(hit, "digest", "left_anti").select("doc.*")
