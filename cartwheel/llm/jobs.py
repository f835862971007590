"""Ready-made jobs over a folder of corpus tables.

Each takes a ``SparkSession`` and the folder holding ``documents`` (doc_id, text,
lang, source, n_chars), ``labels``, ``benchmark``, ``conversations`` and ``pages`` as
Parquet tables, works on whole
tables and whole texts, and returns a DataFrame.  Tables and files made on the way go
to the session's shared folder, see :mod:`cartwheel.workspace`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.alignment import align_tokens, link_counts, score_links, token_pair
from cartwheel.llm.conversations import conversation_turns, end_digests, prefix_nodes
from cartwheel.llm.decontaminate import contamination
from cartwheel.llm.exact import find_copies
from cartwheel.llm.maxent import score_texts
from cartwheel.llm.notices import find_notices
from cartwheel.llm.packing import pack
from cartwheel.llm.passages import remove_repeats
from cartwheel.llm.records import read_records, write_records
from cartwheel.llm.sharding import assign_shards
from cartwheel.llm.simhash import near_copies
from cartwheel.llm.tokens import default_tokenizer, piece_tokenizer
from cartwheel.llm.toxicity import Toxicity, toxicity, train
from cartwheel.llm.warc import read_archives, write_archives
from cartwheel.workspace import new_run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token records, and reports from the files where each
    document starts in the token stream, its length and the checksum of its ids."""
    folder = new_run_dir(spark, "records")
    write_records(documents(spark, data_dir), folder, default_tokenizer())
    return read_records(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 1024 tokens; one row per piece of a
    document, with the checksum of its ids."""
    return packed(documents(spark, data_dir)).drop("ids")


def packed(docs: DataFrame) -> DataFrame:
    """All pieces of ``docs`` in sequences of 1024 tokens: their places, and their ids as
    little-endian unsigned 32-bit integers."""
    pieces = pack(docs, new_run_dir(docs.sparkSession, "packing"), default_tokenizer())
    return pieces.select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    found = find_copies(documents(spark, data_dir), new_run_dir(spark, "copies"))
    return found.select(F.col("key").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


#: Probability from which a text counts as toxic.
TOXIC_FROM = 0.3


def held_out(remainder: int, of: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Toxicity:
    """The classifier, trained without the quarter of the labels kept for testing."""
    return train(docs, labels.where(~held_out(2, of=4)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = documents(spark, data_dir)
    model = toxicity_model(docs, labels(spark, data_dir))
    scored = docs.select("doc_id", held_out(2, of=4).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies: three-word
    shingles, linked at two differing bits or fewer."""
    found = near_copies(documents(spark, data_dir), new_run_dir(spark, "near-copies"), shingle=3, radius=2)
    return found.select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of ten-word passages of benchmark items."""
    found = contamination(documents(spark, data_dir), benchmark(spark, data_dir), new_run_dir(spark, "benchmark"), size=10)
    return found.select(
        F.col("key").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), "n_hit",
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


#: Notices whose exact places are counted.
COUNTED_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document: how often the main ones stand there word
    for word and where, and all labels, close spellings included.  The score is the
    share of right characters in the best match."""
    found = find_notices(documents(spark, data_dir))
    exact = F.filter("spans", lambda s: (s["errors"] == 0) & s["notice"].isin(*COUNTED_NOTICES))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    right = F.transform("spans", lambda s: F.greatest(F.lit(0.0), 1 - s["errors"] / F.length(s["notice"])))
    return found.withColumn("exact", exact).select(
        F.col("key").alias("doc_id"), "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform("exact", lambda s: s["first_word"])).alias("last_word"),
        joined(F.col("exact")).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"), "spans",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one of 64 shards that each document goes to, by its id; texts are not read."""
    names = [f"shard-{n:02}" for n in range(64)]
    return assign_shards(documents(spark, data_dir).select("doc_id"), names, ["doc_id"])


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are in passages of 35 words or more that stand
    elsewhere too, and the checksum of the text without them."""
    found = remove_repeats(documents(spark, data_dir), new_run_dir(spark, "passages"), window=35)
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, by word counts and by the language model, which both
    learn from four fifths of the documents."""
    scored = score_texts(documents(spark, data_dir), ~held_out(1, of=5), new_run_dir(spark, "language"))
    return scored.select(
        F.col("key").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Conversations (see :func:`conversation_turns`) in groups of twenty that open alike: the
    first 0 to 3 turns of each are replaced by those of the group's first conversation."""
    opening = F.coalesce((F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int"), F.lit(0))
    own = turns.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 20).alias("first_id"), "turns", opening.alias("opening"))
    firsts = turns.select(F.col("conv_id").alias("first_id"), F.slice("turns", 1, 3).alias("first_turns"))
    head = F.slice(F.coalesce("first_turns", F.array().cast(turns.schema["turns"].dataType)), F.lit(1), F.col("opening"))
    rest = F.slice("turns", F.col("opening") + 1, F.size("turns"))
    return own.join(firsts, "first_id", "left").select("conv_id", F.concat(head, rest).alias("turns"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every different beginning of the conversations: how many start with it, and how many
    words a training job saves by reading it once."""
    folder = new_run_dir(spark, "conversations")
    turns = conversation_turns(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    with_shared_openings(turns).write.parquet(f"{folder}/conversations")
    conversations = spark.read.parquet(f"{folder}/conversations")
    nodes = prefix_nodes(conversations, folder)
    return nodes.join(end_digests(conversations), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and reports from the archives what became of each."""
    folder = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary match in every document, and
    how usual those matches are in the corpus."""
    folder = new_run_dir(spark, "alignment")
    vocabularies = default_tokenizer(), piece_tokenizer()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_tokens(documents(spark, data_dir), *vocabularies)
    aligned.select(F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "links").write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/links")
    aligned = spark.read.parquet(f"{folder}/links")
    scored = score_links(aligned, link_counts(aligned), len(token_pair(*vocabularies).pieces_b))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
