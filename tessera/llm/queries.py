"""The corpus operators applied to whole tables, with production settings.

Each function takes the session and the folder of the tables and returns the
operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, packing, secrets, simhash, token_store
from tessera.llm.hard_negatives import hard_negatives
from tessera.llm.neighbours import near_duplicate_vectors
from tessera.llm.piece_counts import piece_counts
from tessera.llm.quality_rules import judge
from tessera.llm.repeats import remove_repeats
from tessera.llm.resampling import resample
from tessera.llm.target_sampling import sample_like
from tessera.llm.telling_words import telling_words
from tessera.llm.tokens import tokenizer_file
from tessera.llm.top_products import top_products
from tessera.llm.vectors import usable
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 4096
#: Weights of the sources in turn, and the course of each over the run: broad sources fade, narrow ones grow.
MIX_WEIGHTS = (5, 2, 1)
MIX_SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
#: Most labelled documents that serve as the example of good text.
TARGET_ROWS = 20_000
SHINGLE_WORDS = 4
MAX_BITS = 4


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Places of all documents' token pieces in training sequences of 4096 tokens."""
    docs = read_table(spark, base, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS, end_id=1)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    path = new_work_dir(spark, "token-store")
    token_store.write_store(read_table(spark, base, "documents"), path, tokenizer_file(), end_id=2)
    return token_store.read_store(spark, path)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document a training run takes when it mixes all sources, in the order of the run."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    planned = mixing.plan_mix(docs, MIX_WEIGHTS, MIX_SCHEDULES, share=1.5, max_repeats=2.0)
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.get("positions", F.lit(0)).alias("first_position"),
    ).orderBy(F.coalesce("first_position", F.lit(2.0)), F.xxhash64("doc_id"))


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those of known shape, and the places of all."""
    found = secrets.find_secrets(read_table(spark, base, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS],
        F.sha2(secrets.described(known), 256).alias("base_sha256"),
        secrets.described(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint of four-word shingles and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, base, "documents"), SHINGLE_WORDS, MAX_BITS)


def nearest_by_product(spark: SparkSession, base: str) -> DataFrame:
    """The 20 largest whole-number inner products of every twentieth embedding with all others."""
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    usable_ones = read_table(spark, base, "embeddings").where(usable("embedding"))
    found = top_products(usable_ones.select(F.col("vec_id").alias("id"), scaled.alias("vector")), "id % 20 = 0", k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long"))


def piece_counts_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Number of words and of greedy word pieces of every document."""
    return piece_counts(read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` drawn for their likeness to documents labelled good and not toxic.

    The share drawn is that of such documents among the labels; without labels
    all documents stay.  At most TARGET_ROWS labelled documents, chosen by hash,
    are the example, and as many toxic ones show which words give toxic text
    away; the model of all text counts every document.
    """
    toxic = F.max(F.coalesce("toxic", F.lit(0))) == 1
    labels = labels.groupBy(F.col("doc_id").alias("_label_id")).agg(toxic.alias("_toxic"), (F.min("quality") == 1).alias("_good"))
    rate = lambda condition: F.avg(F.expr(condition).cast("double"))
    share, toxic_share = labels.agg(rate("_good and not _toxic"), rate("_toxic")).first()
    sample = lambda condition: labels.where(condition).select("_label_id", "_toxic").orderBy(F.xxhash64("_label_id")).limit(TARGET_ROWS)
    examples = sample("_good and not _toxic").union(sample("_toxic"))
    marked = docs.join(F.broadcast(examples), F.col("doc_id") == F.col("_label_id"), "left")
    words = telling_words(marked.where("_toxic is not null").withColumnRenamed("_toxic", "of_kind"), toxic_share or 0.0)
    drawn = resample(marked, "not _toxic", 1.0 if share is None else share, against=words.most_telling)
    return drawn.drop("_label_id", "_toxic")


def sampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents that quality sampling keeps, with their importance."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return good_documents(docs, read_table(spark, base, "labels")).drop("text")


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's near duplicates by cosine: how many, their group, and whether it is the one to keep."""
    vectors = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = near_duplicate_vectors(vectors, least=0.9).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur elsewhere too.

    ``text`` is what stays, to be read on; ``kept_sha256`` is of the exact bytes.
    They differ only where a cut goes through a character: its rest is replaced by U+FFFD.
    """
    left = remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"), window=400)
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return left.select(
        "doc_id",
        (F.length("kept") + lost).alias("n_bytes"),
        lost.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Every document's likeness to the benchmark texts by word runs, and the rank of the five percent drawn."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    drawn = sample_like(docs, read_table(spark, base, "benchmark"), percent=5)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's figures and whether the quality rules keep it.

    At most TARGET_ROWS documents labelled good and not toxic, chosen by hash,
    are the trusted ones.
    """
    good = read_table(spark, base, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    trusted = good.select(F.col("doc_id").alias("_label_id")).distinct().orderBy(F.xxhash64("_label_id")).limit(TARGET_ROWS)
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    marked = docs.join(F.broadcast(trusted), F.col("doc_id") == F.col("_label_id"), "left")
    return judge(marked, "_label_id is not null").drop("_label_id")


def negatives_of_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh one counts as of the label after its own."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, "id % 50 = 0", positives=5, negatives=3, window=(50, 95), scale=256)
