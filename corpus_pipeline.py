"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables; it returns a frame that is stored before the next one
reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import mixing, packing, queries, secrets, simhash
from tessera.llm.frames import stored
from tessera.llm.tokens import tokenizer_file
from tessera.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that are less like good text than like all text."""
    return queries.good_documents(docs, read_table(spark, base, "labels")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints are close."""
    return simhash.without_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the texts."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeats and orders documents as the training run takes them."""
    return mixing.mix(docs, queries.MIX_WEIGHTS, queries.MIX_SCHEDULES)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Places the documents' token pieces in sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file(), queries.SEQUENCE_TOKENS, end_id=1)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality sampling", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents`` of ``base``, each stored before the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
