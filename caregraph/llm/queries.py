"""Corpus jobs: each applies one operator, with production settings, to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.llm.bpe import decode, encode, read_ranks
from caregraph.llm.chat import rendered_chats
from caregraph.llm.credentials import KINDS, find_secrets, fit_formats
from caregraph.llm.exact_dedup import duplicate_groups
from caregraph.llm.mixing import mixed
from caregraph.llm.pseudonyms import pseudonymise
from caregraph.llm.quality import fit_quality, score_quality
from caregraph.llm.repeats import repeated_passages
from caregraph.llm.simhash import near_groups
from caregraph.llm.tables import broadcast_if_small
from caregraph.llm.toxicity import fit_toxicity, score_toxicity

# A document counts as toxic from this score on.
TOXIC_FROM = 0.7
# A document counts as good from this score on.
GOOD_FROM = 0.7
# The training mix: sources of the web crawl, and the weights of each level of the tree (1 where none is given).
CRAWLED = ("src0",)
MIX_WEIGHTS = {"_domain": {"crawl": 1.0, "curated": 2.0}, "lang": {"en": 3.0}}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return duplicate_groups(table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    ranks = read_ranks(ranks_file())
    there_and_back = decode(encode(table(spark, source_dir, "documents"), ranks), ranks)
    return there_and_back.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out():
    """A third of the documents, by a checksum of the id: never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, source_dir: str):
    """The toxicity model learned from all labelled documents that are not held out."""
    labels = table(spark, source_dir, "labels").filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(table(spark, source_dir, "documents").select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score and the decision it leads to."""
    scores = score_toxicity(table(spark, source_dir, "documents"), toxicity_model(spark, source_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score and the decision it leads to; a quarter of the documents is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").filter(~held_out).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = fit_quality(docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash and its group of near duplicates: three-word shingles, at most three differing bits."""
    groups = near_groups(table(spark, source_dir, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def pseudonymised_documents(spark: SparkSession, source_dir: str, key: str = "not a secret: pass your own") -> DataFrame:
    """Every document's text with personal values replaced by pseudonyms under ``key``."""
    return pseudonymise(table(spark, source_dir, "documents"), key)


def training_mix(docs: DataFrame, share: float, epochs: int) -> DataFrame:
    """``docs`` mixed by domain, language and source, with the ``epoch`` of each row.

    Texts are measured in UTF-8 bytes, as some languages write no blanks between words.
    """
    domain = F.when(F.col("source").isin(*CRAWLED), "crawl").otherwise("curated")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return mixed(docs.withColumn("_domain", domain), ["_domain", "lang", "source"], MIX_WEIGHTS, share, epochs, seed=1, tokens=size)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a mix as large as the corpus, in which a source may be used up to four times."""
    return training_mix(table(spark, source_dir, "documents"), share=1.0, epochs=4).select("doc_id", "lang", "source", "epoch", "tokens")


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = table(spark, source_dir, "documents")
    found = find_secrets(docs, fit_formats(docs))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(shown(of(*KINDS)), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation that no longer one contains, as training text."""
    return rendered_chats(table(spark, source_dir, "conversations"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more from earlier ones."""
    found = repeated_passages(table(spark, source_dir, "documents"), length=50)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
