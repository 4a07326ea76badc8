"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from caregraph.llm.bpe import encode, read_ranks
from caregraph.llm.exact_dedup import distinct_documents
from caregraph.llm.queries import TOXIC_FROM, ranks_file, toxicity_model, training_mix
from caregraph.llm.simhash import one_of_each_group
from caregraph.llm.toxicity import without_toxic
from caregraph.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the model learned from the labelled ones finds toxic."""
    return without_toxic(docs, toxicity_model(spark, source_dir), TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the largest id of each text."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar texts."""
    return one_of_each_group(docs, shingle=3, distance=3)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draws four fifths of the text, in bytes, by the weights of the training mix, no document twice."""
    return training_mix(docs, share=0.8, epochs=1).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode(docs, read_ranks(ranks_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("encoding", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
