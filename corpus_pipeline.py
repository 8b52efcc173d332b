"""Prepare a text corpus for training: from raw documents to token ids.

Each stage reads the documents that the stage before kept, and its result is stored
before the next begins, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm import bpe, decontaminate, personal_data, quality, simhash
from statpanel.llm.buffers import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, takes for junk."""
    model = quality.train_classifier(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.drop_low_quality(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mask_people(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    masked = personal_data.mask_personal_data(docs, personal_data.train_shapes(docs))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.when(F.col("text").isNotNull(), length).otherwise(F.col("n_chars")))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every text, with a digest of the text that they decode to."""
    return bpe.encode_documents(docs, bpe.read_vocabulary(), results=("token_ids", "decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_people),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
