"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written as Parquet and
read again as the next stage's documents.  All but the last return the columns of ``documents``;
the result's ``position`` is a row's training time, so sorting by ``position`` and ``doc_id`` gives the
training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm import bpe, exact_dedup, mixing, near_dedup, quality
from scanledger.llm.common import read, staged
from scanledger.session import fresh_folder

PIPELINE_BLOCK_CHARS = 4_000_000
#: The column that hands training times from the source mix to the encoder.
TRAINING_TIME = "_training_time"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, read(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    index = exact_dedup.DigestIndex(spark, fresh_folder(spark, "digest-index"))
    index.add(docs, "documents")
    return exact_dedup.survivors(docs, index, "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = staged(near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents in training order, each as often as the mix uses it."""
    return mixing.training_order(mixing.mix(docs), TRAINING_TIME)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all texts with counts, digests and positions.

    Blocks are small, as executors still hold memory of earlier stages.
    """
    return bpe.digest_tokens(docs, block_chars=PIPELINE_BLOCK_CHARS, keep=("position", "ids"), position=TRAINING_TIME)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
