"""From raw documents to mixed, encoded training text.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes what a stage returns to the
session's shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casaml.llm.near_dedup import keep_one_of_each
from casaml.llm.passage_dedup import remove_repeated_passages
from casaml.llm.piece_transducer import encode_documents
from casaml.llm.quality_rules import keep_good_documents
from casaml.llm.source_mixing import mix_sources
from casaml.llm.storage import stored
from casaml.llm.trie import model_path


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of the texts that an earlier document has. Texts without any stay as they are."""
    return remove_repeated_passages(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out so that the sources keep their target weights for as long as each has documents left."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the texts' SentencePiece ids."""
    return encode_documents(docs, model_path())


STAGES = [
    ("quality rules", reject_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
