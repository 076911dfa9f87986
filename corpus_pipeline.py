"""From raw documents to training tokens, in stages that each write a table.

Toxic documents go first, then exact copies, near copies and documents that contain
benchmark passages; what is left is encoded into subword ids.  Every stage works on
all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradecast.llm import queries
from tradecast.llm.decontamination import drop_contaminated
from tradecast.llm.exact_dedup import drop_copies
from tradecast.llm.ngram_join import drop_near_duplicates
from tradecast.llm.subwords import encode_and_decode
from tradecast.llm.toxicity import drop_toxic
from tradecast.plans.outputs import RunFolder
from tradecast.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, doesn't reject."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't contaminated by the folder's benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The subword ids of every document, and the text that they decode to."""
    return encode_and_decode(docs, queries.tokenizer_definition())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each writes its table to a new shared folder."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), RunFolder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = folder.write_and_read(stage(spark, docs, sf_dir), name)
    return docs
