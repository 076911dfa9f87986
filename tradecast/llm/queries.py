"""The corpus operators over the stored tables, each as a function of (session, folder).

Each applies one operator with production settings to its whole table and
returns one row for every row of that table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast.llm.decontamination import find_passages, hit_words, is_contaminated
from tradecast.llm.exact_dedup import exact_groups
from tradecast.llm.hard_negatives import mine_hard_negatives
from tradecast.llm.html_text import extract_text
from tradecast.llm.labelled import fold, labelled_sample
from tradecast.llm.language_model import score_texts
from tradecast.llm.line_dedup import drop_repeated_lines
from tradecast.llm.ngram_join import near_duplicates
from tradecast.llm.quality import fit_quality, score_quality
from tradecast.llm.secrets import find_secrets
from tradecast.llm.subwords import encode_and_decode
from tradecast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tradecast.llm.url_rules import judge_urls
from tradecast.llm.whitening import whitened_components
from tradecast.sources.tables import table_path

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

BASIC_SECRETS = ("assign", "access", "hex")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    judged = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are equal up to white space; the smallest id stays."""
    groups = exact_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate secrets in every document.

    ``base_sha256`` is a digest of the spans of the three basic kinds, ``spans``
    lists those of all kinds, both as ``kind:start:end`` joined by commas.
    """
    found = find_secrets(_table(spark, folder, "documents"))
    basic = F.filter("spans", lambda s: s["kind"].isin(*BASIC_SECRETS))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASIC_SECRETS]
    return found.select("doc_id", *counts, F.sha2(listed(basic).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The production toxicity model: learned from at most 10,000 labelled documents of each class."""
    sample = labelled_sample(_table(spark, folder, "documents").select("doc_id", "text"),
                             _table(spark, folder, "labels"), "toxic", fold("doc_id", 3) != 1, 10_000)
    return fit_toxicity(sample)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a third of the ids is never learned from."""
    scored = score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with rules learned from at most 10,000 labelled ones of each class."""
    documents = _table(spark, folder, "documents")
    sample = labelled_sample(documents.select("doc_id", "text"), _table(spark, folder, "labels"),
                             "quality", fold("doc_id", 5) != 0, 10_000)
    scored = score_quality(documents, fit_quality(sample))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    # The url travels as part of the id, so that no join is needed.
    found = extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and of which items."""
    found = find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def tokenizer_definition() -> str:
    """The production tokenizer's JSON text, from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into subword ids and decode it again, as digests."""
    coded = encode_and_decode(_table(spark, folder, "documents"), tokenizer_definition())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def score_document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model; a seventh of the ids is never learned from."""
    scored = score_texts(_table(spark, folder, "documents"), fold("doc_id", 7) != 2)
    return scored.withColumn("held_out", fold("doc_id", 7) == 2)


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class, class size and number of similar documents of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def drop_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop long lines that five or more documents share, but for the newest of them."""
    left = drop_repeated_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding.

    ``deviation`` is NULL where its value doesn't fit a 64-bit number;
    ``exact_deviation`` always holds it.
    """
    found = whitened_components(_table(spark, folder, "embeddings"))
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
                        "whitened", "explained", "identity_error", F.col("deviation").alias("exact_deviation"))


def mine_embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every 50th embedding; every seventh embedding gets the next label, as label noise."""
    rows = _table(spark, folder, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", noisy), F.col("vec_id") % 50 == 0)
