"""Entry points for search-query character codes and item-embedding math.

All of these are narrow projections (character work) or one join of pairs
to vectors; nothing is grouped.  The pair join probes both sides against the
vector table: broadcast when its row count is within the checked bound,
otherwise a shuffle join whose hot item is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast.functions import characters as C
from tradecast.functions.vectors import cosine, vector_norm
from tradecast.plans.outputs import RunFolder
from tradecast.sources.tables import read_table

QUERIES = "search_queries"


def accepted_queries(q: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) queries: accepted texts use only the alphabet."""
    ok = C.in_alphabet(F.col("query_text"))
    accepted = q.where(ok).select("query_id", "query_text")
    rejected = q.where(~ok | F.col("query_text").isNull()).select(
        "query_id", F.when(F.col("query_text").isNull(), F.lit("null text"))
        .otherwise(F.lit("character outside the alphabet")).alias("reason"))
    return accepted, rejected


_ACCEPTED_QUERIES_SQL = """
SELECT query_id, query_text FROM search_queries
WHERE query_text IS NOT NULL AND regexp_full_match(query_text, '[a-z ]*')
"""

ENCODE_CHARACTERS_SQL = f"""
SELECT query_id, CAST(list_transform(string_split(query_text, ''),
         lambda ch: strpos('abcdefghijklmnopqrstuvwxyz ', ch) - 1) AS INTEGER[]) AS codes
FROM ({_ACCEPTED_QUERIES_SQL}) q WHERE query_text <> ''
UNION ALL
SELECT query_id, CAST([] AS INTEGER[]) FROM ({_ACCEPTED_QUERIES_SQL}) q WHERE query_text = ''
"""

_CHARACTER_POSITIONS_SQL = f"""
SELECT query_id, CAST(pos - 1 AS INTEGER) AS pos,
       strpos('abcdefghijklmnopqrstuvwxyz ', substr(query_text, pos, 1)) - 1 AS code
FROM ({_ACCEPTED_QUERIES_SQL}) q, LATERAL (SELECT unnest(range(1, length(query_text) + 1)) AS pos) p
"""

ONE_HOT_CHARACTERS_SQL = f"""
SELECT query_id, pos, list_transform(range(27), lambda i: CASE WHEN i = code THEN 1.0 ELSE 0.0 END) AS vec
FROM ({_CHARACTER_POSITIONS_SQL}) c
"""

DECODE_ARGMAX_SQL = f"""
SELECT query_id, pos, CAST(code AS INTEGER) AS slot,
       substr('abcdefghijklmnopqrstuvwxyz ', code + 1, 1) AS symbol
FROM ({_CHARACTER_POSITIONS_SQL}) c
"""

CHARACTER_ROUNDTRIP_SQL = f"""
SELECT query_id, query_text AS decoded, true AS same FROM ({_ACCEPTED_QUERIES_SQL}) q
"""


def encode_characters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Character codes of every accepted query; rejected ids written aside."""
    accepted, rejected = accepted_queries(read_table(spark, folder, QUERIES))
    RunFolder(spark, "encode_characters").write(rejected, "rejected")
    return accepted.select("query_id", C.encode_characters("query_text").alias("codes"))


def character_vectors(q: DataFrame) -> DataFrame:
    """(query_id, pos, vec): one 27-wide indicator per character position."""
    accepted, _ = accepted_queries(q)
    codes = accepted.select("query_id", C.encode_characters("query_text").alias("codes"))
    return (codes.select("query_id", F.posexplode("codes").alias("pos", "code"))
            .select("query_id", F.col("pos").cast("int").alias("pos"),
                    C.one_hot_code("code").alias("vec")))


def one_hot_characters_job(spark: SparkSession, folder: str) -> DataFrame:
    return character_vectors(read_table(spark, folder, QUERIES))


def decode_vectors(vecs: DataFrame) -> DataFrame:
    """(query_id, pos, slot, symbol) of each indicator vector's first largest slot."""
    return vecs.select("query_id", "pos", C.argmax_slot("vec").alias("slot")) \
        .withColumn("symbol", C.decode_symbol("slot"))


def decode_argmax_job(spark: SparkSession, folder: str) -> DataFrame:
    return decode_vectors(character_vectors(read_table(spark, folder, QUERIES)))


def character_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode, decode and re-join each accepted query; ``same`` checks the text.

    The symbols are re-joined inside the row (sorted by position), so no
    regrouping is needed: encode and decode run as array transforms.
    """
    accepted, _ = accepted_queries(read_table(spark, folder, QUERIES))
    vecs = F.transform(C.encode_characters("query_text"), lambda code: C.one_hot_code(code))
    decoded = F.array_join(
        F.transform(vecs, lambda v: C.decode_symbol(C.argmax_slot(v))), "")
    return accepted.select("query_id", decoded.alias("decoded"), "query_text") \
        .select("query_id", "decoded", (F.col("decoded") == F.col("query_text")).alias("same"))


VECTOR_NORM_SQL = """
SELECT item_id, sqrt(list_sum(list_transform(vec, lambda x: x * x))) AS norm
FROM item_vectors WHERE vec IS NOT NULL AND len(vec) > 0
"""


def vector_norm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean length of each item embedding; NULL or empty vectors set aside."""
    v = read_table(spark, folder, "item_vectors")
    ok = F.col("vec").isNotNull() & (F.size("vec") > 0)
    RunFolder(spark, "vector_norm").write(
        v.where(~ok).select("item_id", F.lit("null or empty vector").alias("reason")),
        "rejected")
    return v.where(ok).select("item_id", vector_norm("vec").alias("norm"))


COSINE_SIMILARITY_SQL = """
SELECT p.pair_id, p.left_item_id, p.right_item_id,
  CASE WHEN list_sum(list_transform(l.vec, lambda x: x * x)) = 0
         OR list_sum(list_transform(r.vec, lambda x: x * x)) = 0 THEN NULL
       ELSE list_sum(list_transform(list_zip(l.vec, r.vec), lambda z: z[1] * z[2]))
            / (sqrt(list_sum(list_transform(l.vec, lambda x: x * x)))
               * sqrt(list_sum(list_transform(r.vec, lambda x: x * x)))) END AS cosine
FROM item_pairs p
JOIN item_vectors l ON l.item_id = p.left_item_id
JOIN item_vectors r ON r.item_id = p.right_item_id
WHERE l.vec IS NOT NULL AND r.vec IS NOT NULL AND len(l.vec) > 0 AND len(r.vec) > 0
  AND len(l.vec) = len(r.vec)
"""


def cosine_pairs(pairs: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored, rejected) pairs: cosine of the two items' vectors, or a reason.

    The vectors come from a stored table, so Spark knows their size in bytes and
    broadcasts them only below its own limit.
    """
    vecs = vectors.select("item_id", "vec")
    left = vecs.select(F.col("item_id").alias("left_item_id"), F.col("vec").alias("lv"))
    right = vecs.select(F.col("item_id").alias("right_item_id"), F.col("vec").alias("rv"))
    joined = (pairs.select("pair_id", "left_item_id", "right_item_id")
              .join(left, "left_item_id", "left").join(right, "right_item_id", "left"))
    reason = (F.when(F.col("lv").isNull() | F.col("rv").isNull(),
                     F.lit("missing or null vector"))
              .when((F.size("lv") == 0) | (F.size("rv") == 0), F.lit("empty vector"))
              .when(F.size("lv") != F.size("rv"), F.lit("length mismatch")))
    staged = joined.withColumn("reason", reason)
    scored = staged.where(F.col("reason").isNull()).select(
        "pair_id", "left_item_id", "right_item_id", cosine("lv", "rv").alias("cosine"))
    rejected = staged.where(F.col("reason").isNotNull()).select(
        "pair_id", "left_item_id", "right_item_id", "reason")
    return scored, rejected


def cosine_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of each listed pair; unusable pairs written aside."""
    scored, rejected = cosine_pairs(read_table(spark, folder, "item_pairs"),
                                    read_table(spark, folder, "item_vectors"))
    RunFolder(spark, "cosine_similarity").write(rejected, "rejected")
    return scored
