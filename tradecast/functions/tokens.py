"""Token-list expressions over ';'-joined list columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast.schema import ID, TOKEN_SEPARATOR


def split_tokens(col: Column | str, sep: str = TOKEN_SEPARATOR) -> Column:
    """Split a list column at every separator: untrimmed, empty tokens kept.

    A NULL list stays NULL.  The separator is matched literally.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, _literal_pattern(sep), -1)


def _literal_pattern(sep: str) -> str:
    specials = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in sep)


def explode_token_list(df: DataFrame, features: list[str], id_col: str = ID,
                       sep: str = TOKEN_SEPARATOR) -> DataFrame:
    """One row per token: (id, feature, pos, token), repeats and empties kept.

    One narrow pass: the feature columns are unpivoted into an array of
    (feature, list) pairs and exploded twice; no shuffle.
    """
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), split_tokens(f, sep).alias("tokens"))
        for f in features
    ])
    return (
        df.select(F.col(id_col), F.explode(pairs).alias("p"))
        .where(F.col("p.tokens").isNotNull())
        .select(id_col, F.col("p.feature").alias("feature"),
                F.posexplode("p.tokens").alias("pos", "token"))
        .select(id_col, "feature", F.col("pos").cast("int").alias("pos"), "token")
    )
