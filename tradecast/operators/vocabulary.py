"""Vocabularies: the slot order of each categorical and token-list feature.

A vocabulary table has columns ``(feature string, value string, idx int)``:
one row per distinct value, numbered 0, 1, 2, ... per feature.  Values of
numeric features sort as numbers, tokens by the bytes of their text.

Learning a vocabulary is one distributed ``distinct`` (map-side partial
aggregation, so hot values cost one row per partition) followed by a
numbering window over the already-distinct values, partitioned by feature;
very large vocabularies are ranked across tasks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.functions.tokens import split_tokens
from tradecast.session import cut_lineage

VOCAB_COLUMNS = ["feature", "value", "idx"]

# Vocabularies travel to the driver as model parameters (encoder labels).
# Beyond this many entries a feature would not make a usable one-hot block.
MAX_VOCABULARY_ENTRIES = 5_000_000


# Up to this many distinct values a feature is numbered by one window task;
# larger vocabularies are ranked across tasks (see ``_ranked_across_tasks``).
WINDOW_NUMBERING_MAX = 1_000_000


def _numbered(distinct_values: DataFrame,
              window_max: int = WINDOW_NUMBERING_MAX) -> DataFrame:
    """Number each feature's distinct values 0, 1, 2, ... in sort order.

    The distinct values are checkpointed once, so sizing them does not repeat
    the pass over the log.
    """
    distinct_values = cut_lineage(distinct_values)
    largest = distinct_values.groupBy("feature").count().agg(F.max("count")).collect()[0][0]
    if largest is not None and largest > window_max:
        return _ranked_across_tasks(distinct_values)
    w = Window.partitionBy("feature").orderBy("sort_key", "value")
    return distinct_values.select(
        "feature", "value", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def _ranked_across_tasks(distinct_values: DataFrame) -> DataFrame:
    """Numbering of very large vocabularies without one task per feature.

    The values are range-partitioned and sorted by (feature, sort key,
    value) and checkpointed, so partition ids are stable; each partition's
    count per feature becomes an offset (a table of partitions × features),
    and a value's number is its offset plus its position in its partition.
    """
    order = ["feature", "sort_key", "value"]
    parts = max(1, distinct_values.sparkSession.sparkContext.defaultParallelism)
    ordered = cut_lineage(distinct_values.repartitionByRange(parts, *order)
                          .sortWithinPartitions(*order)
                          .withColumn("_pid", F.spark_partition_id()))
    counts = sorted((r["_pid"], r["feature"], r["n"]) for r in
                    ordered.groupBy("_pid", "feature").agg(F.count(F.lit(1)).alias("n"))
                    .collect())
    seen: dict[str, int] = {}
    offsets = []
    for pid, feature, n in counts:
        offsets.append((pid, feature, seen.get(feature, 0)))
        seen[feature] = seen.get(feature, 0) + n
    offs = distinct_values.sparkSession.createDataFrame(
        offsets, "_pid int, feature string, _off long")
    w = Window.partitionBy("_pid", "feature").orderBy("sort_key", "value")
    return (ordered.withColumn("_pos", F.row_number().over(w) - 1)
            .join(F.broadcast(offs), ["_pid", "feature"])
            .select("feature", "value", (F.col("_off") + F.col("_pos")).cast("int").alias("idx")))


def value_pairs(df: DataFrame, features: list[str]) -> DataFrame:
    """Unpivot one-hot features to (feature, value text, numeric sort key).

    NULL values are dropped; -1 is an ordinary value.
    """
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.col(f).cast("string").alias("value"),
                 F.col(f).cast("decimal(38,9)").alias("sort_key"))
        for f in features
    ])
    return (df.select(F.explode(pairs).alias("p")).select("p.*")
            .where(F.col("value").isNotNull()))


def token_pairs(df: DataFrame, features: list[str], distinct_per_row: bool = False,
                extra: list[str] | None = None) -> DataFrame:
    """Unpivot token-list features to (feature, value) with one row per token."""
    def toks(f):
        t = split_tokens(f)
        return F.array_distinct(t) if distinct_per_row else t
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), toks(f).alias("tokens")) for f in features
    ])
    keep = [F.col(c) for c in (extra or [])]
    return (df.select(*keep, F.explode(pairs).alias("p"))
            .where(F.col("p.tokens").isNotNull())
            .select(*keep, F.col("p.feature").alias("feature"),
                    F.explode("p.tokens").alias("value")))


def fit_vocabulary(df: DataFrame, features: list[str] = S.ONE_HOT_FEATURES,
                   window_max: int = WINDOW_NUMBERING_MAX) -> DataFrame:
    """Distinct non-NULL values per feature, ascending as numbers, numbered from 0."""
    distinct_values = value_pairs(df, features).distinct()
    return _numbered(distinct_values, window_max)


def fit_token_vocabulary(df: DataFrame, features: list[str] = S.TOKEN_FEATURES,
                         window_max: int = WINDOW_NUMBERING_MAX) -> DataFrame:
    """Distinct tokens per list feature, ascending by byte order, numbered from 0."""
    distinct_values = (token_pairs(df, features, distinct_per_row=True)
                       .distinct()
                       .withColumn("sort_key", F.lit(None).cast("decimal(38,9)")))
    return _numbered(distinct_values, window_max)


def fit_layout_vocabulary(df: DataFrame, layout: list[S.Block]) -> DataFrame:
    """All vocabularies a layout needs, fitted on ``df``."""
    one_hot = [c for k, c in layout if k == "onehot"]
    multi = [c for k, c in layout if k == "multihot"]
    parts = []
    if one_hot:
        parts.append(fit_vocabulary(df, one_hot))
    if multi:
        parts.append(fit_token_vocabulary(df, multi))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reuse_or_fit_vocabulary(saved: DataFrame, df: DataFrame,
                            layout: list[S.Block] = S.SPARSE_LAYOUT) -> DataFrame:
    """Saved vocabularies kept as they are; only missing features are learned.

    A saved feature is never extended, even when ``df`` holds new values.
    """
    wanted = S.vocabulary_features(layout)
    kept = (saved.where(F.col("feature").isin(*wanted))
            .select(*VOCAB_COLUMNS).distinct())
    present = {r["feature"] for r in kept.select("feature").distinct().collect()}
    missing = [(k, c) for k, c in layout if k in ("onehot", "multihot") and c not in present]
    if not missing:
        return kept
    return kept.unionByName(fit_layout_vocabulary(df, missing))


def vocabulary_lists(vocab: DataFrame) -> dict[str, list[str]]:
    """Collect a vocabulary table as {feature: values in slot order}.

    The vocabulary is a model parameter of bounded size; its size is checked
    before it is brought to the driver.
    """
    n = vocab.count()
    if n > MAX_VOCABULARY_ENTRIES:
        raise ValueError(f"vocabulary has {n} entries, more than {MAX_VOCABULARY_ENTRIES}")
    out: dict[str, list[tuple[int, str]]] = {}
    for r in vocab.select(*VOCAB_COLUMNS).collect():
        out.setdefault(r["feature"], []).append((r["idx"], r["value"]))
    result = {}
    for f, pairs in out.items():
        pairs.sort()
        idxs = [i for i, _ in pairs]
        if idxs != list(range(len(idxs))):
            raise ValueError(f"vocabulary of {f} is not numbered 0..n-1")
        result[f] = [v for _, v in pairs]
    return result


def vocabulary_table(spark, lists: dict[str, list[str]]) -> DataFrame:
    rows = [(f, v, i) for f, vals in lists.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "feature string, value string, idx int")


def find_unseen_values(score: DataFrame, vocab: DataFrame,
                       layout: list[S.Block] = S.SPARSE_LAYOUT) -> DataFrame:
    """(feature, value, rows) for scoring values and tokens the vocabulary lacks.

    Values are unpivoted (tokens once per row), anti-joined against the
    broadcast vocabulary, and only the unseen ones are counted.
    """
    one_hot = [c for k, c in layout if k == "onehot"]
    multi = [c for k, c in layout if k == "multihot"]
    parts = []
    if one_hot:
        parts.append(value_pairs(score, one_hot).select("feature", "value"))
    if multi:
        parts.append(token_pairs(score, multi, distinct_per_row=True))
    seen = parts[0]
    for p in parts[1:]:
        seen = seen.unionByName(p)
    keys = bounded_broadcast(vocab.select("feature", "value"))
    return (seen.join(keys, ["feature", "value"], "left_anti")
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")))


def approx_vocabulary_sizes(df: DataFrame, one_hot: list[str] = S.ONE_HOT_FEATURES,
                            tokens: list[str] = S.TOKEN_FEATURES,
                            rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """HyperLogLog++ estimate of each feature's distinct count.

    One pass, fixed-size sketches merged map-side; no distinct set is ever
    materialised.  With ``rsd`` 1% the estimate stays well inside 5%.
    Features whose estimate is at most ``exact_below`` are then counted
    exactly, since linear counting can still be off by one there.
    """
    vals = value_pairs(df, one_hot).select("feature", "value")
    toks = token_pairs(df, tokens)
    both = vals.unionByName(toks)
    approx = (both.groupBy("feature")
              .agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_size")))
    # Small vocabularies are cheap to count exactly: their distinct set is
    # tiny after the map-side partial aggregation.
    small = [r["feature"] for r in approx.where(F.col("approx_size") <= exact_below).collect()]
    if not small:
        return approx
    exact = (both.where(F.col("feature").isin(*small)).distinct()
             .groupBy("feature").agg(F.count(F.lit(1)).alias("exact_size")))
    return (approx.join(exact, "feature", "left")
            .select("feature", F.coalesce("exact_size", "approx_size").alias("approx_size")))


# Above this many rows a lookup table is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only after checking the table's row count."""
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small
