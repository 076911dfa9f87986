"""Entry points for vocabularies, encoders, layouts and scaling.

Each ``*_job(spark, folder)`` reads its tables from ``folder`` and returns a
DataFrame; ``_SQL`` constants state the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.operators import vocabulary as V
from tradecast.operators.filters import drop_missing, drop_missing_demographics
from tradecast.operators.layouts import (DENSE_WIDTH, UNSEEN_ERROR, UNSEEN_IGNORE,
                                         assemble_dense, dense_rows,
                                         dense_slot_exprs, layout_encoder, layout_rows,
                                         one_hot_fixed)
from tradecast.operators.scaling import (Moments, array_moments, min_max_scale,
                                         standardize_array, vector_moments)
from tradecast.operators.slots import encode_slots, with_scales
from tradecast.plans.dense import labeled_examples
from tradecast.plans.outputs import RunFolder
from tradecast.plans.sparse import RAW, fit_layout
from tradecast.sources.tables import read_table

TRAIN = "ad_train_log"
SCORE = "ad_score_log"


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRAIN)


# -------------------------------------------------------------- vocabularies

_ONE_HOT_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, CAST({c} AS HUGEINT) AS k "
    f"FROM ad_train_log WHERE {c} IS NOT NULL" for c in S.ONE_HOT_FEATURES)

FIT_VOCABULARY_SQL = f"""
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY k) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT feature, value, k FROM ({_ONE_HOT_UNION}) u) d
"""


def fit_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Slot order of the seven one-hot features, ascending as numbers."""
    return V.fit_vocabulary(_train(spark, folder))


FIT_TOKEN_VOCABULARY_SQL = """
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "C") - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT feature, value FROM (
  SELECT 'item_category_list' AS feature, unnest(string_split(item_category_list, ';')) AS value
  FROM ad_train_log WHERE item_category_list IS NOT NULL
  UNION ALL
  SELECT 'item_property_list' AS feature, unnest(string_split(item_property_list, ';')) AS value
  FROM ad_train_log WHERE item_property_list IS NOT NULL) u) d
"""


_SPARSE_VOCAB_SQL = f"""
SELECT * FROM ({FIT_VOCABULARY_SQL}) v
UNION ALL
SELECT * FROM ({FIT_TOKEN_VOCABULARY_SQL}) t WHERE feature = 'item_category_list'
"""

PERSIST_VOCABULARY_SQL = _SPARSE_VOCAB_SQL

REUSE_OR_FIT_VOCABULARY_SQL = f"""
WITH wanted(feature) AS (VALUES ('user_gender_id'), ('user_occupation_id'),
  ('user_age_level'), ('user_star_level'), ('item_brand_id'), ('item_city_id'),
  ('context_page_id'), ('item_category_list')),
kept AS (SELECT DISTINCT s.feature, s.value, s.idx FROM saved_vocabulary s
         JOIN wanted w ON s.feature = w.feature)
SELECT * FROM kept
UNION ALL
SELECT f.* FROM ({_SPARSE_VOCAB_SQL}) f
WHERE f.feature NOT IN (SELECT DISTINCT feature FROM kept)
"""

FIND_UNSEEN_VALUES_SQL = f"""
WITH vocab AS ({_SPARSE_VOCAB_SQL}),
vals AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM ad_score_log WHERE {c} IS NOT NULL" for c in S.ONE_HOT_FEATURES)}
  UNION ALL
  SELECT 'item_category_list', unnest(list_distinct(string_split(item_category_list, ';')))
  FROM ad_score_log WHERE item_category_list IS NOT NULL)
SELECT feature, value, count(*) AS rows FROM vals
WHERE NOT EXISTS (SELECT 1 FROM vocab WHERE vocab.feature = vals.feature AND vocab.value = vals.value)
GROUP BY feature, value
"""


def fit_token_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Slot order of the category and property tokens, by byte order."""
    return V.fit_token_vocabulary(_train(spark, folder))


def reuse_or_fit_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Saved vocabularies kept; the sparse layout's missing ones learned."""
    saved = read_table(spark, folder, "saved_vocabulary")
    return V.reuse_or_fit_vocabulary(saved, _train(spark, folder), S.SPARSE_LAYOUT)


def _sparse_vocabulary(log: DataFrame) -> DataFrame:
    return V.fit_layout_vocabulary(log, S.SPARSE_LAYOUT)


def persist_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sparse layout's vocabularies, written and read back."""
    vocab = _sparse_vocabulary(_train(spark, folder))
    return RunFolder(spark, "persist_vocabulary").write_and_read(vocab, "vocabulary")


def find_unseen_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring values and tokens the training vocabulary lacks, with row counts."""
    vocab = _sparse_vocabulary(_train(spark, folder)).cache()
    return V.find_unseen_values(read_table(spark, folder, SCORE), vocab, S.SPARSE_LAYOUT)


def approx_vocabulary_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counts per categorical feature."""
    return V.approx_vocabulary_sizes(_train(spark, folder))


# ------------------------------------------------------------------ encoders

def one_hot_fitted_long(train: DataFrame, score: DataFrame, strict: bool = False) -> DataFrame:
    """(instance_id, feature, idx) of each set one-hot slot of the scoring rows.

    The unpivoted values meet the vocabulary in a broadcast hash join; with
    ``strict`` an unseen value fails the job.
    """
    vocab = V.bounded_broadcast(V.fit_vocabulary(train, S.ONE_HOT_FEATURES).cache())
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"),
                               F.col(c).cast("string").alias("value"))
                      for c in S.ONE_HOT_FEATURES])
    vals = (score.select(S.ID, F.explode(pairs).alias("p"))
            .select(S.ID, "p.feature", "p.value").where(F.col("value").isNotNull()))
    if strict:
        joined = vals.join(vocab, ["feature", "value"], "left")
        checked = joined.withColumn("idx", F.when(F.col("idx").isNotNull(), F.col("idx"))
                                    .otherwise(F.raise_error(F.concat(
                                        F.lit("unseen value "), F.col("value"),
                                        F.lit(" in "), F.col("feature")))).cast("int"))
        return checked.select(S.ID, "feature", "idx")
    return vals.join(vocab, ["feature", "value"], "inner").select(S.ID, "feature", "idx")


ONE_HOT_FITTED_SQL = f"""
WITH vocab AS ({FIT_VOCABULARY_SQL}),
vals AS (
  {" UNION ALL ".join(f"SELECT instance_id, '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM ad_score_log WHERE {c} IS NOT NULL" for c in S.ONE_HOT_FEATURES)})
SELECT vals.instance_id, vals.feature, vocab.idx FROM vals
JOIN vocab ON vocab.feature = vals.feature AND vocab.value = vals.value
"""


def one_hot_fitted_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slots of the scoring log with vocabularies from the labelled log."""
    return one_hot_fitted_long(_train(spark, folder), read_table(spark, folder, SCORE))


def multi_hot_slots(log: DataFrame, feature: str, vocab: DataFrame | None = None,
                    unseen: str = UNSEEN_IGNORE) -> DataFrame:
    """(instance_id, slots): distinct vocabulary slots of each row's own tokens.

    The vocabulary is fitted on ``log`` unless one is given.  With ``unseen="error"`` a
    token that it lacks fails the job.
    """
    if vocab is None:
        vocab = V.fit_token_vocabulary(log, [feature])
    encoded = encode_slots(log, vocab, [("multihot", feature)], [S.ID], unseen)
    return encoded.select(S.ID, F.col("indices").alias("slots"))


def _multi_hot_sql(feature: str) -> str:
    return f"""
WITH vocab AS (SELECT value, idx FROM ({FIT_TOKEN_VOCABULARY_SQL}) t WHERE feature = '{feature}'),
rows AS (SELECT row_number() OVER () AS rid, instance_id, {feature} AS l FROM ad_train_log),
toks AS (SELECT rid, unnest(string_split(l, ';')) AS value FROM rows WHERE l IS NOT NULL),
slots AS (SELECT rid, list_sort(list_distinct(list(idx))) AS slots
          FROM toks JOIN vocab USING (value) GROUP BY rid)
SELECT instance_id, coalesce(slots, CAST([] AS INTEGER[])) AS slots
FROM rows LEFT JOIN slots USING (rid)
"""


MULTI_HOT_CATEGORIES_SQL = _multi_hot_sql("item_category_list")
MULTI_HOT_PROPERTIES_SQL = _multi_hot_sql("item_property_list")


def multi_hot_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Category slots of each labelled row."""
    return multi_hot_slots(_train(spark, folder), "item_category_list")


def multi_hot_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    """Property slots of each labelled row, with the property vocabulary."""
    return multi_hot_slots(_train(spark, folder), "item_property_list")


ONE_HOT_GENDER_SQL = """
SELECT instance_id, [CASE WHEN user_gender_id = 0 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_gender_id = 1 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_gender_id = 2 THEN 1.0 ELSE 0.0 END] AS gender_vec
FROM ad_train_log WHERE item_sales_level <> -1 AND user_gender_id <> -1
  AND user_age_level <> -1 AND user_occupation_id <> -1
"""

ONE_HOT_OCCUPATION_SQL = """
SELECT instance_id, [CASE WHEN user_occupation_id = 2002 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_occupation_id = 2003 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_occupation_id = 2004 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_occupation_id = 2005 THEN 1.0 ELSE 0.0 END] AS occupation_vec
FROM ad_train_log WHERE item_sales_level <> -1 AND user_gender_id <> -1
  AND user_age_level <> -1 AND user_occupation_id <> -1
"""


def one_hot_gender_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gender as three indicators; a value outside 0..2 fails the job."""
    rows = drop_missing(_train(spark, folder))
    return rows.select(S.ID, one_hot_fixed("user_gender_id", S.GENDER_DOMAIN, "gender_vec"))


def one_hot_occupation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation as four indicators; an id outside 2002..2005 fails the job."""
    rows = drop_missing(_train(spark, folder))
    return rows.select(S.ID, one_hot_fixed("user_occupation_id", S.OCCUPATION_DOMAIN,
                                           "occupation_vec"))


def one_hot_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation block then gender block, each over its observed values."""
    rows = drop_missing_demographics(_train(spark, folder))
    spec = fit_layout(rows, [("onehot", "user_occupation_id"), ("onehot", "user_gender_id")])
    enc = layout_encoder(spec, rows, unseen=UNSEEN_ERROR, output_col="v")
    return enc.transform(rows).select(S.ID, vector_to_array("v").alias("features"))


# ------------------------------------------------------------------ layouts

_DENSE_ROWS_SQL = """
SELECT * FROM ad_train_log
WHERE item_sales_level <> -1 AND user_gender_id <> -1 AND user_age_level <> -1
  AND user_occupation_id <> -1
  AND item_price_level IS NOT NULL AND item_collected_level IS NOT NULL
  AND item_pv_level IS NOT NULL AND user_star_level IS NOT NULL
  AND context_timestamp IS NOT NULL AND context_page_id IS NOT NULL
  AND shop_review_num_level IS NOT NULL AND shop_review_positive_rate IS NOT NULL
  AND shop_star_level IS NOT NULL AND shop_score_service IS NOT NULL
  AND shop_score_delivery IS NOT NULL AND shop_score_description IS NOT NULL
"""

_DENSE_ARRAY_SQL = """[CAST(item_price_level AS DOUBLE), item_sales_level, item_collected_level,
  item_pv_level, CASE WHEN user_gender_id = 0 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_gender_id = 1 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_gender_id = 2 THEN 1.0 ELSE 0.0 END, user_age_level,
  CASE WHEN user_occupation_id = 2002 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_occupation_id = 2003 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_occupation_id = 2004 THEN 1.0 ELSE 0.0 END,
  CASE WHEN user_occupation_id = 2005 THEN 1.0 ELSE 0.0 END,
  user_star_level, context_timestamp, context_page_id, shop_review_num_level,
  shop_review_positive_rate, shop_star_level, shop_score_service, shop_score_delivery,
  shop_score_description]"""

ASSEMBLE_DENSE_SQL = f"""
SELECT instance_id, CAST({_DENSE_ARRAY_SQL} AS DOUBLE[]) AS features FROM ({_DENSE_ROWS_SQL}) d
"""


def _standardize_sql(sd: str) -> str:
    return f"""
WITH raw AS (SELECT instance_id, row_number() OVER () AS rid,
               CAST({_DENSE_ARRAY_SQL} AS DOUBLE[]) AS f FROM ({_DENSE_ROWS_SQL}) d),
cells AS (SELECT rid, instance_id, unnest(range(1, 22)) AS j, unnest(f) AS x FROM raw),
m AS (SELECT j, avg(x) AS mu, {sd}(x) AS sd FROM cells GROUP BY j)
SELECT instance_id, list(CASE WHEN m.sd = 0 OR m.sd IS NULL THEN 0.0
                              ELSE (x - m.mu) / m.sd END ORDER BY cells.j) AS features
FROM cells JOIN m USING (j) GROUP BY rid, instance_id
"""


STANDARDIZE_SQL = _standardize_sql("stddev_samp")
STANDARDIZE_POPULATION_SQL = _standardize_sql("stddev_pop")


def _layout_sql_parts(layout: list[S.Block], where: str) -> tuple[str, str]:
    """(CTE text, width expression) of a layout over ad_train_log rows.

    The CTEs define ``rows`` (with a row id), one vocabulary per feature and
    ``pairs``: one (rid, slot, val) row per nonzero slot.
    """
    used = S.layout_columns(layout)
    cond = " AND ".join([f"{c} IS NOT NULL" for c in used] + ([where] if where else []))
    ctes = [f"rows AS (SELECT *, row_number() OVER () AS rid FROM ad_train_log WHERE {cond})"]
    sizes, pair_parts, offset_terms = [], [], []
    for i, (kind, c) in enumerate(layout):
        off = " + ".join(offset_terms) if offset_terms else "0"
        if kind == "onehot":
            ctes.append(
                f"v{i} AS (SELECT value, CAST(row_number() OVER (ORDER BY k) - 1 AS INTEGER) "
                f"AS idx FROM (SELECT DISTINCT CAST({c} AS VARCHAR) AS value, "
                f"CAST({c} AS HUGEINT) AS k FROM rows) d)")
            pair_parts.append(
                f"SELECT rid, CAST({off} + idx AS INTEGER) AS slot, 1.0 AS val FROM rows "
                f"JOIN v{i} ON v{i}.value = CAST(rows.{c} AS VARCHAR)")
            offset_terms.append(f"(SELECT count(*) FROM v{i})")
        elif kind == "multihot":
            ctes.append(
                f"t{i} AS (SELECT DISTINCT rid, unnest(string_split({c}, ';')) AS value FROM rows)")
            ctes.append(
                f"v{i} AS (SELECT value, CAST(row_number() OVER (ORDER BY value COLLATE \"C\") - 1 "
                f"AS INTEGER) AS idx FROM (SELECT DISTINCT value FROM t{i}) d)")
            pair_parts.append(
                f"SELECT rid, CAST({off} + idx AS INTEGER) AS slot, 1.0 AS val FROM t{i} "
                f"JOIN v{i} USING (value)")
            offset_terms.append(f"(SELECT count(*) FROM v{i})")
        else:
            pair_parts.append(
                f"SELECT rid, CAST({off} AS INTEGER) AS slot, CAST({c} AS DOUBLE) AS val "
                f"FROM rows WHERE {c} <> 0")
            offset_terms.append("1")
        sizes.append(kind)
    ctes.append("pairs AS (" + " UNION ALL ".join(pair_parts) + ")")
    width = " + ".join(offset_terms)
    return "WITH " + ",\n".join(ctes), width


def _slot_map_sql(layout: list[S.Block], where: str = "") -> str:
    """(slot, feature, value) of every slot of a layout, in slot order."""
    ctes, _ = _layout_sql_parts(layout, where)
    parts, offset_terms = [], []
    for i, (kind, c) in enumerate(layout):
        off = " + ".join(offset_terms) if offset_terms else "0"
        if kind == "number":
            parts.append(f"SELECT CAST({off} AS INTEGER) AS slot, '{c}' AS feature, "
                         f"CAST(NULL AS VARCHAR) AS value")
            offset_terms.append("1")
        else:
            parts.append(f"SELECT CAST({off} + idx AS INTEGER), '{c}', value FROM v{i}")
            offset_terms.append(f"(SELECT count(*) FROM v{i})")
    return ctes + "\n" + " UNION ALL ".join(parts)


def _assemble_sql(layout: list[S.Block], where: str = "") -> str:
    ctes, width = _layout_sql_parts(layout, where)
    return f"""{ctes}
SELECT rows.instance_id, CAST({width} AS INTEGER) AS width,
       coalesce(list(slot ORDER BY slot) FILTER (WHERE slot IS NOT NULL), CAST([] AS INTEGER[])) AS indices,
       coalesce(list(val ORDER BY slot) FILTER (WHERE slot IS NOT NULL), CAST([] AS DOUBLE[])) AS values
FROM rows LEFT JOIN pairs USING (rid) GROUP BY rows.rid, rows.instance_id
"""


_DEMOGRAPHICS = "user_gender_id <> -1 AND user_occupation_id <> -1"

ASSEMBLE_SPARSE_SQL = _assemble_sql(S.SPARSE_LAYOUT)
LAYOUT_SLOT_MAP_SQL = _slot_map_sql(S.SPARSE_LAYOUT)
ASSEMBLE_CATEGORICAL_SQL = _assemble_sql(S.CATEGORICAL_LAYOUT, _DEMOGRAPHICS)
ASSEMBLE_MIXED_SQL = _assemble_sql(S.MIXED_LAYOUT, _DEMOGRAPHICS)


def _scaled_sql(layout: list[S.Block]) -> str:
    ctes, width = _layout_sql_parts(layout, "")
    return f"""{ctes},
n AS (SELECT count(*) AS n FROM rows),
mu AS (SELECT slot, sum(val) / (SELECT n FROM n) AS mu, count(*) AS present
       FROM pairs GROUP BY slot),
sd AS (SELECT slot, sqrt((sum((val - mu.mu) * (val - mu.mu))
                          + ((SELECT n FROM n) - any_value(mu.present)) * any_value(mu.mu) ^ 2)
                         / (SELECT n FROM n)) AS sd
       FROM pairs JOIN mu USING (slot) GROUP BY slot),
scaled AS (SELECT rid, slot, CASE WHEN sd.sd > 0 THEN val / sd.sd ELSE val END AS val
           FROM pairs JOIN sd USING (slot))
SELECT rows.instance_id, CAST({width} AS INTEGER) AS width,
       coalesce(list(slot ORDER BY slot) FILTER (WHERE slot IS NOT NULL), CAST([] AS INTEGER[])) AS indices,
       coalesce(list(val ORDER BY slot) FILTER (WHERE slot IS NOT NULL), CAST([] AS DOUBLE[])) AS values
FROM rows LEFT JOIN scaled USING (rid) GROUP BY rows.rid, rows.instance_id
"""


SCALE_UNIT_VARIANCE_SQL = _scaled_sql(S.SPARSE_LAYOUT)


LABELED_EXAMPLES_SQL = f"""
WITH raw AS (SELECT instance_id, is_trade, row_number() OVER () AS rid,
               CAST({_DENSE_ARRAY_SQL} AS DOUBLE[]) AS f FROM ({_DENSE_ROWS_SQL}) d),
cells AS (SELECT rid, instance_id, is_trade, unnest(range(1, 22)) AS j, unnest(f) AS x FROM raw),
m AS (SELECT j, avg(x) AS mu, stddev_samp(x) AS sd FROM cells GROUP BY j)
SELECT instance_id, CAST(is_trade AS DOUBLE) AS label,
       list(CASE WHEN m.sd = 0 OR m.sd IS NULL THEN 0.0
                 ELSE (x - m.mu) / m.sd END ORDER BY cells.j) AS features
FROM cells JOIN m USING (j) GROUP BY rid, instance_id, is_trade
"""

_SCORE_DENSE_ROWS_SQL = _DENSE_ROWS_SQL.replace("ad_train_log", "ad_score_log")

PERSIST_SCALER_SQL = f"""
WITH train AS (SELECT unnest(range(1, 22)) AS j,
                      unnest(CAST({_DENSE_ARRAY_SQL} AS DOUBLE[])) AS x
               FROM ({_DENSE_ROWS_SQL}) d),
m AS (SELECT j, avg(x) AS mu, stddev_samp(x) AS sd FROM train GROUP BY j),
raw AS (SELECT instance_id, row_number() OVER () AS rid,
               CAST({_DENSE_ARRAY_SQL} AS DOUBLE[]) AS f FROM ({_SCORE_DENSE_ROWS_SQL}) d),
cells AS (SELECT rid, instance_id, unnest(range(1, 22)) AS j, unnest(f) AS x FROM raw)
SELECT instance_id, list(CASE WHEN m.sd = 0 OR m.sd IS NULL THEN 0.0
                              ELSE (x - m.mu) / m.sd END ORDER BY cells.j) AS features
FROM cells JOIN m USING (j) GROUP BY rid, instance_id
"""

ONE_HOT_COLUMNS_SQL = """
WITH rows AS (SELECT *, row_number() OVER () AS rid FROM ad_train_log
              WHERE user_gender_id <> -1 AND user_occupation_id <> -1),
occ AS (SELECT user_occupation_id AS v, row_number() OVER (ORDER BY user_occupation_id) - 1 AS i
        FROM (SELECT DISTINCT user_occupation_id FROM rows) d),
gen AS (SELECT user_gender_id AS v, row_number() OVER (ORDER BY user_gender_id) - 1 AS i
        FROM (SELECT DISTINCT user_gender_id FROM rows) d),
k AS (SELECT (SELECT count(*) FROM occ) AS no, (SELECT count(*) FROM gen) AS ng),
slots AS (SELECT rid, instance_id, occ.i AS a, k.no + gen.i AS b, k.no + k.ng AS w
          FROM rows JOIN occ ON occ.v = rows.user_occupation_id
          JOIN gen ON gen.v = rows.user_gender_id, k)
SELECT instance_id,
  CAST(list_transform(range(w), lambda s: CASE WHEN s = a OR s = b THEN 1.0 ELSE 0.0 END)
       AS DOUBLE[]) AS features
FROM slots
"""


def assemble_dense_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 21-slot dense vector of each filtered row."""
    return assemble_dense(_train(spark, folder))


def assemble_layout(log: DataFrame, layout: list[S.Block]) -> DataFrame:
    """(instance_id, width, indices, values) of a vocabulary layout."""
    rows = layout_rows(log, layout)
    return encode_slots(rows, V.fit_layout_vocabulary(rows, layout), layout, [S.ID], UNSEEN_ERROR)


def assemble_sparse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse layout: seven one-hot blocks, category multi-hot, eleven numbers."""
    return assemble_layout(_train(spark, folder), S.SPARSE_LAYOUT)


def assemble_categorical_job(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical-only layout over rows with known gender and occupation."""
    return assemble_layout(drop_missing_demographics(_train(spark, folder)),
                           S.CATEGORICAL_LAYOUT)


def assemble_mixed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed layout over rows with known gender and occupation."""
    return assemble_layout(drop_missing_demographics(_train(spark, folder)), S.MIXED_LAYOUT)


def layout_slot_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position, source column and category value of every sparse slot."""
    log = _train(spark, folder)
    spec = fit_layout(layout_rows(log, S.SPARSE_LAYOUT), S.SPARSE_LAYOUT)
    return spark.createDataFrame(spec.slot_names(), "slot int, feature string, value string")


def labeled_examples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense training table: standardized features and a double label, written out."""
    ex, _ = labeled_examples(_train(spark, folder))
    out = ex.select(S.ID, "label", "features")
    return RunFolder(spark, "labeled_examples").write_and_read(out, "examples")


# ------------------------------------------------------------------ scaling

def _moment_rows(spark: SparkSession, layout: str, m: Moments) -> DataFrame:
    return spark.createDataFrame(
        [(layout, i, a, b, c) for i, (a, b, c)
         in enumerate(zip(m.mean, m.sd_sample, m.sd_population))],
        "layout string, slot int, mean double, sd_sample double, sd_population double")


def feature_moments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-slot mean and sample / population deviations of both layouts."""
    log = _train(spark, folder)
    dense = array_moments(assemble_dense(log), "features", DENSE_WIDTH)
    rows = layout_rows(log, S.SPARSE_LAYOUT)
    spec = fit_layout(rows, S.SPARSE_LAYOUT)
    enc = layout_encoder(spec, rows, output_col=RAW)
    sparse = vector_moments(enc.transform(rows), RAW)
    return _moment_rows(spark, "dense", dense).unionByName(_moment_rows(spark, "sparse", sparse))


def _standardized(spark: SparkSession, folder: str, population: bool) -> DataFrame:
    raw = assemble_dense(_train(spark, folder))
    m = array_moments(raw, "features", DENSE_WIDTH)
    return raw.select(S.ID, standardize_array("features", m, population=population))


def standardize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense slots centred and divided by their sample deviation."""
    return _standardized(spark, folder, population=False)


def standardize_population_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense slots centred and divided by their population deviation."""
    return _standardized(spark, folder, population=True)


def scale_unit_variance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse slots divided by their population deviation; zeros stay zero."""
    rows = layout_rows(_train(spark, folder), S.SPARSE_LAYOUT)
    vocab, number_scales = with_scales(V.fit_layout_vocabulary(rows, S.SPARSE_LAYOUT), rows, S.SPARSE_LAYOUT)
    return encode_slots(rows, vocab, S.SPARSE_LAYOUT, [S.ID], UNSEEN_ERROR, number_scales)


MIN_MAX_SCALE_SQL = """
SELECT instance_id, item_price_level,
  CASE WHEN item_price_level IS NULL THEN NULL
       WHEN (SELECT max(item_price_level) - min(item_price_level) FROM ad_train_log) = 0 THEN 0.0
       ELSE (item_price_level - (SELECT min(item_price_level) FROM ad_train_log))::DOUBLE
            / (SELECT max(item_price_level) - min(item_price_level) FROM ad_train_log) END
  AS price_scaled
FROM ad_train_log
"""


def min_max_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Item price level rescaled to [0, 1] down the column."""
    log = _train(spark, folder)
    return min_max_scale(log, "item_price_level", "price_scaled",
                         [S.ID, "item_price_level"])


def persist_scaler_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense moments fitted on training rows, saved, reloaded and applied to
    the filtered scoring rows."""
    train = assemble_dense(_train(spark, folder))
    m = array_moments(train, "features", DENSE_WIDTH)
    run = RunFolder(spark, "persist_scaler")
    m.save(spark, run.child("scaler"))
    loaded = Moments.load(spark, run.child("scaler"))
    score = read_table(spark, folder, SCORE)
    rows = dense_rows(score)
    raw = rows.select(S.ID, F.array(*[e for _, e in dense_slot_exprs()]).alias("features"))
    return raw.select(S.ID, standardize_array("features", loaded))


