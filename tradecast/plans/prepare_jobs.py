"""Entry points for reading, cleaning and storing the log.

Each ``*_job(spark, folder)`` reads the tables it needs from ``folder`` and
returns the job's result as a DataFrame.  Side outputs (quarantined lines,
written tables, store snapshots) go to a fresh run folder under the shared
work root.  Constants ending in ``_SQL`` state the same result in plain SQL
over tables named as in the folder; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.functions.hashing import md5_row_key
from tradecast.functions.tokens import explode_token_list
from tradecast.operators import filters
from tradecast.operators.splits import sample_rows
from tradecast.plans.outputs import RunFolder
from tradecast.sources import keyed_store as store
from tradecast.sources import text_log
from tradecast.sources.tables import read_table

TRAIN = "ad_train_log"
SCORE = "ad_score_log"
LINES = "ad_raw_lines"
CELLS = "ad_cells"

_LOG_COLS_SQL = ", ".join(S.LOG_COLUMNS)


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRAIN)


# ------------------------------------------------------------------ filters

DROP_MISSING_SQL = f"""
SELECT {_LOG_COLS_SQL} FROM ad_train_log
WHERE item_sales_level <> -1 AND user_gender_id <> -1
  AND user_age_level <> -1 AND user_occupation_id <> -1
"""


def drop_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows usable by the dense job: sales level, gender, age, occupation known."""
    return filters.drop_missing(_train(spark, folder)).select(*S.LOG_COLUMNS)


DROP_MISSING_DEMOGRAPHICS_SQL = f"""
SELECT {_LOG_COLS_SQL} FROM ad_train_log
WHERE user_gender_id <> -1 AND user_occupation_id <> -1
"""


def drop_missing_demographics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with known gender and occupation (the draft layouts' filter)."""
    return filters.drop_missing_demographics(_train(spark, folder)).select(*S.LOG_COLUMNS)


SELECT_MODEL_COLUMNS_SQL = f"""
SELECT instance_id, {", ".join(S.DENSE_INPUTS)}, is_trade FROM ad_train_log
"""


def select_model_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The id, the 16 dense-model inputs and the label."""
    return filters.select_model_columns(_train(spark, folder))


SPLIT_FEATURES_LABEL_SQL = "SELECT instance_id, is_trade FROM ad_train_log"


def split_features_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label table returned; the 26-column feature table is written beside it."""
    features, labels = filters.split_features_label(_train(spark, folder))
    RunFolder(spark, "split_features_label").write(features, "features")
    return labels


ATTACH_LABELS_SQL = """
SELECT instance_id, is_trade AS label FROM ad_train_log
WHERE user_gender_id <> -1 AND user_occupation_id <> -1
"""


def attach_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each demographically filtered row with its own record's label."""
    return filters.attach_labels(filters.drop_missing_demographics(_train(spark, folder)))


QUARANTINE_DENSE_ROWS_SQL = """
SELECT instance_id, reason FROM (
  SELECT instance_id, CASE
    WHEN item_sales_level IS NULL OR item_sales_level = -1 OR user_gender_id IS NULL
      OR user_gender_id = -1 OR user_age_level IS NULL OR user_age_level = -1
      OR user_occupation_id IS NULL OR user_occupation_id = -1 THEN 'missing'
    WHEN user_gender_id NOT IN (0, 1, 2) THEN 'bad_gender'
    WHEN user_occupation_id NOT IN (2002, 2003, 2004, 2005) THEN 'bad_occupation'
    WHEN item_price_level IS NULL OR item_collected_level IS NULL OR item_pv_level IS NULL
      OR user_star_level IS NULL OR context_timestamp IS NULL OR context_page_id IS NULL
      OR shop_review_num_level IS NULL OR shop_review_positive_rate IS NULL
      OR shop_star_level IS NULL OR shop_score_service IS NULL
      OR shop_score_delivery IS NULL OR shop_score_description IS NULL THEN 'null_feature'
  END AS reason FROM ad_train_log) t
WHERE reason IS NOT NULL
"""


def quarantine_dense_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the dense job cannot use, with the first rule each breaks.

    The quarantine is also written to its own table.
    """
    out = filters.quarantine_dense_rows(_train(spark, folder))
    return RunFolder(spark, "quarantine_dense_rows").write_and_read(out, "quarantine")


LATEST_RECORD_PER_INSTANCE_SQL = f"""
SELECT {_LOG_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY context_timestamp DESC,
    concat_ws(' ', {", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in S.LOG_COLUMNS)})
    COLLATE "C" DESC) AS rn
  FROM ad_train_log) t WHERE rn = 1
"""


def latest_record_per_instance_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per instance id (resends and corrections collapsed)."""
    return filters.latest_record_per_instance(_train(spark, folder))


def sample_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """A 1% Bernoulli sample of the labelled log, reproducible from its seed.

    The sample is also written as space-separated text files, each with a header.
    """
    sample = sample_rows(_train(spark, folder), S.LOG_COLUMNS, 0.01, "sample-log")
    run = RunFolder(spark, "sample_log")
    sample = run.write_and_read(sample, "sample")
    (sample.select(S.LOG_COLUMNS).write.option("sep", " ").option("header", True).option("emptyValue", "")
     .csv(run.child("sample_text")))
    return sample


# ------------------------------------------------------------ keys and tokens

MD5_ROW_KEY_SQL = """
SELECT DISTINCT instance_id, md5(CAST(instance_id AS VARCHAR)) AS row_key FROM ad_train_log
"""


def md5_row_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store row key of each distinct instance id."""
    return (_train(spark, folder).select(S.ID).distinct()
            .select(S.ID, md5_row_key(S.ID).alias("row_key")))


EXPLODE_TOKEN_LIST_SQL = """
SELECT instance_id, feature, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT instance_id, 'item_category_list' AS feature,
         unnest(generate_series(1, len(string_split(item_category_list, ';')))) AS pos,
         unnest(string_split(item_category_list, ';')) AS token
  FROM ad_train_log WHERE item_category_list IS NOT NULL
  UNION ALL
  SELECT instance_id, 'item_property_list' AS feature,
         unnest(generate_series(1, len(string_split(item_property_list, ';')))) AS pos,
         unnest(string_split(item_property_list, ';')) AS token
  FROM ad_train_log WHERE item_property_list IS NOT NULL) t
"""


def explode_token_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per category or property token, untrimmed, empties kept."""
    return explode_token_list(_train(spark, folder), S.TOKEN_FEATURES)


# ------------------------------------------------------------------ text lines

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


_SPLIT_LINES_SQL = """
SELECT file_name, line_no, received_at,
       string_split(regexp_replace(line, '\\r$', ''), ' ') AS f
FROM ad_raw_lines
"""

PARSE_LOG_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS id,
  {", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(S.LOG_COLUMNS))}
FROM ({_SPLIT_LINES_SQL}) s
WHERE f[1] <> 'instance_id' AND len(f) >= 27
"""

_NUMBER_PATTERN = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
_SPACES = "' \t\n\r\f\v'"


def _number(col: str) -> str:
    """SQL test that a text field is a number once surrounding spaces are trimmed."""
    return f"regexp_full_match(trim({col}, {_SPACES}), '{_NUMBER_PATTERN}')"


CAST_NUMERIC_SQL = f"""
SELECT file_name, line_no, CAST(instance_id AS BIGINT) AS instance_id,
  {", ".join(f"CAST(trim({c}, {_SPACES}) AS DOUBLE) AS {c}" for c in S.NUMERIC_TEXT_FIELDS)}
FROM ({PARSE_LOG_LINES_SQL}) p
WHERE TRY_CAST(instance_id AS BIGINT) IS NOT NULL
  AND {" AND ".join(f"coalesce({_number(c)}, false)" for c in S.NUMERIC_TEXT_FIELDS)}
"""


def parse_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines split into 27 text fields plus ``id``; short lines quarantined."""
    accepted, rejected = text_log.parse_log_lines(_lines(spark, folder))
    RunFolder(spark, "parse_log_lines").write(rejected, "rejected")
    return accepted


def _typed_field_sql(name: str, dtype) -> tuple[str, str]:
    """(typed value, ok test) of one text field ``t_<name>`` in SQL."""
    t = f"t_{name}"
    empty = f"({t} IS NULL OR {t} = '')"
    if dtype.typeName() in ("integer", "long"):
        sql_type = "INTEGER" if dtype.typeName() == "integer" else "BIGINT"
        value = (f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') "
                 f"THEN TRY_CAST({t} AS {sql_type}) END")
    elif dtype.typeName() == "double":
        value = (f"CASE WHEN regexp_full_match({t}, "
                 f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                 f"THEN TRY_CAST({t} AS DOUBLE) END")
    else:
        value = t
    return (f"CASE WHEN {empty} THEN NULL ELSE {value} END AS {name}",
            f"({empty} OR ({value}) IS NOT NULL)")


def _read_ad_log_sql() -> str:
    names = ", ".join(f"'{c}'" for c in S.LOG_COLUMNS)
    texts = ", ".join(f"f[list_position(h, '{c}')] AS t_{c}" for c in S.LOG_COLUMNS)
    typed = [_typed_field_sql(n, t) for n, t in S.LOG_FIELDS]
    return f"""
WITH clean AS (SELECT file_name, line_no,
                      string_split(regexp_replace(line, '[ \r]+$', ''), ' ') AS f
               FROM ad_raw_lines),
hdr AS (SELECT file_name, any_value(f) AS h FROM clean
        WHERE line_no = 1 AND f[1] = 'instance_id' GROUP BY file_name),
body AS (SELECT c.file_name, c.line_no, c.f, coalesce(hdr.h, [{names}]) AS h
         FROM clean c LEFT JOIN hdr USING (file_name) WHERE c.f[1] <> 'instance_id'),
fields AS (SELECT file_name, line_no, len(f) AS nf, {texts} FROM body)
SELECT file_name, line_no, {", ".join(v for v, _ in typed)}
FROM fields
WHERE nf = {len(S.LOG_COLUMNS)} AND {" AND ".join(ok for _, ok in typed)}
"""


READ_AD_LOG_SQL = _read_ad_log_sql()


def read_ad_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of the delivered lines; malformed lines quarantined."""
    accepted, rejected = text_log.read_ad_log(_lines(spark, folder))
    RunFolder(spark, "read_ad_log").write(rejected, "rejected")
    return accepted


def cast_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records with the 15 numeric fields as doubles; others quarantined."""
    parsed, _ = text_log.parse_log_lines(_lines(spark, folder))
    accepted, rejected = text_log.cast_numeric(parsed)
    RunFolder(spark, "cast_numeric").write(rejected, "rejected")
    return accepted


def _cells_from(records: str, id_text: str, version: str, text_of) -> str:
    """SQL unpivot of records into their 28 cells in family 'info'."""
    pairs = [f"('id', {id_text})"] + [
        f"('{S.STORE_QUALIFIERS[c]}', {text_of(c)})" for c in S.LOG_COLUMNS]
    return f"""
SELECT md5({id_text}) AS row_key, 'info' AS family, q.qualifier, q.value,
       CAST({version} AS BIGINT) AS version
FROM {records} r, LATERAL (VALUES {", ".join(pairs)}) q(qualifier, value)
"""


def _upsert_sql(new_cells: str) -> str:
    return f"""
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, is_new DESC) AS rn
  FROM (SELECT row_key, family, qualifier, value, version, 0 AS is_new FROM ad_cells
        UNION ALL
        SELECT row_key, family, qualifier, value, version, 1 AS is_new FROM ({new_cells}) n) b
) t WHERE rn = 1
"""


WRITE_KEYED_CELLS_SQL = _upsert_sql(_cells_from(
    f"({LATEST_RECORD_PER_INSTANCE_SQL})", "CAST(r.instance_id AS VARCHAR)",
    "r.context_timestamp * 1000", lambda c: f"CAST(r.{c} AS VARCHAR)"))

_LATEST_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY md5(id)
      ORDER BY epoch_us(received_at) // 1000 DESC, file_name COLLATE "C" DESC, line_no DESC) AS rn
  FROM (SELECT file_name, line_no, received_at, f[1] AS id,
          {", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(S.LOG_COLUMNS))}
        FROM ({_SPLIT_LINES_SQL}) s
        WHERE f[1] <> 'instance_id' AND len(f) >= 27) p) t
WHERE rn = 1
"""

INGEST_LOG_LINES_SQL = _upsert_sql(_cells_from(
    f"({_LATEST_LINES_SQL})", "r.id", "epoch_us(r.received_at) // 1000", lambda c: f"r.{c}"))


# ------------------------------------------------------------------ the store

def write_keyed_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the typed log into the keyed store; returns all its cells."""
    stored = store.KeyedStore.over(read_table(spark, folder, CELLS))
    new = store.typed_log_to_records(_train(spark, folder))
    upserted = stored.upsert_records(new, RunFolder(spark, "write_keyed_cells").child("cells"), touches_all=True)
    return upserted.cells().select(*store.CELL_COLUMNS)


SCAN_CATALOG_TABLE_SQL = "SELECT row_key, " + ", ".join(
    f"arg_max(value, version) FILTER (WHERE qualifier = '{q}') AS {q}"
    for q in S.RECORD_QUALIFIERS) + f"""
FROM ad_cells WHERE family = 'info'
GROUP BY row_key
"""

STORE_VIEW = "ad_store_records"


def scan_catalog_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current text record per row key, registered as a SQL view."""
    records = store.scan_records(read_table(spark, folder, CELLS))
    records.createOrReplaceTempView(STORE_VIEW)
    return spark.table(STORE_VIEW)


def upsert_lines(lines: DataFrame, cells: DataFrame, run: RunFolder) -> store.KeyedStore:
    """Parse lines, quarantine short ones, upsert the rest; returns the store."""
    parsed, rejected = text_log.parse_log_lines(lines, keep=["file_name", "line_no",
                                                             "received_at"])
    run.write(rejected, "rejected")
    new = store.parsed_lines_to_records(parsed)
    return store.KeyedStore.over(cells).upsert_records(new, run.child("cells"), touches_all=True)


def ingest_lines(spark: SparkSession, lines: DataFrame, cells: DataFrame,
                 run: RunFolder) -> DataFrame:
    """``upsert_lines``; returns the store's cells."""
    return upsert_lines(lines, cells, run).cells().select(*store.CELL_COLUMNS)


def ingest_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines upserted into the keyed store; returns all its cells."""
    return ingest_lines(spark, _lines(spark, folder), read_table(spark, folder, CELLS),
                        RunFolder(spark, "ingest_log_lines"))
