"""Entry points for splits, model fits, predictions, metrics and reports.

Each ``*_job(spark, folder)`` reads its tables from ``folder`` and returns a
DataFrame.  Jobs that need a fitted state fit it inside the call; the
state-saving jobs write it to a fresh run folder and reload it from there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.operators import metrics as Q
from tradecast.operators.filters import drop_missing_demographics
from tradecast.operators.layouts import (DENSE_WIDTH, dense_rows, layout_encoder, layout_rows)
from tradecast.operators.models import (c_grid, choose_c, coefficient_rows, cross_validate_c,
                                        fit_logistic_c, held_out_accuracy, held_out_log_loss,
                                        sized_for_fitting)
from tradecast.operators.vocabulary import vocabulary_table
from tradecast.operators.splits import split_by_weight, split_exact
from tradecast.plans import encode_jobs as E
from tradecast.plans import sparse as SP
from tradecast.plans.dense import FIT_ON_ALL, FIT_ON_TRAIN, dense_conversion_report, run_dense
from tradecast.plans.next_day import next_day_report
from tradecast.plans.outputs import RunFolder
from tradecast.plans.prepare_jobs import upsert_lines
from tradecast.sources import keyed_store as store
from tradecast.sources import text_log
from tradecast.sources.tables import read_table

TRAIN = "ad_train_log"
SCORE = "ad_score_log"


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRAIN)


# ------------------------------------------------------------------ splits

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

SPLIT_BY_WEIGHT_SQL = f"""
SELECT instance_id,
  CASE WHEN CAST('0x' || substr(md5('11:' || CAST(instance_id AS VARCHAR)), 1, 8) AS BIGINT)
            % 10000 < 7000 THEN 'train' ELSE 'test' END AS side
FROM ({_DENSE_ROWS_SQL}) d
"""


def split_by_weight_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test side of each dense example, from its id's hash and seed 11."""
    return split_by_weight(dense_rows(_train(spark, folder))).select(S.ID, "side")


def _sparse_sided(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    rows = layout_rows(_train(spark, folder), S.SPARSE_LAYOUT)
    return split_exact(rows, S.LOG_COLUMNS, fraction, "holdout")


def split_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly ceil(n / 10) sparse examples held out, reproducibly."""
    return _sparse_sided(spark, folder).select(S.ID, "side")


def cross_validation_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three stratified folds over the sparse training side."""
    train = _sparse_sided(spark, folder).where(F.col("side") == "train").drop("side")
    return SP.cv_folds(train).select(S.ID, F.col(S.LABEL).cast("int").alias("label"), "fold")


# ------------------------------------------------------------------ dense model

def fit_logistic_l2_job(spark: SparkSession, folder: str, num_classes: int = 2,
                        l2: float = 0.4) -> DataFrame:
    """Dense weights: no intercept, L2 0.4 in standardized units, 70% side."""
    run = run_dense(_train(spark, folder), l2=l2, num_classes=num_classes)
    out = coefficient_rows(spark, run.model, with_intercept=False)
    run.release()
    return out


def _dense_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return run_dense(_train(spark, folder)).test_scored


def predict_class_job(spark: SparkSession, folder: str) -> DataFrame:
    """(instance_id, label, prediction) of each dense test row."""
    return _dense_predictions(spark, folder).select(S.ID, "label", "prediction")


def predict_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    """(instance_id, p0, p1) of each dense test row."""
    return _dense_predictions(spark, folder).select(S.ID, "p0", "p1")


def _dense_confusion(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _dense_predictions(spark, folder).select("label", "prediction")
    return spark.createDataFrame(Q.confusion_matrix(pairs).collect(),
                                 "label int, prediction int, count long")


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense test predictions counted by actual and predicted class."""
    return _dense_confusion(spark, folder)


def overall_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.overall_metrics(_dense_confusion(spark, folder))


def per_class_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.per_class_metrics(_dense_confusion(spark, folder))


def weighted_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.weighted_metrics(_dense_confusion(spark, folder))


def log_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean clipped log loss of the dense model on its test rows."""
    return Q.log_loss(_dense_predictions(spark, folder))


def dense_conversion_report_job(spark: SparkSession, folder: str, num_classes: int = 2,
                                l2: float = 0.4) -> DataFrame:
    """End-to-end dense job: filter, standardize, split, fit, report."""
    return dense_conversion_report(_train(spark, folder), l2=l2, num_classes=num_classes)


def dense_report_with_intercept_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dense report with an unpenalized intercept."""
    return dense_conversion_report(_train(spark, folder), fit_intercept=True)


def dense_report_train_fitted_scaler_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dense report with moments fitted on the training side only."""
    return dense_conversion_report(_train(spark, folder), fit_on=FIT_ON_TRAIN)


def records_from_raw_lines(spark: SparkSession, folder: str, run: RunFolder) -> DataFrame:
    """Lines → store snapshot → records → numeric records in log column names.

    Records whose needed fields are not finite numbers are quarantined, and so are those
    without a label: the store marks these with -1.
    """
    snapshot = upsert_lines(read_table(spark, folder, "ad_raw_lines"), read_table(spark, folder, "ad_cells"), run)
    records = store.records_to_log_columns(snapshot.records())
    label = text_log.number_text(F.col(S.LABEL))[0]
    unlabelled = F.coalesce(~label.isin(0.0, 1.0), F.lit(False))
    needed = S.NUMERIC_TEXT_FIELDS + ["user_gender_id", "user_occupation_id"]
    accepted, rejected = text_log.cast_numeric(records.where(~unlabelled), keep=["row_key"], fields=needed,
                                               id_col="id", finite=True)
    run.write(rejected.unionByName(records.where(unlabelled).select("row_key", F.lit("no label").alias("reason"))),
              "rejected_records")
    # Written once: the dense job reads these records several times.
    return run.write_and_read(accepted.withColumn(S.LABEL, F.col(S.LABEL).cast("int")),
                              "records")


def dense_report_from_raw_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The dense report over records that went through the keyed store."""
    run = RunFolder(spark, "dense_report_from_raw_lines")
    records = records_from_raw_lines(spark, folder, run)
    return dense_conversion_report(records)


# ------------------------------------------------------------------ sparse model

def sparse_state(spark: SparkSession, folder: str) -> SP.SparseState:
    """The sparse model state of the labelled log of ``folder``.

    Loaded from the registry when this exact data was fitted before,
    otherwise fitted and registered.
    """
    return SP.fitted_sparse_state(spark, _train(spark, folder), whole_files=True)


def train_sparse_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the sparse model and save vocabulary, scales, encoder and weights
    in the state registry; returns its named coefficients."""
    log = _train(spark, folder)
    state = SP.train_sparse_state(log)
    # The registry folder is the written state that scoring jobs load.
    SP.StateRegistry(spark).register(list(SP.data_keys(log, whole_files=True)), state)
    return SP.coefficient_table(spark, state)


def training_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled rows the sparse model classifies correctly."""
    log = _train(spark, folder)
    return SP.training_accuracy(log, sparse_state(spark, folder))


def coefficient_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept, width and percentage of zero coefficients of the sparse model."""
    state = sparse_state(spark, folder)
    return Q.coefficient_summary(spark, state.coefficients(), state.intercept)


def score_new_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase probability of every scoring row under the saved sparse state.

    The state is read back from the registry folder that training wrote;
    scoring never writes the vocabulary.
    """
    return sparse_state(spark, folder).score(read_table(spark, folder, SCORE))


def retrain_from_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest delivered lines, retrain the sparse model on all stored records and
    score the new log with it.

    The state is saved under the records' fingerprint, so a second run over the same
    lines loads it and gives the same probabilities.
    """
    run = RunFolder(spark, "retrain_from_store")
    snapshot = upsert_lines(read_table(spark, folder, "ad_raw_lines"), read_table(spark, folder, "ad_cells"), run)
    records = store.records_to_log_columns(snapshot.records())
    accepted, rejected = text_log.typed_records(records, S.layout_columns(S.SPARSE_LAYOUT))
    run.write(rejected, "rejected_records")
    state = SP.fitted_sparse_state(spark, run.write_and_read(accepted, "records"))
    return state.score(read_table(spark, folder, SCORE))


def next_day_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss and AUC of the dense and the sparse model on the log's last 24 hours."""
    return next_day_report(_train(spark, folder))


def persist_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the sparse state; reloaded scores must equal in-memory ones."""
    state = SP.train_sparse_state(_train(spark, folder))
    run = RunFolder(spark, "persist_model")
    state.save(run.child("state"))
    loaded = SP.SparseState.load(spark, run.child("state"))
    score = read_table(spark, folder, SCORE)
    before = SP.checksum(state.score(score), [S.ID, "probability"])
    after_df = loaded.score(score)
    after = SP.checksum(after_df, [S.ID, "probability"])
    if before != after:
        raise RuntimeError("reloaded model scores differ from the in-memory model")
    return after_df


def sparse_conversion_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end sparse job: one row of sizes, chosen C, accuracy and log loss.

    The fitted vocabulary and the holdout probabilities are written beside it.
    """
    return _sparse_report(spark, folder, FIT_ON_ALL, "sparse_conversion_report")


def sparse_report_train_fitted_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sparse report with vocabularies, too, learned from the training side only."""
    return _sparse_report(spark, folder, FIT_ON_TRAIN, "sparse_report_train_fitted")


def holdout_probabilities_job(spark: SparkSession, folder: str) -> DataFrame:
    """(instance_id, label, p0, p1) of each row that the sparse report holds out."""
    report = SP.sparse_conversion_report(_train(spark, folder))
    return RunFolder(spark, "holdout_probabilities").write_and_read(
        report.holdout_probabilities, "holdout_probabilities")


def _sparse_report(spark: SparkSession, folder: str, fit_on: str, name: str) -> DataFrame:
    rep = SP.sparse_conversion_report(_train(spark, folder), fit_on=fit_on)
    run = RunFolder(spark, name)
    vocabulary_table(spark, rep.spec.vocab).write.parquet(run.child("vocabulary"))
    run.write(rep.holdout_probabilities, "holdout_probabilities")
    return spark.createDataFrame(
        [(rep.rows, rep.train_rows, rep.test_rows, rep.width, rep.chosen_c,
          rep.train_accuracy, rep.test_log_loss)],
        "rows long, train_rows long, test_rows long, width int, chosen_c double, "
        "train_accuracy double, test_log_loss double")


def tune_logistic_cv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated accuracy of each C in the 50-value grid, best marked."""
    return _tune(spark, folder, "tune_logistic_cv", held_out_accuracy, "mean_accuracy")


def tune_logistic_log_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated log loss of each C in the 50-value grid, best marked.

    Where purchases are rare, accuracy hardly differs between settings; log loss does.
    """
    return _tune(spark, folder, "tune_logistic_log_loss", held_out_log_loss, "mean_log_loss",
                 lowest=True)


def _tune(spark: SparkSession, folder: str, name: str, measure, column: str,
          lowest: bool = False) -> DataFrame:
    rows = layout_rows(_train(spark, folder), S.SPARSE_LAYOUT)
    spec = SP.fit_layout(rows, S.SPARSE_LAYOUT)
    sided = split_exact(rows, S.LOG_COLUMNS, 0.1, "holdout")
    train_rows = SP.cv_folds(sided.where(F.col("side") == "train").drop("side"))
    train, m, _, _, _ = SP.scaled_training_table(train_rows, spec, ["fold"])
    grid = c_grid()
    scores = cross_validate_c(train, grid, measure=measure)
    best = choose_c(scores, lowest)
    # The chosen C is refit on every training row and saved as the tuned model.
    fit_logistic_c(train, best, n=m.n).save(RunFolder(spark, name).child("model"))
    train.unpersist()
    return spark.createDataFrame([(c, a, c == best) for c, a in scores],
                                 f"c double, {column} double, chosen boolean")


# ------------------------------------------------------------------ drafts

def fit_logistic_default_job(spark: SparkSession, folder: str) -> DataFrame:
    """C = 1 model with intercept on the unscaled categorical layout, all rows."""
    rows = layout_rows(drop_missing_demographics(_train(spark, folder)), S.CATEGORICAL_LAYOUT)
    spec = SP.fit_layout(rows, S.CATEGORICAL_LAYOUT)
    enc = layout_encoder(spec, rows, output_col=SP.SCALED)
    data = enc.transform(rows).select(F.col(S.LABEL).cast("double").alias("label"),
                                      SP.SCALED)
    data = sized_for_fitting(data, rows.count()).cache()
    model = fit_logistic_c(data, 1.0)
    data.unpersist()
    return coefficient_rows(spark, model, with_intercept=True)


def categorical_layout_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draft job: categorical layout, 80/20 holdout, holdout probabilities."""
    return SP.draft_layout_report(_train(spark, folder), S.CATEGORICAL_LAYOUT)


def mixed_layout_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draft job: mixed layout, 80/20 holdout, holdout probabilities."""
    return SP.draft_layout_report(_train(spark, folder), S.MIXED_LAYOUT)


def _dataset_shape_sql() -> str:
    ctes, width = E._layout_sql_parts(S.SPARSE_LAYOUT, "")
    return f"""{ctes},
dense AS (SELECT CASE WHEN CAST('0x' || substr(md5('11:' || CAST(instance_id AS VARCHAR)), 1, 8)
                             AS BIGINT) % 10000 < 7000 THEN 'train' ELSE 'test' END AS side
          FROM ({_DENSE_ROWS_SQL}) d)
SELECT 'dense' AS layout, (SELECT count(*) FROM dense) AS rows, 21 AS width,
       (SELECT count(*) FROM dense WHERE side = 'test') AS test_rows
UNION ALL
SELECT 'sparse', (SELECT count(*) FROM rows), CAST({width} AS INTEGER),
       CAST(ceil(0.1 * (SELECT count(*) FROM rows)) AS BIGINT)
"""


DATASET_SHAPE_SQL = _dataset_shape_sql()


def dataset_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    """Example count, width and test size of the dense and sparse training sets."""
    log = _train(spark, folder)
    d = split_by_weight(dense_rows(log)).agg(
        F.count(F.lit(1)).alias("rows"), F.sum((F.col("side") == "test").cast("long")).alias("test")).collect()[0]
    rows = layout_rows(log, S.SPARSE_LAYOUT)
    spec = SP.fit_layout(rows, S.SPARSE_LAYOUT)
    n = rows.count()
    return spark.createDataFrame(
        [("dense", int(d["rows"]), DENSE_WIDTH, int(d["test"] or 0)),
         ("sparse", n, spec.width, math.ceil(0.1 * n - 1e-9))],
        "layout string, rows long, width int, test_rows long")
