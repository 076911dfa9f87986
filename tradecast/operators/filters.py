"""Row filters, projections and record collapsing over the typed log.

All of these are narrow (no shuffle) except ``latest_record_per_instance``,
which is one hash aggregation whose partial step runs map-side, so a hot id
is reduced to one row per input partition before the exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.functions.hashing import row_text


def known(col: str, missing: int = S.MISSING) -> Column:
    """Not NULL and not the missing code."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(missing))


def all_known(cols: list[str], missing: int = S.MISSING) -> Column:
    return reduce(lambda a, b: a & b, [known(c, missing) for c in cols])


def no_nulls(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def drop_missing(df: DataFrame, cols: list[str] = S.DENSE_REQUIRED,
                 missing: int = S.MISSING) -> DataFrame:
    """Keep rows whose ``cols`` are all known (not NULL, not -1).

    The predicate reaches the Parquet scan as pushed filters.
    """
    return df.where(all_known(cols, missing))


def drop_missing_demographics(df: DataFrame) -> DataFrame:
    """Keep rows with known gender and occupation."""
    return drop_missing(df, S.DEMOGRAPHIC_REQUIRED)


def select_model_columns(df: DataFrame) -> DataFrame:
    """The id, the 16 dense-model inputs and the label, values unchanged."""
    return df.select(S.ID, *S.DENSE_INPUTS, S.LABEL)


def split_features_label(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(feature table of the first 26 columns, label table of id and label)."""
    return df.select(*S.FEATURE_COLUMNS), df.select(S.ID, S.LABEL)


def attach_labels(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Each surviving row keeps its own record's label.

    The label travels with the row through every filter, so no join on the
    (non-unique) instance id is needed and rows are never multiplied.
    """
    return df.select(S.ID, F.col(label).cast("int").alias("label"))


def latest_record_per_instance(df: DataFrame, cols: list[str] = S.LOG_COLUMNS,
                               id_col: str = S.ID,
                               order_col: str = "context_timestamp") -> DataFrame:
    """One current record per id: greatest timestamp, then greatest row text.

    ``max_by`` over a (timestamp, text) ordering struct is an ordinary
    aggregate with a map-side partial step, so ids repeated many times do not
    pile up in one task.
    """
    rec = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(F.col(order_col), row_text(cols).alias("text"))
    return (
        df.groupBy(id_col)
        .agg(F.max_by(rec, rank).alias("r"))
        .select("r.*")
    )


def dense_rule_violation(missing: int = S.MISSING) -> Column:
    """The first dense-job rule a row breaks, or NULL when it passes."""
    other = [c for c in S.DENSE_INPUTS if c not in S.DENSE_REQUIRED]
    return (
        F.when(~all_known(S.DENSE_REQUIRED, missing), F.lit("missing"))
        .when(~F.col("user_gender_id").isin(*S.GENDER_DOMAIN), F.lit("bad_gender"))
        .when(~F.col("user_occupation_id").isin(*S.OCCUPATION_DOMAIN),
              F.lit("bad_occupation"))
        .when(~no_nulls(other), F.lit("null_feature"))
    )


def quarantine_dense_rows(df: DataFrame) -> DataFrame:
    """(instance_id, reason) of every row the dense job cannot use."""
    return (
        df.select(S.ID, dense_rule_violation().alias("reason"))
        .where(F.col("reason").isNotNull())
    )
