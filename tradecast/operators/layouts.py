"""Feature layouts: the dense 21-slot vector and the vocabulary-driven layouts.

The dense layout is one array expression per row.  The sparse, categorical
and mixed layouts are standard ``pyspark.ml`` stages built from a fitted
vocabulary: a SQL preparation step, one ``StringIndexerModel`` per one-hot
feature, a ``OneHotEncoder`` sized from the indexers' metadata (no data
pass), one binary ``CountVectorizerModel`` per token list and a
``VectorAssembler`` in block order.  Every lookup is a broadcast hash map in
the JVM; no stage shuffles.  The result is a ``PipelineModel`` that saves and
loads as a unit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, OneHotEncoder, SQLTransformer,
                                StringIndexerModel, VectorAssembler)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast import schema as S
from tradecast.operators.filters import drop_missing, no_nulls

# ---------------------------------------------------------------- dense


def dense_slot_exprs() -> list[tuple[str, Column]]:
    """(slot name, double expression) of the 21 dense slots in order."""
    def d(c):
        return F.col(c).cast("double")

    def ind(c, v):
        return F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0)

    slots = [(c, d(c)) for c in S.LEVELS]
    slots += [(f"user_gender_id={g}", ind("user_gender_id", g)) for g in S.GENDER_DOMAIN]
    slots += [("user_age_level", d("user_age_level"))]
    slots += [(f"user_occupation_id={o}", ind("user_occupation_id", o))
              for o in S.OCCUPATION_DOMAIN]
    slots += [(c, d(c)) for c in ["user_star_level", "context_timestamp", "context_page_id"]]
    slots += [(c, d(c)) for c in S.SHOP]
    return slots


DENSE_SLOT_NAMES = (
    S.LEVELS
    + [f"user_gender_id={g}" for g in S.GENDER_DOMAIN]
    + ["user_age_level"]
    + [f"user_occupation_id={o}" for o in S.OCCUPATION_DOMAIN]
    + ["user_star_level", "context_timestamp", "context_page_id"]
    + S.SHOP
)
DENSE_WIDTH = len(DENSE_SLOT_NAMES)


def dense_rows(df: DataFrame) -> DataFrame:
    """Rows the dense layout uses: known filter columns and no NULL input."""
    return drop_missing(df).where(no_nulls(S.DENSE_INPUTS))


def assemble_dense(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(instance_id, features) with the 21 dense slots as doubles.

    Narrow: one projection inside whole-stage code generation.
    """
    extra = [c for c in (keep or []) if c != S.ID]
    return dense_rows(df).select(
        S.ID, *extra, F.array(*[e for _, e in dense_slot_exprs()]).alias("features"))


def one_hot_fixed(col: str, domain: list[int], name: str) -> Column:
    """Indicator array over a fixed domain; any other value fails the job."""
    c = F.col(col)
    vec = F.array(*[F.when(c == F.lit(v), 1.0).otherwise(0.0) for v in domain])
    return F.when(c.isin(*domain), vec).otherwise(
        F.raise_error(F.concat(F.lit(f"{col} outside {domain}: "),
                               F.coalesce(c.cast("string"), F.lit("NULL"))))
    ).alias(name)


# ------------------------------------------------------ vocabulary layouts

UNSEEN_ERROR = "error"
UNSEEN_IGNORE = "ignore"


def _s(c: str) -> str:
    return f"{c}__s"


def _i(c: str) -> str:
    return f"{c}__i"


def _v(c: str) -> str:
    return f"{c}__v"


def _n(c: str) -> str:
    return f"{c}__n"


def _t(c: str) -> str:
    return f"{c}__t"


@dataclass
class LayoutSpec:
    """A layout with its vocabularies: enough to name and size every slot."""

    layout: list[S.Block]
    vocab: dict[str, list[str]]

    def block_widths(self) -> list[int]:
        return [len(self.vocab.get(c, [])) if k != "number" else 1 for k, c in self.layout]

    @property
    def width(self) -> int:
        return sum(self.block_widths())

    def slot_names(self) -> list[tuple[int, str, str | None]]:
        """(slot, source column, category value or None) for every slot."""
        out = []
        slot = 0
        for kind, c in self.layout:
            if kind == "number":
                out.append((slot, c, None))
                slot += 1
            else:
                for v in self.vocab.get(c, []):
                    out.append((slot, c, v))
                    slot += 1
        return out


def _prep_sql(layout: list[S.Block], offsets: dict[str, float] | None = None) -> str:
    offsets = offsets or {}
    parts = []
    for kind, c in layout:
        if kind == "onehot":
            parts.append(f"CAST(`{c}` AS STRING) AS `{_s(c)}`")
        elif kind == "multihot":
            parts.append(
                f"COALESCE(split(`{c}`, '{S.TOKEN_SEPARATOR}', -1), CAST(array() AS ARRAY<STRING>))"
                f" AS `{_t(c)}`")
        else:
            shift = f" - CAST({float(offsets[c])!r} AS DOUBLE)" if c in offsets else ""
            parts.append(f"COALESCE(CAST(`{c}` AS DOUBLE), 0D){shift} AS `{_n(c)}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def layout_encoder(spec: LayoutSpec, sample: DataFrame, unseen: str = UNSEEN_IGNORE,
                   output_col: str = "raw_features",
                   offsets: dict[str, float] | None = None) -> PipelineModel:
    """A fitted ``PipelineModel`` mapping log rows to the layout's vector.

    ``unseen="ignore"``: an unseen or NULL category sets no slot of its block
    (the width stays the vocabulary size).  ``unseen="error"``: the first
    unseen or NULL category fails the job; token lists can't be checked here, only
    by ``slots.encode_slots``.  ``sample`` supplies only the schema; no data is read
    while building the encoder.

    ``offsets`` shifts number slots by a constant (their mean).  With an
    unpenalised intercept this leaves the optimal weights unchanged and moves
    only the intercept, but it removes the near-collinearity between the
    intercept and large-valued columns such as timestamps, so the solver
    converges in far fewer passes.
    """
    layout = spec.layout
    if unseen == UNSEEN_ERROR and any(k == "multihot" for k, _ in layout):
        raise ValueError("token lists have no strict mode in a model's encoder")
    stages = [SQLTransformer(statement=_prep_sql(layout, offsets))]
    one_hot = [c for k, c in layout if k == "onehot"]
    keep = unseen == UNSEEN_IGNORE
    for c in one_hot:
        stages.append(StringIndexerModel.from_labels(
            spec.vocab[c], inputCol=_s(c), outputCol=_i(c),
            handleInvalid="keep" if keep else "error"))
    prefix = PipelineModel(stages)
    if one_hot:
        # With "keep" the indexers add an unknown category last; dropLast
        # removes exactly that slot, so unseen values give an all-zero block.
        ohe = OneHotEncoder(inputCols=[_i(c) for c in one_hot],
                            outputCols=[_v(c) for c in one_hot],
                            dropLast=keep, handleInvalid="error")
        stages.append(ohe.fit(prefix.transform(sample.limit(0))))
    for k, c in layout:
        if k == "multihot":
            stages.append(CountVectorizerModel.from_vocabulary(
                spec.vocab[c], inputCol=_t(c), outputCol=_v(c), binary=True))
    inputs = [_n(c) if k == "number" else _v(c) for k, c in layout]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=output_col,
                                  handleInvalid="error"))
    return PipelineModel(stages)


def number_slot_positions(spec: LayoutSpec) -> dict[str, int]:
    """Slot position of each number column of a layout."""
    return {feat: slot for slot, feat, val in spec.slot_names()
            if dict((c, k) for k, c in spec.layout).get(feat) == "number" and val is None}


def layout_rows(df: DataFrame, layout: list[S.Block]) -> DataFrame:
    """Rows with no NULL in a column the layout reads."""
    return df.where(no_nulls(S.layout_columns(layout)))
