"""Finding passwords, keys and tokens that were left in texts.

All rules run in one pass over the bytes of a batch (see ``automaton``); only
stretches in which a rule found something are then walked again by that rule's own
automata, which give the exact positions.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradecast.llm.automaton import Automaton, Matcher
from tradecast.llm.text import map_texts


class Rule(NamedTuple):
    """``pattern`` gives the exact span, which counts only if it fits ``valid`` too.

    ``trace`` is what the pass over all bytes looks for: it occurs wherever a valid match does.
    """

    kind: str
    pattern: str
    valid: str
    trace: str


_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
_PRIVATE_KEY = r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
_SIGNED = r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"

RULES = (
    Rule("assign", _ASSIGN + "+", _ASSIGN + "{6,}", _ASSIGN),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16,}", r"AKIA[A-Z0-9]"),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{24,}", r"[0-9a-f]{24}"),
    Rule("private_key", _PRIVATE_KEY, _PRIVATE_KEY, _PRIVATE_KEY),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]+", r"gh[opsur]_[A-Za-z0-9]{36,}", r"gh[opsur]_[A-Za-z0-9]"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-[A-Za-z0-9-]{15,}", r"xox[abprs]-[A-Za-z0-9-]"),
    Rule("maps", r"AIza[A-Za-z0-9_-]+", r"AIza[A-Za-z0-9_-]{35,}", r"AIza[A-Za-z0-9_-]"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", r"[rs]k_live_[A-Za-z0-9]{16,}", r"[rs]k_live_[A-Za-z0-9]"),
    Rule("signed_token", _SIGNED, _SIGNED, r"eyJ[A-Za-z0-9_-]+\.eyJ"),
)

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType())]))


@cache
def _traces(rules: tuple[Rule, ...]) -> Automaton:
    """All rules' traces in one automaton, built once in each Python worker."""
    return Automaton([rule.trace for rule in rules])


@cache
def _matcher(rule: Rule) -> Matcher:
    return Matcher(rule.pattern, rule.valid)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id and ``spans`` (kind, start, end) of all secrets.

    Spans are sorted by start, then in the rules' order.  Matches of one rule are
    leftmost, longest and do not overlap.  Positions count code points, the end is
    exclusive.  Empty and NULL texts have no spans; repeated rows are each reported.
    """

    def make():
        automaton = _traces(rules)

        def spans(texts: list[str]) -> list:
            raw = [t.encode("utf-8", "surrogatepass") for t in texts]
            data = b"\n".join(raw)
            starts, lengths, found = automaton.scan(data)
            hit = np.flatnonzero(found)
            begins = np.cumsum([0] + [len(r) + 1 for r in raw])
            row = np.searchsorted(begins, starts[hit], side="right") - 1
            # Stretches are plain ASCII; only the bytes before them may be parts of longer characters.
            inner = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) == 0x80)
            offset = (starts[hit] - np.searchsorted(inner, starts[hit])
                      - begins[row] + np.searchsorted(inner, begins[row]))
            out = [[] for _ in texts]
            for start, length, bits, text, at in zip(*(x.tolist() for x in (
                    starts[hit], lengths[hit], found[hit], row, offset)), strict=True):
                for k, rule in enumerate(rules):
                    if bits >> k & 1:
                        out[text] += [(at + i, k, at + j) for i, j in _matcher(rule).spans(data[start:start + length])]
            return [[[{"kind": rules[k].kind, "start": i, "end": j} for i, k, j in sorted(one)] for one in out]]

        return spans

    return map_texts(docs, make, [T.StructField("spans", SPANS)], id_column, text_column)
