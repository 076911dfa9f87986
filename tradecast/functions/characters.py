"""Character codes over a fixed alphabet, and their one-hot form.

The alphabet is the lowercase letters a..z (codes 0..25) followed by the
space (code 26).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 27 symbols in code order: a..z, then the space.
ALPHABET = "abcdefghijklmnopqrstuvwxyz "
ALPHABET_SIZE = len(ALPHABET)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def in_alphabet(text: Column | str, alphabet: str = ALPHABET) -> Column:
    """True when the text is not NULL and every character is in the alphabet.

    No case folding or trimming; the empty text qualifies.
    """
    t = _c(text)
    escaped = "".join("\\" + ch if ch in "\\^]-[" else ch for ch in alphabet)
    return t.isNotNull() & t.rlike(f"^[{escaped}]*\\z")


def characters(text: Column | str) -> Column:
    """The text's characters as an array; the empty text gives []."""
    t = _c(text)
    return F.filter(F.split(t, "", -1), lambda ch: ch != F.lit(""))


def encode_characters(text: Column | str, alphabet: str = ALPHABET) -> Column:
    """Codes of the characters, in order: the 0-based position in the alphabet."""
    return F.transform(characters(text),
                       lambda ch: (F.instr(F.lit(alphabet), ch) - 1).cast("int"))


def one_hot_code(code: Column | str, width: int = ALPHABET_SIZE) -> Column:
    """A ``width``-long indicator vector of doubles with 1.0 at ``code``."""
    c = _c(code)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda i: F.when(i == c, 1.0).otherwise(0.0))


def argmax_slot(vec: Column | str) -> Column:
    """0-based position of the first largest value of an array."""
    v = _c(vec)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def decode_symbol(slot: Column | str, alphabet: str = ALPHABET) -> Column:
    """The alphabet symbol at a 0-based slot."""
    return F.substring(F.lit(alphabet), _c(slot) + 1, 1)
