"""Hash expressions: store row keys, seeded 32-bit hashes and row content keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_row_key(col: Column | str) -> Column:
    """Store row key: MD5 of the value's decimal text, 32 lowercase hex digits.

    The cast to text is needed: ``md5`` takes bytes, and the key is defined
    over the decimal text of the id (UTF-8, identical to ASCII for digits).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(c.cast("string"))


def h32(salt: str, col: Column | str) -> Column:
    """Seeded 32-bit hash: the first 8 hex digits of MD5(salt || ':' || text).

    Read as an unsigned integer (0 .. 2^32 - 1).  Depends only on the value,
    never on partitioning or row order.
    """
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(F.concat(F.lit(f"{salt}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def row_text(cols: list[str], sep: str = " ") -> Column:
    """The row's values as text joined by ``sep``, NULL written as empty.

    Used as a deterministic tie-break between rows that share a key.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def content_key(cols: list[str]) -> Column:
    """An unambiguous 128-bit digest of a row's full contents.

    JSON keeps column names, so NULLs cannot shift between columns.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))
