"""Running a Python function over the whole texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that a task works on at once; longer batches are cut between rows.
PIECE_BYTES = 8 << 20

#: Lower-cases A-Z and turns every other ASCII byte that is no digit or letter
#: into a space.  Bytes of other characters stay, so splitting the result gives
#: the same words as ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` on lower-cased text.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The lower-cased words of a text as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def pieces(batch: pa.RecordBatch, column: int = 1, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each piece holds about ``most`` bytes of text."""
    start, size = 0, 0
    for i, value in enumerate(batch.column(column)):
        size += value.as_buffer().size if value.is_valid else 0
        if size >= most:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list[str]], list]],
              fields: list[T.StructField], id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """One row per document: its id and what a function returns for its text.

    ``make`` is called once in each task and returns the function, which takes
    a list of texts (NULL as empty) and returns one Arrow array or list for each
    of ``fields``.  Ids pass through unchanged, also NULL and repeated ones;
    other columns of ``docs`` are not read.
    """
    schema = T.StructType([docs.schema[id_column], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, types = make(), None
        for batch in batches:
            for piece in pieces(batch):
                columns = work([t or "" for t in piece.column(1).to_pylist()])
                types = types or [_arrow_type(f.dataType) for f in fields]
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, t)
                          for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([piece.column(0), *arrays], names=schema.names)

    return docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text")
                       ).mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
