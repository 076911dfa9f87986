"""Scoring the unlabelled log as a stream with a fixed, saved model state.

The saved ``PipelineModel`` has no stateful stage, so every micro-batch is a
narrow pass: read the newly arrived files, encode, scale, score, append.
The file sink records each committed batch in its own log under the
checkpoint, so a stop and restart neither loses nor repeats output rows,
and nothing is dropped by event time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradecast import schema as S
from tradecast.plans.sparse import SparseState


def start_scoring(spark: SparkSession, state: SparseState, source: str,
                  output: str, checkpoint: str,
                  schema: T.StructType = S.SCORE_SCHEMA,
                  files_per_batch: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream from Parquet files arriving in ``source``.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running.  Output rows are (instance_id, probability).
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    scored = state.score(reader.parquet(source))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
