"""Starting stream jobs with a checkpoint and running them over what has arrived."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsmith.session import checkpoint_root


def checkpoint_for(spark: SparkSession, job: str, scope: str) -> str:
    """Checkpoint folder of a stream job over one input, under the shared checkpoint root."""
    tag = hashlib.sha1(scope.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/barsmith-streams/{job}/{tag}"


def start_batches(stream: DataFrame, handler, checkpoint: str, name: str,
                  available_now: bool = True, output_mode: str = "append",
                  trigger_seconds: int = 30) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` on each micro-batch.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it keeps running as new files land.
    """
    writer = (stream.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode)
              .foreachBatch(handler))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{trigger_seconds} seconds"))
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
