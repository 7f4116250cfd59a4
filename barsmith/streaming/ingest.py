"""Stream job that ingests quote answers as they land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.operators import ingest as G
from barsmith.schemas import QUOTE_RESPONSES
from barsmith.sources.store import PartitionedTable, TableStore

ANSWERS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("stock", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


# Partitions of the ingest tables: a hash of the request batch, so the answers
# of a micro-batch, which belong to a few recent batches, touch few partitions.
BATCH_PARTITIONS = 16


def batch_part(col: str = "batch_id"):
    return F.pmod(F.xxhash64(col), F.lit(BATCH_PARTITIONS)).cast("int")


def arrivals(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """One stream of answers and new requests; a request arrives as a row without a status."""
    return answers.unionByName(requests.select("request_id"), allowMissingColumns=True)


def answers_handler(store: TableStore, read_requests: Callable[[], DataFrame], table: str):
    """Per micro-batch: adopt answers newer than each request's current one and rebuild its bars.

    Only the latest status-200 answer of a request counts, whatever the
    arrival order: a later answer replaces the rows of an earlier one, a
    refused later answer removes them and goes to the rejects table. The
    bars, rejects and held answers are partitioned by request batch, and a
    micro-batch rewrites only the partitions of the batches it answers.
    Requests are read anew for each micro-batch, and answers that came before
    their request wait in a table of their own until it arrives.
    """
    bars = PartitionedTable(store, table)
    held_answers = PartitionedTable(store, f"{table}_answers")
    held_rejects = PartitionedTable(store, f"{table}_rejects")
    early = f"{table}_waiting"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if bars.has_version(batch_id):
            return
        requests = read_requests()
        batches = requests.select("request_id", "batch_id")
        ok = batch.where((F.col("status") == 200) & F.col("request_id").isNotNull())
        waiting = store.read_before(early, batch_id, QUOTE_RESPONSES)
        if waiting is not None:
            ok = ok.unionByName(waiting)
        store.write(ok.join(batches, "request_id", "left_anti").select(QUOTE_RESPONSES.names), early, version=batch_id)
        newest = (ok.groupBy("request_id")
                  .agg(F.max(F.struct("fetched_at", "response_id")).alias("_n"))
                  .select("request_id", F.col("_n.fetched_at").alias("fetched_at"),
                          F.col("_n.response_id").alias("response_id"))
                  .join(batches, "request_id"))
        parts = [r[0] for r in newest.select(batch_part().alias("_p")).distinct().collect()]
        if not parts:
            return
        held = held_answers.read(ANSWERS_SCHEMA, before=batch_id, only=parts)
        if held is None:
            changed = newest
        else:
            compared = newest.join(held.select("request_id", F.struct("fetched_at", "response_id").alias("_h")),
                                   "request_id", "left")
            changed = (compared.where(F.col("_h").isNull()
                                      | (F.struct("fetched_at", "response_id") > F.col("_h")))
                       .select("request_id", "fetched_at", "response_id", "batch_id"))
        answers = changed if held is None else (
            held.join(changed.select("request_id"), "request_id", "left_anti").unionByName(changed))
        held_answers.write(answers.withColumn(held_answers.column, batch_part()), batch_id, parts)

        adopted = ok.join(changed.select("response_id"), "response_id", "left_semi")
        touched = requests.join(changed.select("request_id"), "request_id", "left_semi")
        classified = G.classify(G.chosen_answers(touched, adopted))
        keys = changed.select("request_id")

        old_rejects = held_rejects.read(REJECTS_SCHEMA, before=batch_id, only=parts)
        fresh_rejects = G.rejects(classified)
        rejects = fresh_rejects if old_rejects is None else (
            old_rejects.join(keys, "request_id", "left_anti").unionByName(fresh_rejects))
        held_rejects.write(rejects.withColumn(held_rejects.column, batch_part()), batch_id, parts)

        old = bars.read(G.BARS_SCHEMA, before=batch_id, only=parts)
        fresh = G.bars_from(classified)
        merged = fresh if old is None else old.join(keys, "request_id", "left_anti").unionByName(fresh)
        bars.write(merged.withColumn(bars.column, batch_part()), batch_id, parts)
    return handle


def read_bars(store: TableStore, table: str) -> DataFrame:
    bars = PartitionedTable(store, table).read(G.BARS_SCHEMA)
    return store.spark.createDataFrame([], G.BARS_SCHEMA) if bars is None else bars
