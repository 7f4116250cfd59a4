"""Ingest jobs: quote answers to bars, rejects, audit, resumable runs and fetching."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import ingest as G
from barsmith.operators import publishing as P
from barsmith.plans.common import job_store
from barsmith.plans.params import CHECK_TODAY
from barsmith.sources.quotes import LANDED_SCHEMA, as_responses, fetch_payloads
from barsmith.sources.store import TableStore
from barsmith.sources.tables import read_table


def _inputs(spark, tables_dir):
    return read_table(spark, tables_dir, "quote_requests"), read_table(spark, tables_dir, "quote_responses")


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = _inputs(spark, tables_dir)
    return G.classify(G.chosen_answers(requests, responses))


def flatten_daily_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.flatten_entries(classified(spark, tables_dir))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.rejects(classified(spark, tables_dir))


def ingested_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = _inputs(spark, tables_dir)
    return G.ingest(requests, responses)


def publish_outcomes(store: TableStore, outcomes: DataFrame, table: str, version: int | None = None) -> DataFrame:
    """Publish bars and quarantined requests as the two parts of one table, and return the bars."""
    _, bars = store.publish_split(outcomes.withColumn("refused", F.col("reason").isNotNull()), table, "refused", version)
    return bars.select(*G.BARS_SCHEMA.fieldNames())


def ingest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed answer: publish the bars and, with its reason, each refused request.

    Each answer is parsed once for both. They are one new version, so a failed
    write leaves the previous table readable.
    """
    return publish_outcomes(job_store(spark, tables_dir), G.outcomes(classified(spark, tables_dir)), "ingested_quotes")


def carry_over_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = _inputs(spark, tables_dir)
    return G.ingest_carry_over(requests, responses)


def ingest_quotes_carry_over(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`ingest_quotes`, with the cumulative cap.

    The cap needs every answer's number of entries first, so the read answers
    are stored once, and both the counts and the bars come from there.
    """
    store = job_store(spark, tables_dir)
    read = classified(spark, tables_dir)
    usable = F.when(F.col("reason").isNull(), F.col("series"))
    read = store.publish(read.drop("body").withColumn("series", usable), "read_answers")
    return publish_outcomes(store, G.outcomes(G.with_carried_room(read), F.col("_keep")), "ingested_quotes_carry_over")


def request_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = _inputs(spark, tables_dir)
    return G.fetch_audit(requests, responses, G.classify(G.chosen_answers(requests, responses)))


def _range_ends(store: TableStore, requests: DataFrame, chunks: int) -> list[int]:
    """Greatest request id of each range. Stored ends stay for good; requests above them form one new range."""
    stored = store.read("ingest_ranges")
    ends = [] if stored is None else sorted(r[0] for r in stored.collect())
    newest = requests.agg(F.max("request_id")).first()[0]
    if newest is None or (ends and newest <= ends[-1]):
        return ends
    cuts = [] if ends or chunks < 2 else requests.approxQuantile("request_id", [i / chunks for i in range(1, chunks)], 0.01)
    ends = sorted({*ends, *map(int, cuts), int(newest)})
    store.write(store.spark.createDataFrame([(e,) for e in ends], "range_end long"), "ingest_ranges")
    return ends


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that the feed answered and the raw table lost or altered."""
    requests, _ = _inputs(spark, tables_dir)
    current = B.current_bars(read_table(spark, tables_dir, "market_bars"), values=("close", "volume"))
    return P.feed_issues(ingested_bars(spark, tables_dir), requests, current)


def consolidated_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the best bar per symbol and day from all loads and all entries of the accepted answers."""
    requests, _ = _inputs(spark, tables_dir)
    stamps = requests.select("request_id", F.col("requested_at").alias("loaded_at"))
    fed = G.bars_from(classified(spark, tables_dir), F.lit(2**31 - 1)).join(stamps, "request_id")
    best = P.consolidated_bars(read_table(spark, tables_dir, "market_bars"), fed, CHECK_TODAY)
    return job_store(spark, tables_dir).publish(best, "consolidated_bars")


def _range_inputs(requests: DataFrame, responses: DataFrame, ends: list[int]) -> dict[int, int]:
    """A number for each range that changes when a request or an answer is added to it.

    Stored answers are never edited in place, so their bodies need not be read.
    """
    rows = (requests.select("request_id", F.xxhash64("request_id", "batch_id", "stock", "symbol_order").alias("mark"))
            .unionByName(responses.select("request_id", F.xxhash64("request_id", "response_id", "fetched_at", "status").alias("mark"))))
    range_end = F.array_min(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("request_id")))
    marks = rows.groupBy(range_end.alias("range_end")).agg(F.sum(F.col("mark").cast("decimal(20,0)")).alias("mark"))
    return {r["range_end"]: int(r["mark"]) % 2**62 for r in marks.collect() if r["range_end"] is not None}


def ingest_resume(spark: SparkSession, tables_dir: str, chunks: int = 4) -> DataFrame:
    """Ingest in request-id ranges that survive a stop; the result equals one uninterrupted ingest.

    The ends of the ranges are stored, and each range is written once for the
    requests and answers it holds. A restart, or a later run, therefore skips
    ranges that have not changed and redoes those that got a request or an
    answer since, whatever its id. A run is listed in ``ingest_runs`` only
    when every range is in. Ranges follow request ids, which arrive in time
    order, so each range reads few Parquet row groups of the answers.
    """
    store = job_store(spark, tables_dir)
    requests, responses = _inputs(spark, tables_dir)
    ends = _range_ends(store, requests, chunks)
    inputs = _range_inputs(requests, responses, ends) if ends else {}
    paths = []
    for before, end in zip([None, *ends], ends):
        if end not in inputs:
            continue
        within = F.col("request_id") <= end
        if before is not None:
            within = within & (F.col("request_id") > before)
        name = f"ingested_range_{end}"
        store.write(G.ingest(requests.where(within), responses.where(within)), name, version=inputs[end])
        paths.append(store.version_path(name, inputs[end]))
    if not paths:
        return spark.createDataFrame([], G.BARS_SCHEMA)
    listed = store.read("ingest_runs")
    if listed is None or {r[0] for r in listed.collect()} != set(paths):
        store.write(spark.createDataFrame([(p,) for p in paths], "path string"), "ingest_runs")
    return spark.read.schema(G.BARS_SCHEMA).parquet(*paths)


def fetch_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every configured request URL and land the answers with status and errors."""
    store = job_store(spark, tables_dir)
    landed = fetch_payloads(read_table(spark, tables_dir, "quote_requests"))
    return store.publish(landed, "landed_answers")


# Fetches that a request gets at most.
FETCH_ATTEMPTS = 2


def fetch_and_ingest(spark: SparkSession, tables_dir: str, fetch: Callable[[DataFrame], DataFrame] = fetch_payloads,
                     attempts: int = FETCH_ATTEMPTS) -> DataFrame:
    """Fetch every configured request, land the answers and publish the accepted ones as bars.

    ``fetch`` takes requests, each with the number of its ``attempt``, and
    returns what came back in the form of :func:`fetch_payloads`. Every
    attempt is added to a log before anything is parsed. A request whose fetch
    failed is fetched again, in this run or a later one, until it has had
    ``attempts``; one that succeeded never is, so its first good answer stays.
    """
    store = job_store(spark, tables_dir)
    requests = read_table(spark, tables_dir, "quote_requests")
    log = _log(store)
    for _ in range(attempts):
        tried = log.groupBy("request_id").agg(F.count("*").alias("tries"), F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("done"))
        todo = (requests.where("url is not null").join(tried, "request_id", "left").where("tries is null or not done")
                .withColumn("attempt", F.coalesce("tries", F.lit(0)) + 1).where(F.col("attempt") <= attempts).drop("tries", "done"))
        if todo.isEmpty():
            break
        store.write(fetch(todo), "fetch_log")
        log = _log(store)
    return publish_outcomes(store, G.outcomes(G.classify(G.chosen_answers(requests, as_responses(log)))), "fetched_quotes")


def _log(store: TableStore) -> DataFrame:
    """Every fetch so far; each run's fetches are a version of the log, and none is ever replaced."""
    paths = [store.version_path("fetch_log", version) for version in store.versions("fetch_log")]
    if not paths:
        return store.spark.createDataFrame([], LANDED_SCHEMA)
    return store.spark.read.schema(LANDED_SCHEMA).parquet(*paths)
