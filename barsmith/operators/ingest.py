"""Quote documents to typed daily bars.

Each request's answer is its latest status-200 response. The body is parsed
with a fixed schema (never inferred) into a date-keyed map that keeps
document order and repeated keys, so repeated dates can be refused. Bad
documents are quarantined with a reason rather than silently dropped.

Answers are chosen with a grouped ``max`` that runs partially before the
shuffle, so bodies cross the network once; parsing and flattening are
narrow, map-side work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions import finite_double, whole_long
from barsmith.schemas import QUOTE_FIELDS, SERIES_KEY

# Entries kept per request, in document order.
ENTRY_CAP = 90
# Reasons a request yields no bars, in the order they are tested.
REASONS = ["no_answer", "no_series", "repeated_date", "bad_entry"]
DATE_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

ENTRY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in QUOTE_FIELDS])
DOCUMENT_SCHEMA = T.StructType([T.StructField(SERIES_KEY, T.MapType(T.StringType(), ENTRY_SCHEMA))])
LOOSE_DOCUMENT_SCHEMA = T.StructType([T.StructField(SERIES_KEY, T.MapType(T.StringType(), T.StringType()))])

BARS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("stock", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
])

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PRICE_NAMES = {"1. open": "open", "2. high": "high", "3. low": "low", "4. close": "close"}


def chosen_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each request with its answer: the latest status-200 response (latest fetched_at, then response_id).

    The stored responses alone decide; a request whose address is unknown keeps its answer.
    """
    best = (responses.where(F.col("status") == 200)
            .groupBy("request_id")
            .agg(F.max(F.struct("fetched_at", "response_id", "body")).alias("_a")))
    joined = requests.select("request_id", "batch_id", "stock", "symbol_order").join(best, "request_id", "left")
    return joined.select(
        "request_id", "batch_id", "stock", "symbol_order",
        F.col("_a.response_id").alias("response_id"),
        F.col("_a.body").alias("body"),
    )


def parse_series(body: Column) -> Column:
    """The document's date-keyed series as map<string, struct of five texts>, NULL if absent.

    Quoted and bare numbers both arrive as text. When an entry is not an
    object the strict parse fails, so the series is read again with text
    values and each entry parsed on its own, its fields NULL.

    The parser stops at the end of the first value. The body is therefore
    read as the first of two array elements: text that follows the document
    breaks the array or changes its length. A bare ``NaN`` or ``Infinity`` is
    not JSON, so it makes the whole document unreadable.
    """
    def series(schema: T.StructType) -> Column:
        pair = F.from_json(F.concat(F.lit("["), body, F.lit(", {}]")), T.ArrayType(schema), STRICT)
        return F.when(F.size(pair) == 2, pair[0][SERIES_KEY])

    strict, loose = series(DOCUMENT_SCHEMA), series(LOOSE_DOCUMENT_SCHEMA)
    reparsed = F.transform_values(loose, lambda k, v: F.from_json(v, ENTRY_SCHEMA))
    return F.when(strict.isNotNull(), strict).otherwise(reparsed)


def typed_series(series: Column) -> Column:
    """The series with each entry typed once: four finite doubles, a whole volume and the day.

    A field that is missing or not a finite number (volume: not a whole
    number) is NULL, and so is ``day`` when the key is not a real
    ``yyyy-MM-dd`` date.
    """
    def typed(key: Column, value: Column) -> Column:
        day = F.when(key.rlike(DATE_KEY_PATTERN),
                     F.try_to_timestamp(key, F.lit("yyyy-MM-dd")).cast("date").cast("timestamp_ntz"))
        fields = [finite_double(value[f]).alias(PRICE_NAMES[f]) for f in QUOTE_FIELDS[:4]]
        fields.append(whole_long(value[QUOTE_FIELDS[4]]).alias("volume"))
        return F.struct(*fields, day.alias("day"))
    return F.transform_values(series, typed)


def _entry_ok(value: Column) -> Column:
    ok = F.lit(True)
    for name in ["open", "high", "low", "close", "volume", "day"]:
        ok = ok & value[name].isNotNull()
    return ok


def classify(answers: DataFrame) -> DataFrame:
    """Adds the typed ``series``, its entry count and the refusal ``reason`` (NULL when accepted)."""
    series = typed_series(parse_series(F.col("body")))
    with_series = answers.select("*", series.alias("series"))
    keys = F.map_keys("series")
    repeated = F.size(keys) != F.size(F.array_distinct(keys))
    bad = F.exists(F.map_values("series"), lambda v: ~_entry_ok(v))
    reason = (F.when(F.col("response_id").isNull(), F.lit("no_answer"))
               .when(F.col("series").isNull(), F.lit("no_series"))
               .when(repeated, F.lit("repeated_date"))
               .when(bad, F.lit("bad_entry")))
    return with_series.select("*", reason.alias("reason"),
                              F.coalesce(F.size("series"), F.lit(0)).alias("entries"))


def rejects(classified: DataFrame) -> DataFrame:
    """Requests without usable bars and why; accepted requests, empty series included, do not appear."""
    # Accepted requests explode to nothing; a filter would get a copy of the parse (see bars_from).
    refused = F.when(F.col("reason").isNotNull(), F.array("reason"))
    return classified.select("request_id", "batch_id", "stock", "response_id", F.explode(refused).alias("reason"))


VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def flatten_entries(classified: DataFrame) -> DataFrame:
    """One row per entry of each answer's series, in document order, before checks or caps.

    ``pos`` is the 0-based position, ``date_key`` the key as written; values
    are NULL unless they are finite numbers (volume: a whole number).
    """
    answered = F.when(F.col("response_id").isNotNull(), F.col("series"))
    exploded = classified.select(
        "request_id", "stock", F.posexplode(answered).alias("pos", "date_key", "_v"))
    return exploded.select("request_id", "stock", F.col("pos").cast("int").alias("pos"), "date_key",
                           *[F.col("_v")[c].alias(c) for c in VALUE_COLUMNS])


def bars_from(classified: DataFrame, keep: Column | None = None) -> DataFrame:
    """Typed bars of the accepted requests: entries with ``pos < keep`` (default: the first 90)."""
    keep = F.lit(ENTRY_CAP) if keep is None else keep
    # Refused documents explode to nothing. Filtering them out first instead
    # would let the optimizer copy the parse into the filter and run it twice.
    usable = F.when(F.col("reason").isNull(), F.col("series"))
    exploded = classified.select("request_id", "batch_id", "stock", keep.alias("_keep"),
                                 F.posexplode(usable).alias("pos", "_key", "_v"))
    kept = exploded.where(F.col("pos") < F.col("_keep"))
    return kept.select("request_id", "batch_id", "stock", *[F.col("_v")[c].alias(c) for c in VALUE_COLUMNS],
                       F.col("_v.day").alias("date"))


OUTCOME_COLUMNS = [*BARS_SCHEMA.fieldNames(), "response_id", "reason"]


def outcomes(classified: DataFrame, keep: Column | None = None) -> DataFrame:
    """Bars of the accepted requests and, as rows with a ``reason``, the refused requests, from one parse of each answer."""
    usable = F.when(F.col("reason").isNull(), F.col("series"))
    exploded = classified.select("request_id", "batch_id", "stock", "response_id", "reason", (F.lit(ENTRY_CAP) if keep is None else keep).alias("_keep"),
                                 F.posexplode_outer(usable).alias("pos", "_key", "_v"))
    return (exploded.where(F.col("reason").isNotNull() | (F.col("pos") < F.col("_keep")))
            .select("*", *[F.col("_v")[c].alias(c) for c in VALUE_COLUMNS], F.col("_v.day").alias("date")).select(*OUTCOME_COLUMNS))


class RejectedDocuments(ValueError):
    pass


def raise_on_rejects(classified: DataFrame, limit: int = 20) -> None:
    """Raise when any request was refused, naming request ids and reasons (never URLs)."""
    bad = classified.where(F.col("reason").isNotNull()).select("request_id", "reason").limit(limit).collect()
    if bad:
        listed = ", ".join(f"{r['request_id']}:{r['reason']}" for r in bad)
        raise RejectedDocuments(f"refused answers: {listed}")


def ingest(requests: DataFrame, responses: DataFrame, cap: int = ENTRY_CAP, on_error: str = "quarantine") -> DataFrame:
    """Bars of every accepted answer, at most ``cap`` entries per request in document order.

    ``on_error="quarantine"`` leaves refused requests out (see :func:`rejects`);
    ``"raise"`` fails before any bar is returned.
    """
    classified = classify(chosen_answers(requests, responses))
    if on_error == "raise":
        raise_on_rejects(classified)
    return bars_from(classified, F.lit(cap))


def ingest_carry_over(requests: DataFrame, responses: DataFrame, cap: int = ENTRY_CAP) -> DataFrame:
    """Bars under the cumulative per-batch cap, each request its first entries in document order."""
    return bars_from(with_carried_room(classify(chosen_answers(requests, responses)), cap), F.col("_keep"))


def with_carried_room(classified: DataFrame, cap: int = ENTRY_CAP) -> DataFrame:
    """Adds ``_keep``: how many entries each request keeps when room that earlier symbols of its batch leave passes on."""
    counts = classified.select(
        "request_id", "batch_id", "symbol_order",
        F.when(F.col("reason").isNull(), F.col("entries")).otherwise(F.lit(0)).alias("_n"))
    order = Window.partitionBy("batch_id").orderBy("symbol_order", "request_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.select("request_id", "batch_id", "symbol_order", "_n",
                            F.sum("_n").over(upto).alias("_s"),
                            F.row_number().over(order).alias("_j"))
    slack = F.min(F.lit(cap) * F.col("_j") - F.col("_s")).over(upto)
    total = running.select("request_id", "batch_id", "symbol_order",
                           (F.col("_s") + F.least(F.lit(0), slack)).alias("_k"))
    keep = total.select("request_id", (F.col("_k") - F.coalesce(F.lag("_k").over(order), F.lit(0))).alias("_keep"))
    return classified.join(keep, "request_id")


def fetch_audit(requests: DataFrame, responses: DataFrame, classified: DataFrame,
                cap: int = ENTRY_CAP) -> DataFrame:
    """Per batch: requests, fetch attempts, answered and accepted requests, entries the default ingest keeps."""
    attempts = (responses.groupBy("request_id")
                .agg(F.count("*").alias("_attempts"), F.count_if(F.col("status") == 200).alias("_ok")))
    per_request = (requests.select("request_id", "batch_id", "url")
                   .join(attempts, "request_id", "left")
                   .join(classified.select("request_id", "reason", "entries"), "request_id", "left"))
    accepted = F.col("reason").isNull() & F.col("entries").isNotNull()
    return (per_request.groupBy("batch_id")
            .agg(F.count("*").alias("requests"),
                 F.coalesce(F.sum("_attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                 F.count_if(F.coalesce(F.col("_ok"), F.lit(0)) > 0).alias("answered"),
                 F.count_if(accepted).alias("accepted"),
                 F.coalesce(F.sum(F.when(accepted, F.least(F.col("entries"), F.lit(cap)))), F.lit(0))
                  .cast("bigint").alias("entries_kept")))
