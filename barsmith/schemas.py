"""Fixed schemas of the stored tables; data is never read with an inferred schema."""

from pyspark.sql import types as T

QUOTE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("stock", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("symbol_order", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

QUOTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

MARKET_BARS = T.StructType([
    T.StructField("stock", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

BAR_SNAPSHOTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("stock", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("moving_avg_7d", T.DoubleType()),
    T.StructField("moving_avg_30d", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "quote_requests": QUOTE_REQUESTS,
    "quote_responses": QUOTE_RESPONSES,
    "market_bars": MARKET_BARS,
    "bar_snapshots": BAR_SNAPSHOTS,
}

# The seven bar columns of the raw table, in table order.
BAR_VALUE_COLUMNS = ["stock", "open", "high", "low", "close", "volume", "date"]
# The raw table's nine columns: the bar plus the load that wrote it.
RAW_BAR_COLUMNS = BAR_VALUE_COLUMNS + ["load_id", "loaded_at"]
# Fields of one daily entry in a quote document, in document order.
QUOTE_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
# Key of the date-keyed series object in a quote document.
SERIES_KEY = "Time Series (Daily)"
