"""The gate between raw bars and the tables that others read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import is_finite
from barsmith.operators.bars import KEY, WINNER_ORDER
from barsmith.operators.quality import is_future, midnight
from barsmith.schemas import BAR_VALUE_COLUMNS, RAW_BAR_COLUMNS


def failed_checks(today) -> Column:
    """Names of the declared row checks that a raw bar fails, in their order; a close that is not a number is not positive."""
    checks = [(f"not_null_{c}", F.col(c).isNull()) for c in BAR_VALUE_COLUMNS]
    checks += [("future_date", is_future(today)), ("close_positive", F.isnan("close") | (F.col("close") <= 0))]
    return F.filter(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]), lambda name: name.isNotNull())


def checked_bars(bars: DataFrame, today) -> DataFrame:
    """Raw bars parted into current bars and quarantine in one pass.

    Rows that fail a check leave as they are, with ``failed`` naming the
    checks. Only the others compete for their stock and date, so a bad row
    never hides a good one of an earlier load; theirs is an empty ``failed``.
    Each failing row is a group of its own, which spreads rows without stock
    or date over all tasks.
    """
    marked = bars.select(*RAW_BAR_COLUMNS, failed_checks(today).alias("failed"), F.monotonically_increasing_id().alias("_row"))
    alone = F.when(F.size("failed") > 0, F.col("_row"))
    return (marked.withColumn("_alone", alone).groupBy(*KEY, "_alone")
            .agg(F.max(F.struct(*WINNER_ORDER, "failed")).alias("_w"))
            .select(*[F.col(c) if c in KEY else F.col(f"_w.{c}").alias(c) for c in RAW_BAR_COLUMNS], "_w.failed"))


def feed_issues(fed: DataFrame, requests: DataFrame, current: DataFrame) -> DataFrame:
    """Bars that the feed answered but the bar table lacks or holds with another close or volume.

    Of several requests for a bar the latest counts. NULL differs from any number.
    """
    latest = F.max(F.struct("requested_at", "request_id", "close", "volume")).alias("_f")
    feed = (fed.join(requests.select("request_id", "requested_at"), "request_id").groupBy(*KEY).agg(latest)
            .select(*KEY, F.col("_f.close").alias("feed_close"), F.col("_f.volume").alias("feed_volume")))
    held = current.select(*KEY, F.col("close").alias("bar_close"), F.col("volume").alias("bar_volume"), F.lit(True).alias("_held"))
    equal = F.col("feed_close").eqNullSafe(F.col("bar_close")) & F.col("feed_volume").eqNullSafe(F.col("bar_volume"))
    issue = F.when(F.col("_held").isNull(), F.lit("missing")).when(~equal, F.lit("different"))
    return (feed.join(held, KEY, "left").withColumn("issue", issue).where("issue is not null")
            .select(*KEY, "issue", "feed_close", "bar_close", "feed_volume", "bar_volume"))


def consolidated_bars(loads: DataFrame, fed: DataFrame, today) -> DataFrame:
    """The best bar per symbol and day from raw loads and feed answers, both with ``loaded_at``.

    Spellings of a symbol that differ by case or outer spaces are one symbol,
    and a date at any time of day is that day. Only usable rows compete, so an
    unusable one never hides another. The latest wins, then the greatest
    values, then a load before an answer.
    """
    values = ["close", "volume", "open", "high", "low"]
    both = [df.select(F.upper(F.trim("stock")).alias("symbol"), F.to_date("date").cast("timestamp_ntz").alias("day"), "loaded_at", *values, F.lit(source).alias("source"))
            for df, source in ((loads, "load"), (fed, "feed"))]
    usable = (F.col("symbol") != "") & F.col("volume").isNotNull() & (F.col("day") <= midnight(today)) & (F.col("close") > 0)
    for price in ("open", "high", "low", "close"):
        usable = usable & is_finite(F.col(price))
    best = F.max(F.struct("loaded_at", *values, "source")).alias("_w")  # "load" sorts after "feed"
    return (both[0].unionByName(both[1]).where(usable).groupBy("symbol", "day").agg(best)
            .select("symbol", "day", *[f"_w.{c}" for c in ("open", "high", "low", "close", "volume", "loaded_at", "source")]))
