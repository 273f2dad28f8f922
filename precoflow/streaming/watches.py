"""Streams that keep a table of what they know and publish it after every batch:
downloads that stopped growing, and weekly means of files that land late.

The known facts are a versioned table, one version per batch. A batch reads the version before its own
and writes its own whole, so one that is repeated after a stop gives the same again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from precoflow.functions.prices import collection_date, currency_price
from precoflow.plans.quotes import MAIN_FUELS
from precoflow.versions import latest_version, write_version

PARTIAL = ".crdownload"
# A week's mean price is published this many days after its Monday.
CLOSES_AFTER_DAYS = 240


def _start(stream: DataFrame, update, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _file_states(listings: DataFrame) -> DataFrame:
    """Listings as file states: ``since`` is the first snapshot of an unbroken series of listings with this length."""
    partial = F.col("path").endswith(PARTIAL)
    return listings.select(
        "dir", F.when(partial, F.expr(f"left(path, length(path) - {len(PARTIAL)})")).otherwise(F.col("path")).alias("name"),
        partial.alias("partial"), "length", F.col("snapshot").cast("int").alias("since"), F.col("snapshot").cast("int").alias("snapshot"),
    )


def newest_states(states: DataFrame) -> DataFrame:
    """One state per file: its latest length and since when every listing of it has shown that."""
    file = ["dir", "name", "partial"]
    latest = F.max(F.struct("snapshot", "length")).over(Window.partitionBy(*file))
    marked = states.withColumn("last", latest)
    other = F.when(F.col("length") != F.col("last.length"), F.col("snapshot"))
    changed = marked.withColumn("changed", F.max(other).over(Window.partitionBy(*file)))
    same = F.when(F.col("changed").isNull() | (F.col("snapshot") > F.col("changed")), F.col("since"))
    return changed.groupBy(*file).agg(
        F.max("last.length").alias("length"), F.min(same).alias("since"), F.max("last.snapshot").alias("snapshot")
    )


def stalled_downloads(states: DataFrame) -> DataFrame:
    """``(dir, path, length, stalled_since)``: partial downloads in their folder's latest snapshot that have kept
    their length since an earlier listing and whose finished file isn't there."""
    latest = states.groupBy("dir").agg(F.max("snapshot").alias("snapshot"))
    present = states.join(latest, ["dir", "snapshot"])
    finished = present.where(~F.col("partial")).select("dir", "name")
    stalled = present.where(F.col("partial") & (F.col("since") < F.col("snapshot"))).join(finished, ["dir", "name"], "left_anti")
    return stalled.select("dir", F.concat("name", F.lit(PARTIAL)).alias("path"), "length", F.col("since").alias("stalled_since"))


def start_stalled_watch(
    listings: DataFrame, states_path: str, result_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Follows folder listings ``(dir, snapshot, path, length)`` whose snapshots arrive in order and publishes the
    downloads that have stalled after every batch. A snapshot may be cut across batches, and rows listed twice count once."""

    def update(batch: DataFrame, number: int) -> None:
        states = _file_states(batch)
        known = latest_version(batch.sparkSession, states_path, before=number)
        if known is not None:
            states = known.unionByName(states)
        write_version(newest_states(states), states_path, number)
        write_version(stalled_downloads(latest_version(batch.sparkSession, states_path)), result_path, number)

    return _start(listings, update, checkpoint, trigger)


def weekly_sums(quotes: DataFrame, products=MAIN_FUELS, closes_after: int = CLOSES_AFTER_DAYS) -> DataFrame:
    """Per fuel and week: how many quotes landed on time and late, and the sums of their prices."""
    rows = quotes.where(F.col("product").isin(list(products))).select(
        "product", collection_date("collected_on").alias("day"), currency_price("price_raw").alias("price"), "landed_at"
    ).where("price > 0 AND day IS NOT NULL").withColumn("week", F.trunc("day", "week"))
    closes = F.to_timestamp(F.concat(F.date_add("week", closes_after).cast("string"), F.lit(" 00:00:00+00:00")))
    on_time = F.col("landed_at") < closes
    return rows.groupBy("product", "week").agg(
        F.count_if(on_time).alias("on_time_quotes"), F.count_if(~on_time).alias("late_quotes"),
        F.sum(F.when(on_time, F.col("price")).otherwise(0.0)).alias("on_time_sum"),
        F.sum(F.when(on_time, 0.0).otherwise(F.col("price"))).alias("late_sum"),
        F.max("landed_at").alias("seen_until"),
    )


def weekly_means(sums: DataFrame) -> DataFrame:
    """Each fuel's mean price per week from the quotes on time, and what it would be with the late ones."""
    both = (F.col("on_time_sum") + F.col("late_sum")) / (F.col("on_time_quotes") + F.col("late_quotes"))
    mean = F.try_divide("on_time_sum", "on_time_quotes")
    return sums.select("product", "week", "on_time_quotes", "late_quotes", mean.alias("mean_price"), both.alias("revised_price"))


def start_weekly_prices(
    quotes: DataFrame, sums_path: str, published_path: str, checkpoint: str, trigger: dict | None = None,
    closes_after: int = CLOSES_AFTER_DAYS,
) -> StreamingQuery:
    """Sums up quotes as they land and publishes the weeks that are closed: those whose closing day, ``closes_after``
    days past their Monday, lies before the latest landing seen. A batch repeated after a stop counts once."""

    def update(batch: DataFrame, number: int) -> None:
        sums = weekly_sums(batch, closes_after=closes_after)
        known = latest_version(batch.sparkSession, sums_path, before=number)
        if known is not None:
            totals = [F.sum(c).alias(c) for c in ("on_time_quotes", "late_quotes", "on_time_sum", "late_sum")]
            sums = known.unionByName(sums).groupBy("product", "week").agg(*totals, F.max("seen_until").alias("seen_until"))
        write_version(sums, sums_path, number)
        sums = latest_version(batch.sparkSession, sums_path)
        now = sums.agg(F.max("seen_until")).first()[0]
        closed = F.date_add("week", closes_after) <= F.lit(now).cast("date")
        write_version(weekly_means(sums.where(closed)), published_path, number)

    return _start(quotes, update, checkpoint, trigger)
