"""The housing market per province: time on the market and asking prices over the months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.text import micros_between, month_start, signed_amount, trimmed_lower
from jobloom.operators.sequence import by_group_size, number_rows, shifted_values
from jobloom.plans.tables import table

#: Size of the quantile summaries; their error in rank is about 2.3 / size ** 0.9, here 0.2 %.
SUMMARY_SIZE = 2000
OPENING, CLOSING = ("listed", "relisted"), ("sold", "withdrawn")


def house_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``house_id`` and ``province`` of every house whose city names a town exactly."""
    towns = table(spark, data_dir, "towns").select(F.col("town").alias("city"), "province")
    return table(spark, data_dir, "houses").select("house_id", "city").join(towns, "city").select("house_id", "province")


def market_periods(changes: DataFrame, chunks: int | None = None) -> DataFrame:
    """``house_id``, ``opened_at``, ``closed_at`` and ``outcome`` of every closed market period.

    ``changes`` has distinct ``change_id``, ``house_id``, ``changed_at`` and
    ``status``.  A period opens with the first opening change since the last
    closing one, so only changes that begin a run of openings or closings
    matter: in these, every closing change directly follows its opening one.
    """
    if chunks is None:
        return by_group_size(changes, ["house_id"], market_periods)
    order = [F.col("changed_at").asc(), F.col("change_id").asc()]
    status = trimmed_lower("status")
    events = changes.select("change_id", "house_id", "changed_at", status.alias("outcome")).where(F.col("outcome").isin(*OPENING, *CLOSING))
    events = events.withColumn("opens", F.col("outcome").isin(*OPENING))
    runs = shifted_values(events, ["house_id"], order, ["opens"], -1, "previous_", chunks).where("NOT opens <=> previous_opens")
    turns = shifted_values(runs.drop("previous_opens"), ["house_id"], order, ["changed_at"], -1, "previous_", chunks)
    closed = turns.where(~F.col("opens") & F.col("previous_changed_at").isNotNull())
    return closed.select("house_id", F.col("previous_changed_at").alias("opened_at"), F.col("changed_at").alias("closed_at"), "outcome")


def exact_medians(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` per group, nulls left out, by numbering the values in order.

    A group of any size works, as no task needs all of its values at once.
    """
    values = df.select(*keys, value).where(F.col(value).isNotNull())
    sizes = values.groupBy(*keys).agg(F.count("*").alias("_size"))
    placed = number_rows(values, keys, [value], "_place").join(sizes, keys)
    middle = F.col("_place").between(F.floor((F.col("_size") + 1) / 2), F.ceil((F.col("_size") + 1) / 2))
    return placed.where(middle).groupBy(*keys).agg(F.avg(value).alias(name))


def province_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses sold and withdrawn per province and month, and the days until sale: mean and exact median."""
    changes = table(spark, data_dir, "listing_versions").select("change_id", "house_id", "changed_at", "status").distinct()
    days = micros_between("opened_at", "closed_at") / 86_400_000_000
    closed = market_periods(changes).join(house_provinces(spark, data_dir), "house_id").select(
        "province", month_start("closed_at").alias("close_month"), "outcome", F.when(F.col("outcome") == "sold", days).alias("days")
    )
    keys = ["province", "close_month"]
    totals = closed.groupBy(*keys).agg(
        F.count_if(F.col("outcome") == "sold").alias("sold"),
        F.count_if(F.col("outcome") == "withdrawn").alias("withdrawn"),
        F.avg("days").alias("avg_days"),
    )
    medians = exact_medians(closed, keys, "days", "median_days")
    return totals.join(medians, keys, "left").select(*keys, "sold", "withdrawn", "avg_days", "median_days")


def covering_blocks(start: str, end: str, levels: int) -> Column:
    """The fewest blocks that cover the months from ``start`` up to ``end``, as an array of ``level`` and ``block``.

    Block ``b`` of level ``l`` holds the ``2 ** l`` months from ``b * 2 ** l`` on.
    """
    return F.expr(f"""
        flatten(transform(sequence(0, {levels}), level -> transform(
            filter(
                array_distinct(array(
                    if(cast(ceil({start} / shiftleft(1, level)) AS int) % 2 = 1, cast(ceil({start} / shiftleft(1, level)) AS int), -1),
                    if(({end} div shiftleft(1, level)) % 2 = 1, cast({end} div shiftleft(1, level) AS int) - 1, -1))),
                block -> block >= 0 AND block * shiftleft(1, level) >= {start} AND (block + 1) * shiftleft(1, level) <= {end}),
            block -> named_struct('level', level, 'block', block))))""")


def month_number(time: str) -> Column:
    """Months since the beginning of our era."""
    return (F.year(time) * 12 + F.month(time)).cast("int")


def province_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile asking price per province and month, over each house's current listing.

    A listing stays current until the house's next change, often for many
    months.  It is not repeated for each: its months are covered by a few
    blocks of 1, 2, 4, ... months, prices are summarised per block, and every
    month merges the summaries of the blocks that hold it.
    """
    changes = table(spark, data_dir, "listing_versions").select("change_id", "house_id", "changed_at", "money")
    first, last = changes.select(F.min(month_number("changed_at")), F.max(month_number("changed_at"))).first()
    if first is None:
        first, last = 0, -1
    levels = max(0, last - first).bit_length()
    newest = F.max_by("money", F.struct("changed_at", "change_id"))
    monthly = changes.groupBy("house_id", (month_number("changed_at") - first).alias("start")).agg(newest.alias("money"))
    following = F.lead("start").over(Window.partitionBy("house_id").orderBy("start"))
    listed = (
        monthly.select("house_id", "start", F.coalesce(following, F.lit(last - first + 1)).alias("end"), signed_amount("money").alias("price"))
        .where("price > 0")
        .join(house_provinces(spark, data_dir), "house_id")
        .select("province", "price", F.inline(covering_blocks("start", "end", levels)))
    )
    summaries = listed.groupBy("province", "level", "block").agg(
        F.count("*").alias("priced"), F.kll_sketch_agg_bigint("price", F.lit(SUMMARY_SIZE)).alias("summary")
    )
    months = spark.range(last - first + 1).select(F.col("id").cast("int").alias("month"), F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
    months = months.withColumn("block", F.expr("cast(month div shiftleft(1, level) AS int)"))
    merged = summaries.join(months, ["level", "block"]).groupBy("province", "month").agg(
        F.sum("priced").alias("priced"), F.kll_merge_agg_bigint("summary").alias("summary")
    )
    number = F.col("month") + F.lit(first - 1)
    price_month = F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)).cast("timestamp_ntz")
    return merged.select(
        "province",
        price_month.alias("price_month"),
        "priced",
        F.kll_sketch_get_quantile_bigint("summary", F.lit(0.5)).alias("p50_eur"),
        F.kll_sketch_get_quantile_bigint("summary", F.lit(0.9)).alias("p90_eur"),
    )
