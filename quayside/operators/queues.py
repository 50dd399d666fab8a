"""Queues outside the terminals, and what a month brought to each terminal.

Both build on a vessel's stays. Stays end with their day at the latest, so a silence
of more than a day always lies between two stays, and every stay lies in one month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.timecols import epoch_seconds, hours_of, month_of, seconds_between, time_bucket
from quayside.operators.sequence import bucketed_last_before, bucketed_running_sum, deal
from quayside.operators.tracks import is_sea, is_transition

#: Bits of the times that overtaking is counted by: enough until the year 2242.
TIME_BITS = 33


def with_previous_ping(annotated: DataFrame) -> DataFrame:
    """Add ``previous_ts`` to each stay: the vessel's last ping before it."""
    return bucketed_last_before(annotated, ["mmsi"], ["ts"], "last_ts", "previous_ts")


def _silent(hours: float) -> Column:
    return F.coalesce(seconds_between(F.col("previous_ts"), F.col("ts")) > int(hours * 3600), F.lit(False))


def queued_arrivals(annotated: DataFrame, hours: float = 24) -> DataFrame:
    """Arrivals straight from open water, with ``queue_start``: when the vessel's queueing began.

    A silence of more than ``hours`` (a day at least) ends a queue, so a vessel that
    was not heard for so long just before it arrived has not queued.
    """
    from_sea = is_sea(F.col("previous_zone"))
    begins = F.col("is_sea") & (~from_sea | _silent(hours))
    marked = with_previous_ping(annotated).withColumn("_begin", F.when(begins, F.col("ts")))
    return (bucketed_last_before(marked, ["mmsi"], ["ts"], "_begin", "queue_start")
            .where(F.col("is_terminal") & from_sea & ~_silent(hours))
            .select("mmsi", "zone", "queue_start", F.col("ts").alias("arrival_ts")))


def count_overtaking(queued: DataFrame) -> DataFrame:
    """Rows (mmsi, arrival_ts, overtook, overtaken_by): with how many others of its zone each changed places.

    Of two vessels, the starts agree in their leading bits up to the one that tells which
    came first. So each row joins one block for every bit, where the other half of the
    block holds those that came earlier or later; a sweep by arrival then counts the ones
    that changed places. That takes a fixed number of rows for each arrival, never pairs,
    and blocks are swept hour by hour, so a busy terminal is spread over many tasks.
    """
    block = ["zone", "bit", "block"]
    halves = (queued.select("mmsi", "zone", "arrival_ts", epoch_seconds(F.col("queue_start")).alias("start"),
                            epoch_seconds(F.col("arrival_ts")).alias("end"),
                            time_bucket(F.col("arrival_ts"), 3600).alias("bucket"),
                            F.explode(F.sequence(F.lit(0), F.lit(TIME_BITS - 1))).alias("bit"))
              .withColumn("half", F.expr("shiftright(start, bit)"))
              .withColumns({"block": F.expr("shiftright(half, 1)"), "late": F.col("half") % 2})
              .withColumn("early", 1 - F.col("late")).drop("half", "start"))
    halves = deal(halves, *block, "bucket")
    in_hour = Window.partitionBy(*block, "bucket")
    hours = Window.partitionBy(*block)
    sooner, rest = (Window.unboundedPreceding, -1), F.lit(0)
    others = (halves.groupBy(*block, "bucket").agg(F.sum("late").alias("late"), F.sum("early").alias("early"))
              .select(*block, "bucket",
                      F.sum("late").over(hours.orderBy("bucket").rowsBetween(*sooner)).alias("late_before"),
                      F.sum("early").over(hours.orderBy(F.desc("bucket")).rowsBetween(*sooner)).alias("early_after")))
    late_before = F.sum("late").over(in_hour.orderBy("end").rangeBetween(*sooner))
    early_after = F.sum("early").over(in_hour.orderBy(F.desc("end")).rangeBetween(*sooner))
    swept = halves.withColumns({"_late": late_before, "_early": early_after}).join(others, [*block, "bucket"])
    return swept.groupBy("mmsi", "arrival_ts").agg(
        F.sum(F.col("late") * (F.coalesce("_early", rest) + F.coalesce("early_after", rest))).alias("overtook"),
        F.sum(F.col("early") * (F.coalesce("_late", rest) + F.coalesce("late_before", rest))).alias("overtaken_by"))


def anchorage_queue(queued: DataFrame) -> DataFrame:
    """How long each of the ``queued_arrivals`` queued, behind how many, and who overtook whom.

    ``ahead`` counts those of the same zone that were queueing when the vessel came,
    ``overtook`` those that came earlier and arrived later, ``overtaken_by`` those that
    came later and arrived earlier. Equal times are neither earlier nor later.
    """
    came = queued.select("zone", F.col("queue_start").alias("ts"), F.lit(1).alias("came"), F.lit(1).alias("change"))
    left = queued.select("zone", F.col("arrival_ts").alias("ts"), F.lit(0).alias("came"), F.lit(-1).alias("change"))
    moments = (came.unionByName(left).groupBy("zone", "ts").agg(F.sum("came").alias("came"), F.sum("change").alias("change"))
               .withColumn("bucket", F.to_date("ts")))
    ahead = bucketed_running_sum(moments, ["zone"], "ts", "change", "queueing").select(
        "zone", F.col("ts").alias("queue_start"), (F.col("queueing") - F.col("came")).alias("ahead"))
    return (queued.join(ahead, ["zone", "queue_start"]).join(count_overtaking(queued), ["mmsi", "arrival_ts"])
            .select("mmsi", "zone", "queue_start", "arrival_ts",
                    seconds_between(F.col("queue_start"), F.col("arrival_ts")).alias("queue_seconds"),
                    "ahead", "overtook", "overtaken_by"))


def monthly_traffic(annotated: DataFrame, hours: float = 24) -> DataFrame:
    """Per month and terminal zone: arrivals, distinct vessels and the seconds that they spent there.

    A vessel is there between two neighbouring pings in the zone, at most ``hours`` (up
    to a day) apart. Time across the end of a month goes to both months.
    """
    ts, since = F.col("ts"), F.col("since")
    goes_on = ~is_transition() & ~_silent(hours)
    month_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    stays = (with_previous_ping(annotated).where("is_terminal")
             .withColumn("since", F.when(goes_on, F.col("previous_ts")).otherwise(ts))
             .withColumn("month_start", month_start))

    def part(month: Column, start: Column, end: Column, arrivals: Column) -> Column:
        return F.struct(month.alias("month"), F.greatest(seconds_between(start, end), F.lit(0)).alias("seconds"),
                        arrivals.cast("long").alias("arrivals"))
    this_month = part(month_of(ts), F.greatest(since, "month_start"), F.col("last_ts"), is_transition())
    month_before = part(month_of(since), since, F.col("month_start"), F.lit(0))
    return (stays.select("mmsi", "zone", F.explode(F.array(this_month, month_before)).alias("part"))
            .select("mmsi", "zone", "part.*")
            .groupBy("month", "zone", "mmsi").agg(F.sum("seconds").alias("seconds"), F.sum("arrivals").alias("arrivals"))
            .groupBy("month", "zone").agg(F.sum("arrivals").alias("arrivals"), F.count("*").alias("vessels"),
                                          F.sum("seconds").alias("seconds")))


def monthly_report(traffic: DataFrame, queued: DataFrame, capacity: DataFrame) -> DataFrame:
    """The ``monthly_traffic`` in hours, with the use of the berths and the mean hours of queueing."""
    waited = hours_of(seconds_between(F.col("queue_start"), F.col("arrival_ts")))
    queues = queued.groupBy(month_of(F.col("arrival_ts")).alias("month"), "zone").agg(F.avg(waited).alias("queue_hours"))
    month_hours = 24 * F.dayofmonth(F.last_day(F.to_date(F.concat("month", F.lit("-01")))))
    vessel_hours = hours_of(F.col("seconds"))
    return (traffic.join(capacity, "zone", "left").join(queues, ["month", "zone"], "left")
            .select("month", "zone", "arrivals", "vessels", vessel_hours.alias("vessel_hours"), "berths",
                    F.when(F.col("berths") > 0, vessel_hours / (F.col("berths") * month_hours)).alias("berth_use"),
                    "queue_hours"))
