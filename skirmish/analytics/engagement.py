"""Device engagement metrics: sessions, low-battery episodes, concurrency, active devices and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from skirmish.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    timestamp_to_utc_date,
    floor_div,
    week_start,
)
from skirmish.game.curation import READING_KEY, filter_valid_positions
from skirmish.operators.sequences import runs, sessionize, with_recent
from skirmish.rules import LOW_BATTERY, REPORT_INTERVAL_MS

SESSION_GAP_MS = 5 * MINUTE_MS
ONLINE_TIMEOUT_MS = MINUTE_MS
MIN_LOW_BATTERY_READINGS = 3
ACTIVITY_WINDOWS_DAYS = (1, 7, 28)

_SWEEP_BLOCK_MS = 10 * MINUTE_MS


def count_missed_reports(gap_ms: Column) -> Column:
    """Return the number of reports missed during a gap, rounded to the nearest integer."""
    return greatest(
        floor_div(gap_ms + REPORT_INTERVAL_MS // 2, REPORT_INTERVAL_MS) - 1, lit(0)
    )


def play_sessions(readings: DataFrame) -> DataFrame:
    """Sessionize readings by device and count the missed reports in each session."""
    reports = filter_valid_positions(readings).select(*READING_KEY)
    gap_ms = coalesce(col("ts") - col("prev_ts"), lit(0))
    return sessionize(
        with_recent(reports, ["device_id"], [], SESSION_GAP_MS, distinct=True),
        ["device_id"],
        SESSION_GAP_MS,
        nb_readings=(F.sum, lit(1)),
        longest_gap_ms=(F.max, gap_ms),
        nb_missed=(F.sum, count_missed_reports(gap_ms)),
    )


def low_battery_episodes(readings: DataFrame) -> DataFrame:
    """Find sustained low-battery episodes and whether the device then recovered or stopped reporting."""
    reports = (
        filter_valid_positions(readings)
        .groupBy(*READING_KEY)
        .agg(bool_or(col("status").eqNullSafe(LOW_BATTERY)).alias("is_low"))
    )
    has_recovered = col("next_ts") - col("end_ts") <= SESSION_GAP_MS
    return (
        runs(reports, ["device_id"], "is_low", max_gap_ms=SESSION_GAP_MS)
        .filter(col("is_low") & (col("nb_rows") >= MIN_LOW_BATTERY_READINGS))
        .select(
            "device_id",
            "start_ts",
            "end_ts",
            col("nb_rows").alias("nb_readings"),
            when(has_recovered, "recovered").otherwise("silence").alias("ended_by"),
        )
    )


def peak_concurrent_devices(readings: DataFrame) -> DataFrame:
    """Compute daily peak concurrency, treating a device as online for one minute after each reading.

    Runs a sweep line over session start and end events in ten-minute blocks. The daily peak is
    derived from each block's net change and local maximum.
    """
    sessions = sessionize(
        filter_valid_positions(readings), ["device_id"], ONLINE_TIMEOUT_MS
    )
    offline_at = col("end_ts") + ONLINE_TIMEOUT_MS
    days = sequence(floor_div("start_ts", DAY_MS), floor_div(offline_at - 1, DAY_MS))
    start = greatest("start_ts", col("day") * DAY_MS)
    end = least(offline_at, (col("day") + 1) * DAY_MS)

    def build_event(ts: Column, delta: int, online_ms: Column) -> Column:
        return struct(
            ts.alias("ts"), lit(delta).alias("change"), online_ms.alias("online_ms")
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("change", "online_ms")]
    running_counts = (
        sessions.withColumn("day", explode(days))
        .select(
            "day",
            inline(
                array(build_event(start, 1, end - start), build_event(end, -1, lit(0)))
            ),
        )
        .groupBy("day", floor_div("ts", _SWEEP_BLOCK_MS).alias("block"), "ts")
        .agg(*sum_exprs)
        .withColumn(
            "rise",
            F.sum("change").over(Window.partitionBy("block", "day").orderBy("ts")),
        )
    )
    block_stats = running_counts.groupBy("block", "day").agg(
        *sum_exprs, F.max(struct("rise", (-col("ts")).alias("earliness"))).alias("top")
    )
    online_at_block_start = F.sum("change").over(
        Window.partitionBy("day").orderBy("block")
    ) - col("change")
    return (
        block_stats.withColumn(
            "top", col("top").withField("rise", online_at_block_start + col("top.rise"))
        )
        .groupBy(date_from_unix_date(col("day").cast("int")).alias("date"))
        .agg(
            F.max("top")["rise"].alias("peak_devices"),
            (-F.max("top")["earliness"]).alias("peak_ts"),
            F.sum("online_ms").alias("online_ms"),
        )
    )


def _collect_active_periods(readings: DataFrame, period: Column) -> DataFrame:
    """Collect each device's active `periods` into a sorted array of dates, bounded in size by the date range.

    Activity is based on arrival time because device clocks can be off by decades.
    """
    activity = readings.filter(col("device_id").isNotNull()).select(
        "device_id", period.alias("period")
    )
    return (
        activity.distinct()
        .groupBy("device_id")
        .agg(sort_array(collect_list("period")).alias("periods"))
    )


def rolling_active_devices(readings: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active device counts and new devices for every date.

    Each active day counts a device until the window expires or its next active day, whichever is first.
    Only those start and expiry events are emitted, and a running sum by date gives the counts.
    """
    active_days = _collect_active_periods(
        readings, timestamp_to_utc_date("received_at")
    ).select("periods", posexplode("periods").alias("position", "date"))
    next_active_date = get("periods", col("position") + 1)

    def build_event(date: Column, window_days: int | None, is_new: Column) -> Column:
        return struct(
            date.alias("date"),
            lit(window_days).cast("int").alias("expired"),
            is_new.alias("is_new"),
        )

    events = [build_event(col("date"), None, col("position") == 0)] + [
        build_event(least(date_add("date", days), next_active_date), days, lit(False))
        for days in ACTIVITY_WINDOWS_DAYS
    ]
    active_count = count_if(col("expired").isNull())
    net_changes = {
        f"active_{days}d": active_count - count_if(col("expired") == days)
        for days in ACTIVITY_WINDOWS_DAYS
    }
    daily_changes = (
        active_days.select(inline(array(*events)))
        .groupBy("date")
        .agg(
            active_count.alias("visitors"),
            count_if("is_new").alias("new_devices"),
            *(net_change.alias(name) for name, net_change in net_changes.items()),
        )
    )
    date_window = Window.orderBy("date")
    running_counts = daily_changes.select(
        col("date").alias("since"),
        date_sub(lead("date").over(date_window), 1).alias("until"),
        F.max(when(col("visitors") > 0, col("date")))
        .over(Window.partitionBy())
        .alias("last_date"),
        "new_devices",
        *(F.sum(name).over(date_window).alias(name) for name in net_changes),
    )
    new_devices = when(col("date") == col("since"), col("new_devices")).otherwise(0)
    return (
        running_counts.filter(col("since") <= col("last_date"))
        .withColumn("date", explode(sequence("since", least("until", "last_date"))))
        .select("date", *net_changes, new_devices.alias("new_devices"))
    )


def weekly_retention(readings: DataFrame) -> DataFrame:
    """Compute cohort retention: the share of each week's new devices that is active in each later week."""
    cohort_activity = (
        _collect_active_periods(
            readings, week_start(timestamp_to_utc_date("received_at"))
        )
        .select(
            get("periods", 0).alias("cohort_week"), explode("periods").alias("week")
        )
        .groupBy("cohort_week", "week")
        .count()
    )
    cohorts = cohort_activity.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("week", "count"))).alias("active"),
        F.max(F.max("week")).over(Window.partitionBy()).alias("last_week"),
    )

    def get_active_count(week_offset: Column) -> Column:
        return coalesce(
            try_element_at("active", date_add("cohort_week", 7 * week_offset)), lit(0)
        )

    age_weeks = (datediff("last_week", "cohort_week") / 7).cast("int")
    return (
        cohorts.withColumn("weeks_later", explode(sequence(lit(0), age_weeks)))
        .select(
            "cohort_week",
            "weeks_later",
            get_active_count(lit(0)).alias("cohort_size"),
            get_active_count(col("weeks_later")).alias("nb_active"),
        )
        .withColumn("retention", col("nb_active") / col("cohort_size"))
    )
