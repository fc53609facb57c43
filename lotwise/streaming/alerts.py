"""Alerts for carparks that are nearly full or have stopped reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators import series
from lotwise.operators.rows import scalar_aggregate, get_time_range
from lotwise.plans.incremental import replace_rows
from lotwise.runtime import checkpoint
from lotwise.streaming.job import (
    StreamJob,
    append_batch,
    build_arrivals_spec,
    list_partitions_from,
    read_rows_since,
)
from lotwise.warehouse import TableSpec, Warehouse, by_date, columns

# Free-lot percentage thresholds for raising and clearing an alert. The hysteresis band between
# them prevents flapping.
RAISE_AT_PERCENT = 5
CLEAR_AT_PERCENT = 15

MAX_REPORT_GAP = clock.HOUR

CAR_REPORTS = build_arrivals_spec("alert_reports", series.POINT_INPUT_SCHEMA)
ALERT_LOG = TableSpec(
    "full_alerts",
    columns(
        "carpark_id string, date_time timestamp_ntz, alert string, free_lots bigint, "
        "capacity bigint"
    ),
    by_date("date_time"),
)
# State for carparks that have an open alert or appeared in the last batch. Each row also stores
# that batch's starting state, so replaying the batch is idempotent.
OPEN_ALERTS = TableSpec(
    "state/open_alerts",
    columns("carpark_id string, alert string, before string, batch_id bigint"),
)

# One row per interval of regular reports and the gap after it, partitioned by the gap's end date.
# Open gaps are in the null partition, which every batch rewrites.
SILENCES = TableSpec(
    "silences",
    columns(
        "carpark_id string, last_seen timestamp_ntz, back_at timestamp_ntz, silent_minutes bigint"
    ),
    by_date("back_at", "back_date"),
    columns("first_seen timestamp_ntz, is_silence boolean"),
)


def detect_alert_events(points: DataFrame, prior_states: DataFrame) -> DataFrame:
    """Return the points that raise or clear an alert, starting from each carpark's ``before`` state.

    Only points outside the hysteresis band can change the state. Among those, an event is a point
    whose state differs from the previous one.
    """
    scaled_free_lots = F.col("free_lots") * 100
    capacity = F.col("capacity")
    alert_state = F.when(
        scaled_free_lots <= capacity * RAISE_AT_PERCENT, "raised"
    ).when(scaled_free_lots >= capacity * CLEAR_AT_PERCENT, "cleared")
    outside_band = points.withColumn("alert", alert_state).filter(
        F.col("alert").isNotNull()
    )
    with_prior_state = outside_band.join(
        prior_states.select("carpark_id", "before"), "carpark_id"
    )
    previous_state = F.coalesce(
        F.lag("alert").over(series.time_ordered_window("carpark_id")), "before"
    )
    flagged = with_prior_state.withColumn("changes", F.col("alert") != previous_state)
    return flagged.filter("changes").select(*ALERT_LOG.columns)


def _update_alert_log(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Recompute the alert log for each carpark in the batch, from its earliest new report."""
    reports_table, log_table, state_table = map(
        warehouse.table, (CAR_REPORTS, ALERT_LOG, OPEN_ALERTS)
    )
    new_reports = series.filter_car_reports(batch)
    if not append_batch(reports_table, new_reports, batch_id):
        return
    start_times = checkpoint(
        new_reports.groupBy("carpark_id").agg(F.min("date_time").alias("since"))
    )
    old_events = checkpoint(read_rows_since(log_table, start_times, "carpark_id"))
    prior_states = checkpoint(
        _get_prior_states(start_times, old_events, state_table.read(), batch_id)
    )
    new_events = checkpoint(
        detect_alert_events(
            series.points(read_rows_since(reports_table, start_times, "carpark_id")),
            prior_states,
        )
    )

    latest_alerts = new_events.groupBy("carpark_id").agg(
        F.max_by("alert", "date_time").alias("alert")
    )
    updated_states = prior_states.join(latest_alerts, "carpark_id", "left").withColumns(
        {"alert": F.coalesce("alert", "before"), "batch_id": F.lit(batch_id)}
    )

    def merge_states(stored: DataFrame) -> DataFrame:
        still_open = stored.filter(F.col("alert") == "raised").join(
            prior_states, "carpark_id", "anti"
        )
        return still_open.unionByName(updated_states)

    state_table.rewrite(merge_states)
    replace_rows(log_table, old_events, new_events)


def _get_prior_states(
    start_times: DataFrame,
    later_events: DataFrame,
    stored_states: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Return each carpark's alert state just before its start time.

    Events alternate, so the prior state is the opposite of the next event, if there is one.
    """
    next_events = later_events.groupBy("carpark_id").agg(
        F.min_by("alert", "date_time").alias("next")
    )
    prior_state = (
        F.when(F.col("batch_id") == batch_id, F.col("before"))
        .when(F.col("next") == "raised", "cleared")
        .when(F.col("next") == "cleared", "raised")
        .otherwise(F.coalesce("alert", F.lit("cleared")))
    )
    joined = start_times.join(next_events, "carpark_id", "left").join(
        stored_states, "carpark_id", "left"
    )
    return joined.select("carpark_id", prior_state.alias("before"))


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge reporting intervals at most ``MAX_REPORT_GAP`` apart and measure the remaining gaps."""
    window = Window.partitionBy("carpark_id").orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        series.with_run_number(
            intervals, window, F.col("first_seen") <= max_previous_end + MAX_REPORT_GAP
        )
        .groupBy("carpark_id", "run")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("back_at", F.lead("first_seen").over(window))
    )
    gap_end = F.coalesce("back_at", scalar_aggregate(intervals, F.max("last_seen")))
    exceeds_max_gap = gap_end > F.col("last_seen") + MAX_REPORT_GAP
    return merged.withColumns(
        {
            "silent_minutes": F.floor(clock.seconds_between("last_seen", gap_end) / 60),
            "is_silence": F.col("carpark_id").isNotNull() & exceeds_max_gap,
        }
    )


def _update_report_gaps(warehouse: Warehouse, batch: DataFrame, _: int) -> None:
    """Merge the batch into the stored intervals. They are the only state; merging is idempotent."""
    # Keep rows with no carpark or lot count under a null ID, because they still advance event time.
    carpark_id = F.when(F.col("lots_available").isNotNull(), F.col("carpark_id")).alias(
        "carpark_id"
    )
    # Reports in the same clock hour always share an interval, so pre-aggregate them before sorting.
    hourly_intervals = batch.groupBy(
        carpark_id, clock.period_number("date_time", MAX_REPORT_GAP)
    ).agg(F.min("date_time").alias("first_seen"), F.max("date_time").alias("last_seen"))
    new_intervals = checkpoint(
        hourly_intervals.select("carpark_id", "first_seen", "last_seen")
    )
    if time_range := get_time_range(new_intervals, "first_seen"):
        table = warehouse.table(SILENCES)
        table.rewrite(
            lambda stored: merge_intervals(
                stored.select(*new_intervals.columns).unionByName(new_intervals)
            ),
            [None, *list_partitions_from(table, min(time_range).date())],
        )


def read_outages(warehouse: Warehouse) -> DataFrame:
    """Read the reporting gaps that are long enough to count as outages."""
    return (
        warehouse.table(SILENCES).read().filter("is_silence").select(*SILENCES.columns)
    )


FULL_ALERTS_JOB = StreamJob("full_alerts", _update_alert_log)
SILENT_CARPARKS_JOB = StreamJob("silent_carparks", _update_report_gaps)
