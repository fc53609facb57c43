"""Tests that merges are order-independent, idempotent and safe to retry."""

from datetime import date

import pytest

from lotwise.plans import incremental, merges, summaries
from tests.faults import Stopped, stop_during_swap
from tests.support import assert_rows, list_data_files, make_df, time

MONDAY, TUESDAY, FRIDAY = (time(f"2020-01-{day:02} 08:00") for day in (6, 7, 10))
INITIAL_ROWS = [
    (MONDAY, "A", "C", 1, 9, MONDAY),
    (MONDAY, "B", "C", 2, 9, MONDAY),
    (MONDAY, None, None, 3, 9, MONDAY),
    (TUESDAY, "A", "C", 4, 9, TUESDAY),
]
RERUN_ROWS = [
    (MONDAY, "A", "C", 7, 9, FRIDAY),
    (MONDAY, "A", "C", 7, 9, FRIDAY),
    (MONDAY, None, None, None, None, FRIDAY),
]
MERGED_ROWS = [*RERUN_ROWS, INITIAL_ROWS[1], INITIAL_ROWS[3]]


def reports(spark, rows):
    return make_df(spark, "staged_availability", rows)


@pytest.mark.parametrize(
    "deliveries",
    [(INITIAL_ROWS, RERUN_ROWS, RERUN_ROWS), (RERUN_ROWS, INITIAL_ROWS, INITIAL_ROWS)],
)
def test_rerun_upserts_rows_regardless_of_batch_order(spark, warehouse, deliveries):
    for batch in deliveries:
        merges.merge_lot_reports(warehouse, reports(spark, batch))
    assert_rows(warehouse.table(merges.LOT_REPORTS).rows(), MERGED_ROWS)


def test_interrupted_merge_can_be_retried_without_rewriting_other_partitions(
    spark, warehouse
):
    table = warehouse.table(merges.LOT_REPORTS)
    merges.merge_lot_reports(warehouse, reports(spark, INITIAL_ROWS))
    tuesday_files = list_data_files(f"{table.path}/fact_date=2020-01-07")
    with stop_during_swap(table.spec), pytest.raises(Stopped):
        merges.merge_lot_reports(warehouse, reports(spark, RERUN_ROWS))
    merges.merge_lot_reports(warehouse, reports(spark, RERUN_ROWS))
    assert_rows(table.rows(), MERGED_ROWS)
    assert tuesday_files and tuesday_files <= list_data_files(table.path)


def test_new_slot_is_merged_without_rewriting_partition(spark, warehouse):
    table = warehouse.table(merges.LOT_REPORTS)
    noon = time("2020-01-06 12:00")
    merges.merge_lot_reports(warehouse, reports(spark, INITIAL_ROWS))
    initial_files = list_data_files(table.path)
    new_rows = [(noon, "A", "C", 5, 9, noon)]
    merges.merge_lot_reports(warehouse, reports(spark, new_rows))
    assert initial_files < list_data_files(table.path)
    assert_rows(table.rows(), [*INITIAL_ROWS, *new_rows])


def test_sync_slots_avoids_unnecessary_writes(spark, warehouse):
    table = warehouse.table(merges.LOT_REPORTS)

    def sync(rows):
        incremental.sync_slots(
            table, reports(spark, rows), [MONDAY], [MONDAY.date()], "date_time"
        )
        assert_rows(table.rows(), rows)
        return list_data_files(table.path)

    initial_files = sync(RERUN_ROWS)
    assert sync(RERUN_ROWS) == initial_files
    assert sync([*RERUN_ROWS, *RERUN_ROWS[:1] * 20_001]) > initial_files
    assert not sync([*RERUN_ROWS[1:], INITIAL_ROWS[0]]) & initial_files


def test_daily_stats_include_out_of_order_batches(spark, warehouse):
    for batch_id, rows in ((2, RERUN_ROWS), (1, INITIAL_ROWS), (2, RERUN_ROWS)):
        summaries.merge_daily_lot_type_stats(warehouse, reports(spark, rows), batch_id)
    merged_df = summaries.read_daily_lot_type_stats(warehouse, 2).filter(
        "carpark_id = 'A'"
    )
    assert_rows(
        merged_df.select("row_count", "average_lots_available"), [(3, 5.0), (1, 4.0)]
    )


def test_daily_stats_apply_replayed_batch_exactly_once(spark, warehouse):
    path = warehouse.table(summaries.DAILY_LOT_TYPE_STATS).path
    summaries.merge_daily_lot_type_stats(warehouse, reports(spark, INITIAL_ROWS), 1)
    tuesday_files = list_data_files(f"{path}/stat_date=2020-01-07")
    for _ in range(2):
        late_df = reports(spark, [*RERUN_ROWS, (MONDAY, "N", "C", None, 9, FRIDAY)])
        summaries.merge_daily_lot_type_stats(warehouse, late_df, 2)
    assert_rows(
        summaries.read_daily_lot_type_stats(warehouse, 2),
        [
            (date(2020, 1, 6), "A", "C", 3, 7, 1, 5.0, "updated"),
            (date(2020, 1, 6), "B", "C", 1, 2, 2, 2.0, "kept"),
            (date(2020, 1, 6), "N", "C", 1, None, None, None, "inserted"),
            (date(2020, 1, 6), None, None, 2, 3, 3, 3.0, "updated"),
            (date(2020, 1, 7), "A", "C", 1, 4, 4, 4.0, "kept"),
        ],
    )
    assert tuesday_files and tuesday_files <= list_data_files(path)


def test_merging_existing_timestamps_adds_no_rows(spark, warehouse):
    for batch in (RERUN_ROWS, INITIAL_ROWS, INITIAL_ROWS):
        merges.merge_times(warehouse, reports(spark, batch))
    stored_df = warehouse.table(merges.UNIQUE_TIME).rows()
    assert_rows(
        stored_df, [(MONDAY, 8, 6, 2, 1, 2020, 1), (TUESDAY, 8, 7, 2, 1, 2020, 2)]
    )


def test_register_merge_inserts_updates_and_deactivates(spark, warehouse):
    may = time("2019-05-25 03:00")
    june = time("2019-06-25 03:00")
    may_snapshot = [
        (name, "old", 1.0, 1.0, may) for name in ("same", "moved", "closed")
    ]
    june_snapshot = [(name, None, 2.0, 2.0, june) for name in ("moved", "new")]
    june_snapshot.append(("same", "old", 1.0, 1.0, june))
    for snapshot in (may_snapshot, june_snapshot, june_snapshot, may_snapshot):
        merges.merge_register(warehouse, make_df(spark, "staged_carparks", snapshot))
    assert_rows(
        warehouse.table(merges.CURRENT_CARPARKS).rows(),
        [
            ("same", "old", 1.0, 1.0, may, june, 2, True),
            ("moved", None, 2.0, 2.0, may, june, 2, True),
            ("closed", "old", 1.0, 1.0, may, may, 1, False),
            ("new", None, 2.0, 2.0, june, june, 1, True),
        ],
    )
    assert_rows(
        warehouse.table(merges.REGISTER_MERGES).rows(),
        [(may, 3, 0, 0), (june, 1, 1, 1), (june, 0, 0, 0), (june, 0, 0, 0)],
    )
