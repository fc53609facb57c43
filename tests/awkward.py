"""Generate small, seeded input tables covering edge cases where implementations differ.

All data is synthetic, including the malformed JSON and CSV. Coordinates lie on a grid so that
distances tie and fall exactly on the search radii. Timestamps cross midnight, a year boundary
and a daylight-saving gap.
"""

import csv
import io
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lotwise import feeds
from lotwise.functions.clock import SLOT, format_slot_key
from tests import payloads
from tests.support import make_arrow_table

CARPARKS = ["A1", "a1", "A1 ", "B2", "C3", "D4", "É5", "F6", "ZZ0", None]
STATIONS = ["W1", "w1", "W2", "W3", "W10", None]
ADDRESSES = [
    'BLK 1, "MAIN" ST',
    " padded ",
    "two\r\nlines\n",
    "back\\slash\\",
    "Ø😀",
    "",
    None,
]
COUNTS = [0, "7", " 12 ", "-3", "+4", 2147483647, "", None]
BAD_COUNTS = ["12.5", "n/a", 2147483648, " ", "1e2", 3.5]
NUMBERS = [0, 0.2, "27.5", " 1e1 ", -99.9, ".5", 337.5, 22.5, 360, -45, "", None]
BAD_NUMBERS = ["27,4", "NaN", "Infinity", "1e999", "1d", "0x1A", True]
BAD_TIMES = ["soon", "2020-02-30", "2020-1-5", "2020-01-05 03:00", "", None]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "[{}]",
    '{"items": [',
    "{} {}",
    "{'items': []}",
]
SCHEMA_MISMATCH_BODIES = [
    '{"items": {}, "result": []}',
    '{"items": [7], "result": {"records": ""}}',
]
SPARSE_BODIES = ["{}", '{"items": null, "result": null, "a.b": [[1, null], {"": "x"}]}']

FEED_SLOTS = [
    datetime(2019, 3, 8, 2, 30),
    datetime(2020, 1, 25, 3),
    datetime(2020, 2, 25, 3),
    datetime(2020, 2, 25, 3, 10),
    datetime(2020, 3, 8, 0, 0),
    datetime(2020, 3, 8, 2, 30),
]
SNAPSHOT_SLOTS = [datetime(2019, month, 25, 3) for month in (9, 10, 11, 12)]
STAGED_SLOTS = [
    datetime(2018, 12, 31, 23, 50),
    datetime(2019, 1, 1, 0, 20),
    *(datetime(2019, 3, 10, 1, 40) + SLOT * step for step in range(10)),
    *(SNAPSHOT_SLOTS[-1] + SLOT * step for step in range(3)),
    *(
        datetime(2019, 12, 31, 7) + SLOT * step
        for step in range(160)
        if not 120 <= step < 126
    ),
]


def write_tables(output_dir: Path, seed: int) -> None:
    """Write all eight input tables to ``output_dir``."""
    rng = Random(seed)
    tables = {
        "feed_responses": _generate_responses(rng),
        "weather_day_files": _generate_day_files(rng),
        "landing_files": _generate_landing_files(rng),
        "staged_availability": _generate_lot_reports(rng),
        "staged_temperature": _generate_readings(
            rng, [9.9, 10.0, 27.5, 28.0, 45.0, 45.1, -99.9, None]
        ),
        "staged_rainfall": _generate_readings(
            rng, [0.0] * 9 + [-0.0, 0.1, 0.2, 7.0, -99.9, None]
        ),
        "staged_carparks": _generate_snapshots(
            rng, CARPARKS, lambda: _generate_carpark_position(rng)
        ),
        "staged_stations": _generate_snapshots(
            rng, STATIONS, lambda: _generate_station_position(rng)
        ),
    }
    for name, row_generator in tables.items():
        rows = list(row_generator)
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(name, rows), Path(output_dir) / f"{name}.parquet"
        )


def _choose_weighted(rng, common_values, rare_values, rare_probability=0.04):
    return rng.choice(rare_values if rng.random() < rare_probability else common_values)


def _generate_timestamp_text(rng, slot):
    ts = slot - timedelta(seconds=rng.choice([0, 0, 61, 3 * 86400]))
    valid_timestamps = [f"{ts}", f"{ts:%FT%T}Z", f"{ts:%FT%T}+08:00", f"{ts:%F}"]
    return _choose_weighted(rng, valid_timestamps, BAD_TIMES)


def _generate_number(rng):
    return _choose_weighted(rng, NUMBERS, BAD_NUMBERS, 0.02)


def _generate_lot_counts(rng):
    counts = [_choose_weighted(rng, COUNTS, BAD_COUNTS, 0.02) for _ in range(2)]
    return (rng.choice(["C", "Y", " c", None]), *counts)


def _generate_metadata(rng, entity_ids):
    return [
        (
            rng.choice([*entity_ids, ""]),
            rng.choice(ADDRESSES),
            _generate_number(rng),
            _generate_number(rng),
        )
        for _ in range(rng.randrange(5))
    ]


def _generate_weather_body(rng, slots, indent=None):
    items = [
        (
            _generate_timestamp_text(rng, slot),
            {s: _generate_number(rng) for s in rng.sample(STATIONS, num_stations)},
        )
        for slot in slots
        for num_stations in rng.choices([0, 2, 3], k=rng.choice([1, 1, 2]))
    ]
    return payloads.make_weather_body(
        items, _generate_metadata(rng, STATIONS[:-1] * 4), indent
    )


def _generate_response_body(rng, feed, slot):
    if rng.random() < 0.2:
        return rng.choice([*MALFORMED_BODIES, *SCHEMA_MISMATCH_BODIES, *SPARSE_BODIES])
    if feed == feeds.AVAILABILITY:
        carpark_ids = rng.sample([*CARPARKS, ""], 5)
        lots_by_carpark = {
            carpark_id: [_generate_lot_counts(rng) for _ in range(rng.randrange(3))]
            for carpark_id in carpark_ids
        }
        return payloads.availability(
            _generate_timestamp_text(rng, slot), lots_by_carpark
        )
    if feed == feeds.REGISTER:
        fields = rng.choices(
            [("x", "text"), ("x", "numeric"), ("X", ""), (None, None)], k=3
        )
        return payloads.make_register_body(_generate_metadata(rng, CARPARKS), fields)
    return _generate_weather_body(rng, [slot])


def _generate_responses(rng):
    response_ids = count(1)
    requests = [
        (feed, area, slot, page)
        for feed in feeds.ALL_FEEDS
        for area in ("north", "south", "South")
        for slot in FEED_SLOTS
        for page in range(2 if feed == feeds.REGISTER else 1)
    ]
    for feed, area, slot, page in requests:
        for _ in range(rng.randrange(4)):
            fetched_at = slot + timedelta(
                days=rng.choice([0, 0, 400]), seconds=rng.random()
            )
            status = _choose_weighted(rng, [200], [500, 204, None], 0.2)
            request = (feed, area, format_slot_key(slot), page)
            row = (
                next(response_ids),
                *request,
                fetched_at,
                status,
                _generate_response_body(rng, feed, slot),
            )
            yield from [row] * rng.choice([1, 1, 2])


def _generate_day_files(rng):
    for metric in feeds.WEATHER_FEEDS:
        for area in range(5):
            slots = [
                datetime(2020, 3, 8, 1, 30) + timedelta(minutes=15 * n)
                for n in range(4)
            ]
            body = _generate_weather_body(rng, slots, indent=2)
            yield f"{area}/{metric}/2020-03-08.json", metric, (
                body if area else body[:-1]
            )


def _generate_csv_text(rng, dataset, slot):
    if dataset.endswith("info"):
        rows = _generate_metadata(rng, CARPARKS)
    elif dataset == "carpark":
        rows = [
            (_generate_timestamp_text(rng, slot), c, *_generate_lot_counts(rng))
            for c in rng.sample(CARPARKS, 5)
        ]
    else:
        rows = [
            (_generate_timestamp_text(rng, slot), s, _generate_number(rng))
            for s in rng.sample(STATIONS, 3)
        ]
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(["any", "header"])
    for row in rows:
        writer.writerows(
            _choose_weighted(rng, [[row], [row, (), row]], [[row[:-1]], [(*row, "")]])
        )
    csv_text = buffer.getvalue()
    return _choose_weighted(
        rng, [csv_text, csv_text.rstrip("\r\n")], ["\n", "", "header\n"], 0.1
    )


def _generate_landing_files(rng):
    file_ids = count(1)
    datasets = [
        "carpark",
        "temperature",
        "rainfall",
        "carpark_info",
        "weather_stations_info",
    ]
    for dataset in [*datasets, "old_carpark"]:
        for prefix in ("", "north/lake/", "south/lake/"):
            for slot in FEED_SLOTS:
                for suffix in rng.choices(
                    [".csv"] * 5 + [".csv.tmp"], k=rng.randrange(3)
                ):
                    path = f"{prefix}{dataset}_{format_slot_key(slot)}{suffix}"
                    yield next(file_ids), path, slot, _generate_csv_text(
                        rng, dataset, slot
                    )


def _generate_load_times(rng):
    """Yield ``(slot, loaded_at)`` pairs covering on-time loads, late loads and reloads."""
    delays = [timedelta(hours=1), timedelta(hours=1, microseconds=1), timedelta(days=9)]
    for slot in STAGED_SLOTS:
        yield slot, slot + _choose_weighted(rng, [timedelta(seconds=30)], delays, 0.2)
        if rng.random() < 0.1 or slot in SNAPSHOT_SLOTS:
            yield slot, slot + timedelta(days=rng.choice([2, 300]))


def _generate_lot_reports(rng):
    lot_keys = [(carpark_id, "C") for carpark_id in [*CARPARKS, "ZZ0", "ZZ0"]]
    lot_keys += [("A1", "Y"), ("A1", None), ("B2", "c")]
    for slot, loaded_at in _generate_load_times(rng):
        for carpark_id, lot_type in lot_keys:
            if rng.random() < (0.8 if carpark_id == "D4" else 0.1):
                continue
            sampled_available = _choose_weighted(
                rng, [0, 0, 0, 1, 2, 3, 11, 20], [-4, 21, 2147483647, None], 0.1
            )
            total_lots = _choose_weighted(rng, [20], [40, 0, -1, None], 0.1)
            lots_available = {"F6": 9, "C3": 0}.get(carpark_id, sampled_available)
            yield from [
                (slot, carpark_id, lot_type, lots_available, total_lots, loaded_at)
            ] * _choose_copy_count(rng)


def _generate_readings(rng, values):
    lags = [
        timedelta(minutes=1),
        timedelta(microseconds=1),
        SLOT,
        timedelta(minutes=30),
    ]
    for slot, loaded_at in _generate_load_times(rng):
        for station_id in rng.choices(STATIONS, k=4):
            event_time = slot - _choose_weighted(rng, [timedelta(0)], lags, 0.3)
            yield from [
                (event_time, station_id, rng.choice(values), slot, loaded_at)
            ] * _choose_copy_count(rng)


def _choose_copy_count(rng):
    return _choose_weighted(rng, [1], [2], 0.1)


def _generate_carpark_position(rng):
    northing = _choose_weighted(rng, [-300.0, 0.0, 300.0, 600.0], [None, 4e6], 0.1)
    return northing, rng.choice([0.0, 400.0])


def _generate_station_position(rng):
    return _choose_weighted(rng, [-4.03125, -4.0, -3.96875], [None], 0.1), rng.choice(
        [80.0, 80.03125]
    )


def _generate_snapshots(rng, entity_ids, generate_position):
    baseline_attrs = {
        entity_id: (rng.choice(ADDRESSES), *generate_position())
        for entity_id in entity_ids
    }
    unscheduled_slot = datetime(2019, 11, 1 + len(entity_ids), 12)
    for slot in [*SNAPSHOT_SLOTS, unscheduled_slot]:
        for entity_id in entity_ids:
            for _ in range(_choose_weighted(rng, [1], [0, 2, 3], 0.3)):
                changed_attrs = (rng.choice(ADDRESSES), *generate_position())
                yield entity_id, *_choose_weighted(
                    rng, [baseline_attrs[entity_id]], [changed_attrs], 0.25
                ), slot
