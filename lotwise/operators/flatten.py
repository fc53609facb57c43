"""Flatten nested payloads into records and cast their string fields to typed columns.

Each payload is first flattened into an array of string-valued records within its own row, so the
whole document can be validated without a shuffle before it is exploded.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import feeds
from lotwise.functions import values
from lotwise.warehouse import columns, star


def cast_fields(record: Column | DataFrame, schema: Mapping[str, str]) -> list[Column]:
    """Cast the string fields of ``record`` to ``schema``. Missing or invalid values become null."""
    return [
        values.parse_as(record[name], dtype).alias(name)
        for name, dtype in schema.items()
    ]


def record_error_flags(record: Column, schema: Mapping[str, str]) -> dict[str, Column]:
    """Return a boolean column for each error that would make the warehouse reject ``record``."""
    timestamps = [
        record[name] for name, dtype in schema.items() if dtype == "timestamp_ntz"
    ]
    checks = {
        "missing_time": [values.is_missing(timestamp) for timestamp in timestamps],
        "bad_time": [
            values.is_unparseable(timestamp, "timestamp_ntz")
            for timestamp in timestamps
        ],
        "bad_number": [
            values.is_unparseable(record[name], dtype)
            for name, dtype in schema.items()
            if dtype in ("int", "double")
        ],
    }
    return {
        error: reduce(or_, conditions, F.lit(False))
        for error, conditions in checks.items()
    }


@dataclass(frozen=True)
class PayloadListSpec:
    """Schema, extractor and validation rules for one type of record list in a payload."""

    payload_schema: str
    records: Callable[[Column], Column]
    columns: Mapping[str, str]
    may_be_empty: bool = False
    stamped_with_slot: bool = False
    required_id: str | None = None

    def objection(self, records: Column) -> Column:
        """Return the first rejection reason for the whole ``records`` array, or null if valid."""

        def has_errors(*errors: str) -> Column:
            def is_invalid(record: Column) -> Column:
                flags = record_error_flags(record, self.columns)
                return reduce(or_, (flags[error] for error in errors))

            return F.exists(records, is_invalid)

        checks = {}
        if not self.may_be_empty:
            checks["empty"] = F.size(records) == 0
        if self.required_id:
            checks["missing_id"] = F.exists(
                records[self.required_id], values.is_missing
            )
        if "date_time" in self.columns and not self.stamped_with_slot:
            checks["bad_time"] = has_errors("missing_time", "bad_time")
        checks["bad_value"] = has_errors("bad_number")
        return F.coalesce(
            *(F.when(condition, reason) for reason, condition in checks.items())
        )

    def flatten(self, documents: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Explode each ``payload`` into one typed row per record, with ``keep_cols`` first."""
        exploded = documents.withColumn(
            "record", F.explode(self.records(F.col("payload")))
        )
        return exploded.select(*keep_cols, *cast_fields(F.col("record"), self.columns))


def _transform_or_empty(array: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each element, treating a null array as empty."""
    return F.transform(F.coalesce(array, F.array()), func)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _lot_reports(payload: Column) -> Column:
    def flatten_item(item: Column) -> Column:
        def flatten_carpark(carpark: Column) -> Column:
            return _transform_or_empty(
                carpark["carpark_info"],
                lambda lot_info: _named_struct(
                    date_time=item["timestamp"],
                    carpark_id=carpark["carpark_number"],
                    lot_type=lot_info["lot_type"],
                    lots_available=lot_info["lots_available"],
                    total_lots=lot_info["total_lots"],
                ),
            )

        return F.flatten(_transform_or_empty(item["carpark_data"], flatten_carpark))

    return F.flatten(_transform_or_empty(payload["items"], flatten_item))


def _readings(payload: Column) -> Column:
    def flatten_item(item: Column) -> Column:
        return _transform_or_empty(
            item["readings"],
            lambda reading: _named_struct(
                date_time=item["timestamp"],
                station_id=reading["station_id"],
                reading=reading["value"],
            ),
        )

    return F.flatten(_transform_or_empty(payload["items"], flatten_item))


def _stations(payload: Column) -> Column:
    return _transform_or_empty(
        payload["metadata"]["stations"],
        lambda station: _named_struct(
            station_id=station["id"],
            station_location=station["name"],
            station_latitude=station["location"]["latitude"],
            station_longitude=station["location"]["longitude"],
        ),
    )


def _register_records(payload: Column) -> Column:
    return _transform_or_empty(
        payload["result"]["records"],
        lambda record: _named_struct(
            carpark_id=record["car_park_no"],
            carpark_location=record["address"],
            carpark_latitude=record["y_coord"],
            carpark_longitude=record["x_coord"],
        ),
    )


LOT_REPORTS = PayloadListSpec(
    feeds.AVAILABILITY_SCHEMA,
    _lot_reports,
    star.STAGING_AVAILABILITY.columns,
    may_be_empty=True,
    stamped_with_slot=True,
)
READINGS = PayloadListSpec(
    feeds.WEATHER_SCHEMA,
    _readings,
    columns("date_time timestamp_ntz, station_id string, reading double"),
)
STATIONS = PayloadListSpec(
    feeds.WEATHER_SCHEMA,
    _stations,
    star.STAGING_STATIONS.columns,
    required_id="station_id",
)
REGISTER_RECORDS = PayloadListSpec(
    feeds.REGISTER_SCHEMA, _register_records, star.STAGING_CARPARKS.columns
)


def dispatch_by_feed(build_expr: Callable[[PayloadListSpec], Column]) -> Column:
    """Apply ``build_expr`` to the primary :class:`PayloadListSpec` for each row's ``feed``."""
    return (
        F.when(F.col("feed") == feeds.AVAILABILITY, build_expr(LOT_REPORTS))
        .when(F.col("feed") == feeds.REGISTER, build_expr(REGISTER_RECORDS))
        .otherwise(build_expr(READINGS))
    )
