"""The star schema: five staging tables, three dimensions, three facts and the daily summaries."""

from dataclasses import dataclass
from datetime import date

from lotwise.warehouse.spec import Partition, TableSpec, by_date, columns

# Identifies the scheduled run that loaded a row.
SLOT_LINEAGE = columns("slot timestamp_ntz")
BY_SLOT_DATE = by_date("slot", "slot_date")
BY_MONTH_DAY = Partition("month_day", "int", "month * 100 + day")

_TEMPERATURE_COLUMNS = columns(
    "date_time timestamp_ntz, station_id string, temperature double"
)
_RAINFALL_COLUMNS = columns(
    "date_time timestamp_ntz, station_id string, rainfall double"
)
_AVAILABILITY_COLUMNS = columns(
    "date_time timestamp_ntz, carpark_id string, lot_type string, "
    "lots_available int, total_lots int"
)
_STATION_COLUMNS = columns(
    "station_id string, station_location string, station_latitude double, station_longitude double"
)
# Despite their names, carpark coordinates are projected northings and eastings in metres.
_CARPARK_COLUMNS = columns(
    "carpark_id string, carpark_location string, carpark_latitude double, carpark_longitude double"
)

STAGING_TEMPERATURE = TableSpec(
    "staging_temperature", _TEMPERATURE_COLUMNS, lineage=SLOT_LINEAGE
)
STAGING_RAINFALL = TableSpec(
    "staging_rainfall", _RAINFALL_COLUMNS, lineage=SLOT_LINEAGE
)
STAGING_AVAILABILITY = TableSpec(
    "staging_carpark_availability", _AVAILABILITY_COLUMNS, lineage=SLOT_LINEAGE
)
STAGING_STATIONS = TableSpec(
    "staging_weather_station_info", _STATION_COLUMNS, lineage=SLOT_LINEAGE
)
STAGING_CARPARKS = TableSpec(
    "staging_carpark_info", _CARPARK_COLUMNS, lineage=SLOT_LINEAGE
)

WEATHER_STATIONS = TableSpec("weather_stations", _STATION_COLUMNS, lineage=SLOT_LINEAGE)
CARPARK = TableSpec(
    "carpark", {**_CARPARK_COLUMNS, "total_lots": "int"}, lineage=SLOT_LINEAGE
)
TIME = TableSpec(
    "time",
    columns(
        "date_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
    ),
    by_date("date_time"),
)


@dataclass(frozen=True)
class Dimension:
    """An entity dimension table. If ``key`` is not unique, checks use its distinct values."""

    spec: TableSpec
    key: str
    repeats_key: bool


# Each carpark has one row per lot type, holding that type's capacity.
CARPARK_DIMENSION = Dimension(CARPARK, "carpark_id", repeats_key=True)
STATION_DIMENSION = Dimension(WEATHER_STATIONS, "station_id", repeats_key=False)
DIMENSIONS = (CARPARK_DIMENSION, STATION_DIMENSION)


@dataclass(frozen=True)
class Fact:
    """A time-series fact table with one measure per entity, and its source feed."""

    name: str
    feed: str
    entity: str
    measure: str
    measure_type: str

    @property
    def spec(self) -> TableSpec:
        """The table spec: date-partitioned and sorted by time and entity for data skipping."""
        return TableSpec(
            self.name,
            {
                "date_time": "timestamp_ntz",
                self.entity: "string",
                self.measure: self.measure_type,
            },
            by_date("date_time"),
            SLOT_LINEAGE,
            order=("date_time", self.entity),
        )


AVAILABILITY = Fact(
    "carpark_availability", "availability", "carpark_id", "lots_available", "int"
)
TEMPERATURE = Fact(
    "temperature_events", "temperature", "station_id", "temperature", "double"
)
RAINFALL = Fact("rainfall_events", "rainfall", "station_id", "rainfall", "double")
FACTS = (AVAILABILITY, TEMPERATURE, RAINFALL)

# Listed in creation order, since facts reference dimensions.
STAR_SCHEMA = (
    STAGING_TEMPERATURE,
    STAGING_RAINFALL,
    STAGING_AVAILABILITY,
    STAGING_STATIONS,
    STAGING_CARPARKS,
    WEATHER_STATIONS,
    CARPARK,
    TIME,
    *(fact.spec for fact in FACTS),
)


def get_fact(name: str) -> Fact:
    """Look up a fact by table name, raising ``ValueError`` if it is unknown."""
    for fact in FACTS:
        if fact.name == name:
            return fact
    raise ValueError(
        f"unknown fact {name!r}; choose from {', '.join(f.name for f in FACTS)}"
    )


def build_daily_summary_spec(
    name: str, key: str, measure: str, measure_type: str
) -> TableSpec:
    """Build the table spec for max, min and average ``measure`` by month, day and ``key``."""
    column_types = {
        "month": "int",
        "day": "int",
        key: "string",
        f"max_{measure}": measure_type,
        f"min_{measure}": measure_type,
        f"average_{measure}": "bigint" if measure_type.endswith("int") else "double",
    }
    return TableSpec(name, column_types, BY_MONTH_DAY, order=(key,))


def month_day(day: date) -> int:
    """Return the daily summary partition value (MMDD) for ``day``, ignoring the year."""
    return day.month * 100 + day.day


DAILY_CARPARK_STATS = build_daily_summary_spec(
    "daily_carpark_stats", "carpark_id", "lots_available", "int"
)
DAILY_SUMMARIES = {
    AVAILABILITY: DAILY_CARPARK_STATS,
    TEMPERATURE: build_daily_summary_spec(
        "daily_temperature_stats", "station_id", "temperature", "double"
    ),
    RAINFALL: build_daily_summary_spec(
        "daily_rainfall_stats", "station_id", "rainfall", "double"
    ),
}
