"""The five datasets that are loaded from a feed into staging through the landing zone."""

from dataclasses import dataclass

from lotwise import feeds
from lotwise.operators import flatten
from lotwise.warehouse import Partition, TableSpec, star

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


@dataclass(frozen=True, eq=False)
class Dataset:
    """A positional mapping between a feed's fields, a CSV header and a staging table's columns."""

    name: str
    feed: str
    listing: flatten.PayloadListSpec
    header: tuple[str, ...]
    staging: TableSpec

    @property
    def landing(self) -> TableSpec:
        """The dataset's landing table spec: CSV files partitioned by slot."""
        return TableSpec(
            f"landing/{self.name}",
            dict.fromkeys(self.header, "string"),
            Partition("slot_key", "string"),
            file_format="csv",
            options=CSV_OPTIONS,
        )


READING_HEADER = ("timestamp", "station_id", "value")

AVAILABILITY = Dataset(
    "carpark",
    feeds.AVAILABILITY,
    flatten.LOT_REPORTS,
    ("timestamp", "carpark_number", "lot_type", "lots_available", "total_lots"),
    star.STAGING_AVAILABILITY,
)
TEMPERATURE = Dataset(
    "temperature",
    "temperature",
    flatten.READINGS,
    READING_HEADER,
    star.STAGING_TEMPERATURE,
)
RAINFALL = Dataset(
    "rainfall", "rainfall", flatten.READINGS, READING_HEADER, star.STAGING_RAINFALL
)
CARPARKS = Dataset(
    "carpark_info",
    feeds.REGISTER,
    flatten.REGISTER_RECORDS,
    tuple(star.STAGING_CARPARKS.columns),
    star.STAGING_CARPARKS,
)
STATIONS = Dataset(
    "weather_stations_info",
    feeds.STATION_FEED,
    flatten.STATIONS,
    tuple(star.STAGING_STATIONS.columns),
    star.STAGING_STATIONS,
)

ALL = (AVAILABILITY, TEMPERATURE, RAINFALL, CARPARKS, STATIONS)
BY_FACT = {
    star.AVAILABILITY: AVAILABILITY,
    star.TEMPERATURE: TEMPERATURE,
    star.RAINFALL: RAINFALL,
}
BY_DIMENSION = {star.CARPARK_DIMENSION: CARPARKS, star.STATION_DIMENSION: STATIONS}
