"""Input tables in a data folder, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.runtime import tune, scale_shuffle_partitions
from lotwise.warehouse import star

SCHEMAS = {
    "feed_responses": (
        "response_id bigint, feed string, area string, slot_key string, page_no int, "
        "fetched_at timestamp_ntz, status int, body string"
    ),
    "weather_day_files": "file_path string, metric string, body string",
    "landing_files": "file_id bigint, file_path string, written_at timestamp_ntz, csv_text string",
    "staged_availability": (
        "date_time timestamp_ntz, carpark_id string, lot_type string, lots_available int, "
        "total_lots int, loaded_at timestamp_ntz"
    ),
    "staged_temperature": (
        "date_time timestamp_ntz, station_id string, temperature double, slot timestamp_ntz, "
        "loaded_at timestamp_ntz"
    ),
    "staged_rainfall": (
        "date_time timestamp_ntz, station_id string, rainfall double, slot timestamp_ntz, "
        "loaded_at timestamp_ntz"
    ),
    "staged_carparks": (
        "carpark_id string, carpark_location string, carpark_latitude double, "
        "carpark_longitude double, slot timestamp_ntz"
    ),
    "staged_stations": (
        "station_id string, station_location string, station_latitude double, "
        "station_longitude double, slot timestamp_ntz"
    ),
}


class Inputs:
    """Lazy readers for the tables in ``folder``, with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = tune(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read table ``name``. Only the response archive keeps its ``slot_date`` partition column."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        scale_shuffle_partitions(df)
        return df if name == "feed_responses" else df.drop("slot_date")

    @property
    def responses(self) -> DataFrame:
        """All archived HTTP responses."""
        return self.read("feed_responses")

    @property
    def day_files(self) -> DataFrame:
        """Stored daily weather documents."""
        return self.read("weather_day_files")

    @property
    def landing_files(self) -> DataFrame:
        """All versions of every landed CSV file."""
        return self.read("landing_files")

    @property
    def availability(self) -> DataFrame:
        """Staged lot counter reports from all loads."""
        return self.read("staged_availability")

    @property
    def temperature(self) -> DataFrame:
        """Staged temperature readings from all loads."""
        return self.read("staged_temperature")

    @property
    def rainfall(self) -> DataFrame:
        """Staged rainfall readings from all loads."""
        return self.read("staged_rainfall")

    @property
    def carparks(self) -> DataFrame:
        """Monthly snapshots of the carpark register."""
        return self.read("staged_carparks")

    @property
    def stations(self) -> DataFrame:
        """Monthly snapshots of the weather station list."""
        return self.read("staged_stations")

    def staged(self, fact: star.Fact) -> DataFrame:
        """Read a fact's staged rows with a ``slot`` column. Availability uses its ``date_time``."""
        df = self.read(f"staged_{fact.feed}")
        return (
            df.withColumn("slot", F.col("date_time"))
            if fact == star.AVAILABILITY
            else df
        )

    @property
    def staged_facts(self) -> dict[star.Fact, DataFrame]:
        """The staged rows of all three facts."""
        return {fact: self.staged(fact) for fact in star.FACTS}
