"""Client for the live HTTP services. Each request is a DataFrame row, sent from an executor."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import feeds
from lotwise.functions import clock
from lotwise.runtime import checkpoint

# Endpoint path of each ten-minute feed, relative to the service's base URL.
ENDPOINTS = {
    "availability": "transport/carpark-availability",
    "temperature": "environment/air-temperature",
    "rainfall": "environment/rainfall",
    "humidity": "environment/relative-humidity",
    "wind_direction": "environment/wind-direction",
    "wind_speed": "environment/wind-speed",
}

# Records requested per register page. The service may return fewer.
REGISTER_PAGE_SIZE = 100


@dataclass(frozen=True)
class Service:
    """HTTP client for the feeds and the register. Both URLs may contain an ``{area}`` placeholder.

    ``connections`` caps the number of concurrent requests, regardless of cluster size.
    """

    feeds_url: str
    register_url: str = ""
    connections: int = 8
    timeout_seconds: float = 30

    def url(self) -> Column:
        """Build the URL for each request row. Register requests are paginated by ``offset``."""
        is_register = F.col("feed") == feeds.REGISTER
        paths = F.map_from_arrays(
            F.lit(list(ENDPOINTS)), F.lit(list(ENDPOINTS.values()))
        )
        snapshot_url = F.format_string(
            "%s/%s?date_time=%s",
            F.lit(self.feeds_url.rstrip("/")),
            F.try_element_at(paths, F.col("feed")),
            F.url_encode(clock.format_time(clock.slot_from_key("slot_key"), "T")),
        )
        page_url = F.format_string(
            f"%slimit={REGISTER_PAGE_SIZE}&offset=%d",
            F.lit(self.register_url + ("&" if "?" in self.register_url else "?")),
            F.col("offset"),
        )
        return _substitute_area(F.when(is_register, page_url).otherwise(snapshot_url))

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Send each request once and return it with the response ``status`` and ``body``."""
        return self._sent(
            requests.select(*feeds.REQUEST_KEY, "offset", self.url().alias("url"))
        )

    def fetch_days(self, days: DataFrame, metric: str) -> DataFrame:
        """Fetch a weather metric's daily document for each ``area`` and ``date``.

        A failed request produces a document with a null body, which is quarantined on load.
        """
        url_template = F.concat(
            F.lit(f"{self.feeds_url.rstrip('/')}/{ENDPOINTS[metric]}?date="), "date"
        )
        requests = days.select(
            F.concat("area", F.lit(f"/{metric}/"), "date", F.lit(".json")).alias(
                "file_path"
            ),
            F.lit(metric).alias("metric"),
            _substitute_area(url_template).alias("url"),
        )
        body = F.when(F.col("status") == 200, F.col("body")).alias("body")
        return checkpoint(self._sent(requests).select("file_path", "metric", body))

    def _sent(self, requests: DataFrame) -> DataFrame:
        """Send the requests, replacing the last column, ``url``, with ``status`` and ``body``."""
        timeout = self.timeout_seconds
        request_metadata = requests.drop("url")

        def send_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for *request, url in batch.itertuples(index=False, name=None):
                    yield pd.DataFrame([(*request, *get(url, timeout))])

        repartitioned = requests.repartition(
            self.connections, *request_metadata.columns
        )
        return repartitioned.mapInPandas(
            send_requests, f"{request_metadata.schema.toDDL()}, status int, body string"
        )


def _substitute_area(url_template: Column) -> Column:
    return F.replace(url_template, F.lit("{area}"), F.url_encode("area"))


def get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body, or ``(None, None)`` on a transport error."""
    try:
        try:
            response = urlopen(url, timeout=timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def build_scheduled_requests(
    areas: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build first-page requests for each ``area`` and slot from ``start`` through ``end``.

    Availability, temperature and rainfall are due in every slot, the other weather metrics every
    half hour, and the register in the monthly refresh slot.
    """
    if start > end:
        raise ValueError(f"no slot from {start} on is due by {end}")
    slots = F.sequence(
        clock.timestamp_lit(clock.floor_to_slot(start)),
        clock.timestamp_lit(end),
        F.lit(clock.SLOT),
    )
    feed = F.col("feed")
    is_due = (
        F.when(feed == feeds.REGISTER, clock.is_refresh_slot("slot"))
        .when(feed.isin(feeds.AVAILABILITY, "temperature", "rainfall"), True)
        .otherwise(F.minute("slot") % 30 == 0)
    )
    # Repartition first: the area list fits in one task, but the exploded requests do not.
    return (
        areas.repartition(areas.sparkSession.sparkContext.defaultParallelism, "area")
        .withColumn("slot", F.explode(slots))
        .withColumn("feed", F.explode(F.lit(list(feeds.ALL_FEEDS))))
        .where(is_due)
        .select(
            "feed",
            "area",
            clock.slot_key("slot").alias("slot_key"),
            F.lit(0).alias("page_no"),
        )
    )
