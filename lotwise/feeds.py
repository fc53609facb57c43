"""Feed names and the schemas of their JSON payloads.

Every leaf field is declared as a string, because the services quote numbers in some years and not
in others. Fields are resolved by name, so key order and extra keys do not matter.
"""

from collections.abc import Iterable

AVAILABILITY = "availability"
REGISTER = "datastore"
STATION_FEED = "humidity"
WEATHER_FEEDS = ("temperature", "rainfall", "humidity", "wind_direction", "wind_speed")
ALL_FEEDS = (AVAILABILITY, REGISTER, *WEATHER_FEEDS)

# The columns that identify a request. Retries and reruns produce multiple responses per key.
REQUEST_KEY = ("feed", "area", "slot_key", "page_no")

AVAILABILITY_SCHEMA = """struct<
    items: array<struct<
        timestamp: string,
        carpark_data: array<struct<
            carpark_number: string,
            carpark_info: array<struct<
                lot_type: string, lots_available: string, total_lots: string
            >>
        >>
    >>
>"""

WEATHER_SCHEMA = """struct<
    metadata: struct<stations: array<struct<
        id: string, name: string, location: struct<latitude: string, longitude: string>
    >>>,
    items: array<struct<
        timestamp: string, readings: array<struct<station_id: string, value: string>>
    >>
>"""

REGISTER_SCHEMA = """struct<
    result: struct<
        fields: array<struct<id: string, type: string>>,
        records: array<struct<
            car_park_no: string, address: string, x_coord: string, y_coord: string
        >>,
        total: string
    >
>"""


def validate_feeds(feeds: Iterable[str]) -> list[str]:
    """Return ``feeds`` as a list, raising ``ValueError`` if any feed is unknown."""
    feeds = list(feeds)
    unknown = [feed for feed in feeds if feed not in ALL_FEEDS]
    if unknown:
        raise ValueError(
            f"unknown feed {', '.join(unknown)}; choose from {', '.join(ALL_FEEDS)}"
        )
    return feeds
