"""Builders for feed payloads and archived responses. All content is synthetic test data."""

import json
from datetime import timedelta

from lotwise.functions.clock import parse_slot_key


def availability(timestamp, carparks):
    """Build the JSON body of an availability response.

    ``carparks`` maps each carpark ID to its ``(lot_type, lots_available, total_lots)`` entries.
    """
    carpark_data = [
        {
            "carpark_info": [
                {
                    "total_lots": total_lots,
                    "lot_type": lot_type,
                    "lots_available": lots_available,
                }
                for lot_type, lots_available, total_lots in entries
            ],
            "carpark_number": carpark_id,
        }
        for carpark_id, entries in carparks.items()
    ]
    return json.dumps(
        {"items": [{"timestamp": timestamp, "carpark_data": carpark_data}]}
    )


def make_weather_body(items, stations=(), indent=None):
    """Build the JSON body of a weather response.

    ``items`` are ``(timestamp, {id: value})`` pairs and ``stations`` are
    ``(id, name, lat, lon)`` tuples.
    """
    station_metadata = [
        {
            "id": station_id,
            "name": name,
            "location": {"longitude": longitude, "latitude": latitude},
        }
        for station_id, name, latitude, longitude in stations
    ]
    entries = [
        {
            "timestamp": ts,
            "readings": [{"value": v, "station_id": s} for s, v in readings.items()],
        }
        for ts, readings in items
    ]
    return json.dumps(
        {"metadata": {"stations": station_metadata}, "items": entries}, indent=indent
    )


def make_register_body(records, fields=(), total=None):
    """Build the JSON body of a carpark register response.

    ``records`` are ``(car_park_no, address, x_coord, y_coord)`` tuples and ``fields`` are
    ``(id, type)`` pairs.
    """
    field_names = ("car_park_no", "address", "x_coord", "y_coord")
    result = {
        "fields": [{"id": name, "type": field_type} for name, field_type in fields],
        "records": [
            dict(zip(field_names, record, strict=True), decks=1) for record in records
        ],
        "total": total,
    }
    return json.dumps({"success": True, "result": result})


def make_response(
    response_id, feed, slot_key, body, status=200, area="north", page_no=0
):
    """Build an archived response row, fetched ``response_id`` seconds after its slot."""
    fetched_at = parse_slot_key(slot_key) + timedelta(seconds=response_id)
    return (response_id, feed, area, slot_key, page_no, fetched_at, status, body)
