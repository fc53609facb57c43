"""Feed health, metadata and schema drift reports. Each function takes archived responses."""

import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import feeds
from lotwise.functions import clock
from lotwise.operators import flatten, profiling
from lotwise.sources import archive

_JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null"}

# Regexes for JSON strings and numbers. The _NEXT_* patterns are anchored to the end of the previous
# match, so they never start inside a string and stop matching at the first malformed token.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_TEXT_VALUE = rf'\G((?:[^"]++|{_STRING}(?=\s*+:))*+){_STRING}'
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+){_NUMBER}'


def _slot_range_aggregates() -> list[Column]:
    return [F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")]


def compute_daily_health(responses: DataFrame) -> DataFrame:
    """Summarize failures, retries and delay to the first successful response per feed and day."""
    deduped = responses.select(
        "response_id", *feeds.REQUEST_KEY, "status", "fetched_at"
    ).distinct()
    requests = deduped.groupBy(*feeds.REQUEST_KEY).agg(
        F.count("*").alias("responses"),
        F.count_if(~archive.succeeded()).alias("failed_responses"),
        F.min(F.when(archive.succeeded(), F.col("fetched_at"))).alias("answered_at"),
    )
    delay = clock.exact_seconds_between("slot", "answered_at").cast("double")
    request_delays = archive.with_slot(requests).withColumns(
        {"slot_date": F.to_date("slot"), "value": delay}
    )

    keys = ["feed", "slot_date"]
    sums = [F.sum(name).alias(name) for name in ("responses", "failed_responses")]
    value_counts = profiling.compute_sorted_value_counts(request_delays, keys, *sums)
    unanswered = F.when(F.col("value").isNull(), F.col("count")).otherwise(0)
    totals = value_counts.groupBy(*keys).agg(
        F.sum("count").alias("requests"),
        *sums,
        F.sum(unanswered).alias("unanswered_requests"),
    )
    quantiles = profiling.compute_quantiles(
        value_counts, keys, {"median_delay_seconds": 0.5, "max_delay_seconds": 1}
    )
    return totals.join(quantiles, keys, "left")


def extract_register_fields(responses: DataFrame) -> DataFrame:
    """Extract the carpark register's field descriptors with their first and last seen slots."""
    pages = archive.select_answers(responses, [feeds.REGISTER], feeds.REGISTER_SCHEMA)
    schema = {"id": "string", "type": "string"}
    fields = F.transform(
        "payload.result.fields", lambda f: F.struct(*flatten.cast_fields(f, schema))
    )
    return (
        pages.select(
            "slot", F.inline(F.array_distinct(fields)).alias("field_id", "field_type")
        )
        .groupBy("field_id", "field_type")
        .agg(F.count("*").alias("pages"), *_slot_range_aggregates())
    )


def build_station_catalog(responses: DataFrame) -> DataFrame:
    """Return the latest metadata for each weather station and the feeds that list it."""
    station_spec = flatten.STATIONS
    entries = archive.select_answers(
        responses, feeds.WEATHER_FEEDS, station_spec.payload_schema
    ).select(
        "feed",
        "slot",
        "response_id",
        F.posexplode(station_spec.records(F.col("payload"))).alias(
            "position", "record"
        ),
    )
    stations = (
        entries.where(F.col("record.station_id") != "")
        .groupBy("record.station_id")
        .agg(
            F.max_by("record", F.struct("response_id", -F.col("position"))).alias(
                "newest"
            ),
            F.sort_array(F.collect_set("feed")).alias("listed_in"),
            *_slot_range_aggregates(),
        )
    )
    return stations.select(
        *flatten.cast_fields(F.col("newest"), station_spec.columns),
        F.array_join("listed_in", ",").alias("feeds"),
        F.array_contains("listed_in", feeds.STATION_FEED).alias("in_humidity_feed"),
        "first_slot",
        "last_slot",
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """List the JSON paths and types observed in each feed, with their first and last seen slots.

    String and number values are masked in the JVM before any shuffle. An area's masked bodies are
    mostly identical across slots, and only the distinct ones are parsed in Python.
    """

    @F.pandas_udf("string")
    def infer_path_types_udf(masked_bodies: pd.Series) -> pd.Series:
        return masked_bodies.map(_infer_json_path_types)

    strings_masked = F.regexp_replace("body", _NEXT_TEXT_VALUE, '$1""')
    masked_body = F.regexp_replace(strings_masked, _NEXT_NUMBER, "$1 0 ").alias(
        "skeleton"
    )
    schemas = (
        archive.with_slot(
            responses.where(archive.succeeded() & F.col("body").isNotNull())
        )
        .select("response_id", "feed", "slot", masked_body)
        .distinct()
        .groupBy("feed", "skeleton")
        .agg(F.count("*").alias("responses"), *_slot_range_aggregates())
        .withColumn("outline", infer_path_types_udf("skeleton"))
    )
    leaf = F.col("leaf")
    return (
        schemas.withColumn(
            "leaf", F.explode(F.from_json("outline", "array<array<string>>"))
        )
        .groupBy("feed", leaf[0].alias("json_path"), leaf[1].alias("json_type"))
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
        )
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _infer_json_path_types(body: str) -> str:
    """Return the sorted (path, type) pairs of a JSON object's scalars as a JSON array.

    The array is empty if ``body`` is not a valid JSON object.
    """
    try:
        # Parse objects as tuples of pairs to keep duplicate keys and distinguish them from arrays.
        root = json.loads(
            body,
            object_pairs_hook=tuple,
            parse_int=float,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        root = None
    leaves = set()
    stack = [("", [root])] if isinstance(root, tuple) else []
    while stack:
        path, values = stack.pop()
        children = defaultdict(list)
        for value in values:
            if isinstance(value, tuple):
                for key, member in value:
                    children[key].append(member)
            elif isinstance(value, list):
                children[None].extend(value)
        scalar_types = set(map(type, values)) & _JSON_TYPES.keys()
        leaves.update(
            (path[1:], _JSON_TYPES[scalar_type]) for scalar_type in scalar_types
        )
        stack += [
            (path + ("[]" if key is None else f".{key}"), v)
            for key, v in children.items()
        ]
    return json.dumps(sorted(leaves))
