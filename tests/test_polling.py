"""Tests for polling with retries and pagination. All services and URLs are fake."""

import io
import json
import re
from dataclasses import replace
from datetime import timedelta
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from lotwise.plans import polling
from lotwise.sources import archive, live
from lotwise.sources.inputs import Inputs
from tests.support import (
    assert_rows,
    collect_multiset,
    make_df,
    get_physical_plan,
    time,
)

SLOT = time("2020-01-25 03:00")
REQUEST_SCHEMA = "feed string, area string, slot_key string, page_no int"
SERVICE = live.Service(
    "https://feeds.invalid/{area}/", "https://register.invalid/?id=7", 2
)


def make_requests(spark, *feeds):
    return make_df(
        spark,
        REQUEST_SCHEMA,
        [(feed, "far north", "20200125T030000", 0) for feed in feeds],
    )


@pytest.fixture
def services(monkeypatch):
    """Stub ``urlopen``: rainfall returns 503, humidity times out, and other requests succeed."""

    def fake_urlopen(url, timeout):
        if "rainfall" in url:
            raise HTTPError(url, 503, "busy", None, io.BytesIO(b"try later"))
        if "humidity" in url:
            raise TimeoutError(timeout)
        body = "{}"
        if "register" in url:
            # The register has 25 records and caps pages at 10, regardless of the requested limit.
            query = dict(parse_qsl(urlsplit(url).query))
            record_ids = range(25)[int(query["offset"]) :][:10]
            records = [{"car_park_no": f"C{record_id}"} for record_id in record_ids]
            body = json.dumps(
                {"result": {"records": records, "total": query.get("total")}}
            )
        return addinfourl(io.BytesIO(body.encode()), None, url, 200)

    monkeypatch.setattr(live, "urlopen", fake_urlopen)


def test_builds_request_urls(spark):
    rows = [
        ("wind_speed", "far north", "20200308T023000", 0, 0),
        ("datastore", "x", "", 2, 17),
    ]
    urls_df = make_df(spark, f"{REQUEST_SCHEMA}, offset int", rows).select(
        SERVICE.url()
    )
    assert [url for (url,) in urls_df.collect()] == [
        "https://feeds.invalid/far+north/environment/wind-speed?date_time=2020-03-08T02%3A30%3A00",
        "https://register.invalid/?id=7&limit=100&offset=17",
    ]


def test_each_feed_is_scheduled_at_its_own_interval(spark):
    areas_df = make_df(spark, "area string", [("north",)])
    requests_df = live.build_scheduled_requests(
        areas_df, SLOT, SLOT + timedelta(minutes=59)
    )
    assert {
        feed: count for (feed,), count in collect_multiset(requests_df, "feed").items()
    } == {
        **dict.fromkeys(["availability", "temperature", "rainfall"], 6),
        **dict.fromkeys(["humidity", "wind_direction", "wind_speed"], 2),
        "datastore": 1,
    }


@pytest.mark.usefixtures("services")
def test_failures_are_retried_five_times_fifteen_minutes_apart(spark, warehouse):
    requests_df = make_requests(spark, "temperature", "rainfall", "humidity")
    request_counts = [
        polling.poll(
            requests_df, warehouse, SERVICE.fetch, SLOT + timedelta(minutes=minutes)
        )
        for minutes in (-1, 0, 14, 15, 30, 45, 60, 75, 90)
    ]
    assert request_counts == [0, 3, 0, 2, 2, 2, 2, 2, 0]

    responses_df = Inputs(spark, warehouse.location).responses
    assert collect_multiset(responses_df, "feed", "status", "body") == {
        ("temperature", 200, "{}"): 1,
        ("rainfall", 503, "try later"): 6,
        ("humidity", None, None): 6,
    }
    sorted_by_id = sorted(collect_multiset(responses_df, "response_id", "fetched_at"))
    assert len(dict(sorted_by_id)) == 13
    assert sorted_by_id == sorted(sorted_by_id, key=lambda response: response[1])


@pytest.mark.usefixtures("services")
@pytest.mark.parametrize(
    ("total", "adds_up"), [("25", True), ("", None), ("12", False)]
)
def test_single_poll_fetches_all_register_pages(spark, warehouse, total, adds_up):
    service = replace(SERVICE, register_url=f"https://register.invalid/?total={total}")
    assert (
        polling.poll(make_requests(spark, "datastore"), warehouse, service.fetch, SLOT)
        == 4
    )
    pages_df = archive.scan_snapshots(
        Inputs(spark, warehouse.location).responses, start=SLOT
    )
    assert re.search(r"PartitionFilters: .*>= 2020-01-25", get_physical_plan(pages_df))
    bodies = "".join(
        body for _, body in sorted(collect_multiset(pages_df, "response_id", "body"))
    )
    assert re.findall(r"C\d+", bodies) == [f"C{record_id}" for record_id in range(25)]
    pulls_df = warehouse.table(polling.REGISTER_PULLS).rows()
    assert_rows(
        pulls_df.select("pages", "records", "finished", "adds_up"),
        [(4, 25, True, adds_up)],
    )


@pytest.mark.usefixtures("services")
def test_register_pagination_resumes_from_failed_page(spark, warehouse):
    def fetch_with_second_page_failure(pending_df):
        status = F.when(F.col("page_no") == 1, 503).otherwise(F.col("status"))
        return SERVICE.fetch(pending_df).withColumn("status", status)

    requests_df = make_requests(spark, "datastore")
    assert (
        polling.poll(requests_df, warehouse, fetch_with_second_page_failure, SLOT) == 2
    )
    assert (
        polling.poll(requests_df, warehouse, SERVICE.fetch, SLOT + polling.RETRY_DELAY)
        == 3
    )
    successful_df = Inputs(spark, warehouse.location).responses.filter("status = 200")
    bodies = "".join(
        body for _, body in sorted(collect_multiset(successful_df, "page_no", "body"))
    )
    assert re.findall(r"C\d+", bodies) == [f"C{record_id}" for record_id in range(25)]


@pytest.mark.usefixtures("services")
def test_poll_after_long_outage_backfills_missed_slots_and_retries(spark, warehouse):
    areas_df = make_df(spark, "area string", [("north",)])
    start_time = time("2020-01-10 20:00")
    for now in (start_time, start_time + timedelta(hours=12)):
        polling.poll_on_schedule(areas_df, warehouse, SERVICE.fetch, now)
    request_counts = collect_multiset(
        Inputs(spark, warehouse.location).responses, "feed"
    )
    assert (request_counts["temperature",], request_counts["rainfall",]) == (73, 74)


@pytest.mark.usefixtures("services")
def test_fetch_days_returns_one_document_per_day(spark):
    days_df = spark.sql("SELECT 'north' AS area, DATE'2020-05-08' AS date")
    documents_df = SERVICE.fetch_days(days_df, "temperature").union(
        SERVICE.fetch_days(days_df, "rainfall")
    )
    assert_rows(
        documents_df,
        [
            ("north/temperature/2020-05-08.json", "temperature", "{}"),
            ("north/rainfall/2020-05-08.json", "rainfall", None),
        ],
    )
