"""Run the warehouse's jobs from the command line, as a scheduler such as cron would."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.forecasting import hour_ahead, selection
from lotwise.functions import clock
from lotwise.operators.quality import require_rows
from lotwise.plans import (
    history,
    lake,
    maintenance,
    polling,
    rebuild,
    schedule,
    summaries,
)
from lotwise.queries.catalog import all_queries
from lotwise.runtime import build_session
from lotwise.sources import day_files, landed_files, live
from lotwise.sources.database import Database
from lotwise.sources.inputs import SCHEMAS, Inputs
from lotwise.streaming import (
    alerts,
    availability,
    dimensions,
    forecasts,
    ingest,
    weather,
)
from lotwise.streaming.job import read_parquet_stream
from lotwise.warehouse import Warehouse, star

Arguments = argparse.Namespace

# Maps each stream name to its job and input tables (one inbox directory per table).
STREAMS = {
    job.name: (job, tables)
    for job, *tables in (
        (ingest.INGEST_JOB, "feed_responses"),
        (ingest.FACTS_JOB, "feed_responses"),
        (dimensions.CARPARKS_JOB, "staged_carparks"),
        (dimensions.STATIONS_JOB, "staged_stations"),
        (availability.DAILY_STATS_JOB, "staged_availability"),
        (availability.LATEST_AVAILABILITY_JOB, "staged_availability"),
        (availability.SLIDING_OCCUPANCY_JOB, "staged_availability"),
        (alerts.FULL_ALERTS_JOB, "staged_availability"),
        (alerts.SILENT_CARPARKS_JOB, "staged_availability"),
        (weather.DEDUPLICATION_JOB, "staged_temperature"),
        (weather.RAIN_SPELLS_JOB, "staged_rainfall"),
        (weather.RAIN_TEMPERATURE_JOB, "staged_rainfall", "staged_temperature"),
        (forecasts.SCORING_JOB, "staged_availability", "staged_rainfall"),
    )
}


def _list_queries(_: Arguments) -> None:
    """List the queries and what each returns."""
    for name, query in all_queries().items():
        print(f"{name:33}{query.__doc__.splitlines()[0]}")


def _run_query(args: Arguments) -> DataFrame:
    """Run one query on a data folder."""
    query = all_queries().get(args.name)
    if query is None:
        raise ValueError(
            f"unknown query {args.name!r}; the list command shows them all"
        )
    return query(_get_session(args), args.data)


def _reset(args: Arguments) -> DataFrame:
    """Drop the star schema's tables with their data, and create them empty."""
    warehouse = _warehouse(args)
    maintenance.reset_schema(warehouse)
    return maintenance.describe_schema(warehouse)


def _run_pipeline(args: Arguments) -> DataFrame:
    """Load and check the archived responses of a slot range, and update the daily table."""
    options = {"enforcing": args.enforce, "keep_history": args.keep_history}
    return schedule.run_schedule(
        _read_responses(args), _warehouse(args), args.start, args.end, **options
    )


def _summarise(args: Arguments) -> DataFrame:
    """Rebuild the daily highest, lowest and average values of a stored fact."""
    table = summaries.summarise_fact(_warehouse(args), args.fact)
    return require_rows(table.rows(), table.spec.name)


def _backfill(args: Arguments) -> DataFrame:
    """Load the slots of a range that are not loaded yet, and report the coverage."""
    start = args.start or clock.HISTORY_START
    return schedule.backfill(_read_responses(args), _warehouse(args), start, args.end)


def _rebuild(args: Arguments) -> DataFrame:
    """Rebuild the star schema from the warehouse's landing zone, or from a lake of CSV files."""
    warehouse = _warehouse(args)
    if args.lake:
        rebuild.from_lake(landed_files.read_lake(warehouse.spark, args.lake), warehouse)
    else:
        rebuild.from_landing_zone(warehouse)
    return maintenance.key_counts(warehouse)


def _load_days(args: Arguments) -> DataFrame:
    """Append a folder of whole-day temperature documents to the weather table."""
    return _append_to_weather_table(
        args, day_files.read_day_files(_get_session(args), args.folder)
    )


def _fetch_days(args: Arguments) -> DataFrame:
    """Ask the live service for whole days of temperatures, and append them to the weather table."""
    area_dates = _build_areas_df(args).withColumn("date", F.explode(F.lit(args.date)))
    return _append_to_weather_table(
        args, live.Service(args.feeds_url).fetch_days(area_dates, "temperature")
    )


def _append_to_weather_table(args: Arguments, documents: DataFrame) -> DataFrame:
    warehouse = _warehouse(args)
    target = lake.WEATHER_TABLE
    lake.load_day_files(
        documents, warehouse, "temperature", target, list(target.columns)
    )
    return warehouse.table(target).rows()


def _compact(args: Arguments) -> DataFrame:
    """Rewrite the small files of a fact's closed dates."""
    return maintenance.compact_closed_dates(
        _warehouse(args).table(star.get_fact(args.fact).spec)
    )


def _publish(args: Arguments) -> DataFrame:
    """Replace a table in an external SQL database by a fact."""
    table = _warehouse(args).table(star.get_fact(args.fact).spec)
    return maintenance.publish(
        Database(table.spark, args.url), args.fact, [table.rows()]
    )


def _run_sql(args: Arguments) -> DataFrame:
    """Run Spark SQL over the star schema, the daily tables and the history."""
    warehouse = _warehouse(args)
    live_tables = availability.LIVE_DAILY_STATS, dimensions.LIVE_CARPARKS.spec
    maintenance.register_views(
        warehouse, *live_tables, *history.HISTORY_TABLES.values()
    )
    return warehouse.spark.sql(args.statement)


def _run_stream(args: Arguments) -> None:
    """Start or resume a stream on Parquet files that arrive in inbox folders."""
    job, tables = STREAMS[args.job]
    if len(args.inbox) != len(tables):
        raise ValueError(f"{job.name} needs an inbox for each of: {', '.join(tables)}")
    warehouse = _warehouse(args)
    input_streams = [
        read_parquet_stream(warehouse.spark, inbox, SCHEMAS[table], args.batch_bytes)
        for inbox, table in zip(args.inbox, tables, strict=True)
    ]
    job.start(warehouse, *input_streams, every=args.every).awaitTermination()
    job.verify(warehouse)


def _poll(args: Arguments) -> None:
    """Send the requests and retries that are due, and archive the responses."""
    fetch = live.Service(args.feeds_url, args.register_url).fetch
    now = datetime.now()
    areas = _build_areas_df(args)
    warehouse = _warehouse(args)
    response_count = polling.poll_on_schedule(
        areas, warehouse, fetch, now, args.start, args.end
    )
    print(f"{response_count} responses archived")


def _select_model(args: Arguments) -> DataFrame:
    """Backtest the hour-ahead candidates against the serving model, and promote a better one."""
    examples = hour_ahead.build_weather_examples(
        Inputs(_get_session(args), args.data), datetime.now()
    )
    materialized = hour_ahead.materialize_training_columns(
        examples, selection.CANDIDATE_SPECS
    )
    return selection.select_model(_warehouse(args), materialized)


def _train_live(args: Arguments) -> None:
    """Train the model of the forecast stream on the slots that the stream has seen."""
    cutoff = args.end + clock.SLOT if args.end else datetime.now()
    inputs = Inputs(_get_session(args), args.data)
    version = forecasts.train_live_model(
        _warehouse(args), cutoff, inputs.carparks, inputs.stations
    )
    print(f"version {version} now serves")


def _get_session(args: Arguments) -> SparkSession:
    return build_session(args.master)


def _warehouse(args: Arguments) -> Warehouse:
    return Warehouse(_get_session(args), args.warehouse)


def _read_responses(args: Arguments) -> DataFrame:
    return Inputs(_get_session(args), args.data).responses


def _build_areas_df(args: Arguments) -> DataFrame:
    return _get_session(args).range(1).select(F.explode(F.lit(args.area)).alias("area"))


def _parse_slot_arg(key: str) -> datetime:
    try:
        return clock.parse_slot_key(key)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


_OPTIONS = {
    "name": {"help": "a name that the list command shows"},
    "job": {"choices": list(STREAMS)},
    "fact": {"choices": [fact.name for fact in star.FACTS]},
    "statement": {"help": "a Spark SQL query"},
    "--data": {"required": True, "help": "the folder of input tables"},
    "--warehouse": {"required": True, "help": "the location of the warehouse"},
    "--folder": {
        "required": True,
        "help": "the folder that holds the files, at any depth",
    },
    "--lake": {"help": "a folder with <dataset>_<slot>.csv files at any depth"},
    "--start": {
        "type": _parse_slot_arg,
        "help": "the first slot, like 20200125T030000",
    },
    "--end": {"type": _parse_slot_arg, "help": "the last slot"},
    "--enforce": {
        "action": "store_true",
        "help": "stop the daily table at a failed count check",
    },
    "--keep-history": {
        "action": "store_true",
        "help": "store what reports and forecasts read",
    },
    "--url": {"required": True, "help": "a JDBC URL"},
    "--inbox": {
        "required": True,
        "action": "append",
        "help": "one for each input of the stream",
    },
    "--every": {"help": "keep running, with a batch this often, like '10 minutes'"},
    "--batch-bytes": {"type": int, "help": "take in about this much per batch"},
    "--area": {
        "required": True,
        "action": "append",
        "help": "may be given several times",
    },
    "--date": {"required": True, "action": "append", "type": date.fromisoformat},
    "--feeds-url": {
        "required": True,
        "help": "the base address of the feeds; may hold {area}",
    },
    "--register-url": {
        "required": True,
        "help": "the address of the register; may hold {area}",
    },
    "--master": {"help": "a Spark master, unless spark-submit sets it"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its top"
    },
}

_COMMANDS = {
    "list": (_list_queries, ""),
    "query": (_run_query, "name --data --master --output"),
    "reset": (_reset, "--warehouse --master --output"),
    "run": (
        _run_pipeline,
        "--data --warehouse --start --end --enforce --keep-history --master --output",
    ),
    "summarise": (_summarise, "fact --warehouse --master --output"),
    "backfill": (_backfill, "--data --warehouse --start --end --master --output"),
    "rebuild": (_rebuild, "--warehouse --lake --master --output"),
    "load-days": (_load_days, "--folder --warehouse --master --output"),
    "compact": (_compact, "fact --warehouse --master --output"),
    "publish": (_publish, "fact --warehouse --url --master --output"),
    "sql": (_run_sql, "statement --warehouse --master --output"),
    "stream": (_run_stream, "job --warehouse --inbox --every --batch-bytes --master"),
    "poll": (
        _poll,
        "--warehouse --area --feeds-url --register-url --start --end --master",
    ),
    "pull-days": (
        _fetch_days,
        "--warehouse --area --date --feeds-url --master --output",
    ),
    "select-model": (_select_model, "--data --warehouse --master --output"),
    "train-live": (_train_live, "--data --warehouse --end --master"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if the command rejects an argument or a quality check fails."""
    parser = argparse.ArgumentParser(prog="lotwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    start = getattr(args, "start", None)
    end = getattr(args, "end", None)
    if start and end and start > end:
        parser.error("--start is after --end")

    try:
        result = args.action(args)
    except (ValueError, AnalysisException) as exc:
        print(f"lotwise: {exc}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=40)
    return 0
