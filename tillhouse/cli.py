"""The command line: set up a warehouse, load it, query it, publish it, or run a ready-made job."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.analytics.sales import fact_sales_line
from tillhouse.analytics.views import MARTS, install_views, serve_views
from tillhouse.loads import export, from_feeds, into_database, nightly
from tillhouse.loads.report import FAILED
from tillhouse.plans.catalog import get_jobs
from tillhouse.sources import api, database, landing
from tillhouse.sources.tables import Shop, table_path
from tillhouse.sources.warehouse import Warehouse, init_shop_tables

# The JDBC URL contains credentials, so read it from the environment to keep it out of process lists.
JDBC_URL_ENV_VAR = "TILLHOUSE_JDBC_URL"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.command(args) or 0


def _get_spark() -> SparkSession:
    builder = SparkSession.builder.appName("tillhouse").config(
        "spark.ui.enabled", "false"
    )
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _init(args: Namespace) -> None:
    """Create a warehouse with the four shop tables."""
    names = schemas.SHOP_TABLES if args.start_from else ()
    paths = {name: table_path(args.start_from, name) for name in names}
    Warehouse.create(
        _get_spark(), args.warehouse, init_shop_tables(_get_spark(), **paths)
    ).compact(names)


def _load(args: Namespace) -> int:
    """Run the nightly load. The exit status is 1 if a stage failed."""
    spark = _get_spark()
    if args.landed:
        warehouse = Warehouse(spark, args.warehouse)
        reports = nightly.load_landed_files(
            warehouse, args.landed, args.tolerant, args.retry
        )
    else:
        requests, source = _get_requests_and_source(spark, args)
        reports = nightly.run_nightly_load(
            spark,
            requests,
            source,
            args.warehouse,
            tolerant=args.tolerant,
            retry=args.retry,
        )
    return int(any(report.status == FAILED for report in reports))


def _load_database(args: Namespace) -> int:
    """Run the nightly load in the database whose JDBC URL is in TILLHOUSE_JDBC_URL."""
    target = database.Database(
        os.environ.get(JDBC_URL_ENV_VAR, ""), connections=args.connections
    )
    reports = into_database.load_into_database(
        _get_spark(), *_get_requests_and_source(_get_spark(), args), target
    )
    return int(any(report.status == FAILED for report in reports))


def _land(args: Namespace) -> None:
    """Fetch pages into a landing zone, to be loaded later or elsewhere."""
    responses = api.fetch_with_errors(*_get_requests_and_source(_get_spark(), args))
    landing.land_payloads(responses.drop("failures"), args.landing_dir)


def _get_requests_and_source(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, api.Source]:
    if args.recorded:
        shop = Shop.in_folder(spark, args.recorded)
        return shop.api_requests, api.RecordedSource(shop.api_responses)
    if args.requests:
        requests = spark.read.schema(schemas.API_REQUESTS).parquet(args.requests)
    else:
        requests = api.build_run_requests(spark, datetime.now(UTC))
    return requests, api.LiveSource(args.base_url, args.tasks)


def _merge(args: Namespace) -> None:
    """Apply the three feeds of a data folder in one commit."""
    loads = list(from_feeds.FULL_LOAD)
    if args.keep_unlisted_carts:
        loads[loads.index(from_feeds.REFRESH_CART_ITEMS)] = from_feeds.MERGE_CART_ITEMS
    warehouse = Warehouse(_get_spark(), args.warehouse)
    from_feeds.load_feeds(
        warehouse, Shop.in_folder(_get_spark(), args.data_dir), *loads
    )


def _sql(args: Namespace) -> None:
    """Run a SQL query on the fact and the marts."""
    serve_views(Warehouse(_get_spark(), args.warehouse))
    _write_or_show(_get_spark().sql(args.query), args.output)


def _views(args: Namespace) -> None:
    """Store the fact and the marts as views in a namespace of the session's catalog."""
    install_views(Warehouse(_get_spark(), args.warehouse), args.namespace)


def _export(args: Namespace) -> None:
    """Write the sales fact to one folder per month."""
    fact = fact_sales_line(Shop(Warehouse(_get_spark(), args.warehouse).read))
    if args.month:
        export.export_month(fact, args.export_dir, args.month)
    else:
        export.export_fact(fact, args.export_dir)


def _publish(args: Namespace) -> None:
    """Copy the four tables to the database whose JDBC URL is in TILLHOUSE_JDBC_URL."""
    target = database.Database(
        os.environ.get(JDBC_URL_ENV_VAR, ""), connections=args.connections
    )
    shop = Shop(Warehouse(_get_spark(), args.warehouse).read)
    if args.marts:
        tables = {name: build_mart(shop) for name, build_mart in MARTS.items()}
    else:
        tables = {name: shop.read(name) for name in schemas.SHOP_TABLES}
    database.publish(_get_spark(), tables, target)


def _unused(args: Namespace) -> None:
    """List the warehouse's folders that can be deleted once no job or reader is active."""
    for folder in Warehouse(_get_spark(), args.warehouse).unused_folders():
        print(folder)


def _run(args: Namespace) -> None:
    """Run a ready-made job on a data folder."""
    _write_or_show(get_jobs()[args.job](_get_spark(), args.data_dir), args.output)


def _jobs(args: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in get_jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    init = add_command("init", _init, "warehouse")
    init.add_argument(
        "--start-from", metavar="DATA_DIR", help="copy this folder's stored tables"
    )

    def add_source_args(subparser: ArgumentParser):
        subparser.add_argument(
            "--requests", help="a Parquet table of pages to fetch from --base-url"
        )
        subparser.add_argument(
            "--tasks", type=int, default=8, help="tasks that share a wave of requests"
        )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--base-url", help="fetch from the live API at this address"
        )
        source_group.add_argument(
            "--recorded", metavar="DATA_DIR", help="replay this folder's traffic"
        )
        return source_group

    load = add_command("load", _load, "warehouse")
    add_source_args(load).add_argument(
        "--landed", metavar="LANDING_DIR", help="read a landing zone"
    )
    load.add_argument(
        "--tolerant", action="store_true", help="set bad input aside and go on"
    )
    load.add_argument(
        "--retry", action="store_true", help="try failed and skipped stages again"
    )

    load_database = add_command("load-database", _load_database)
    add_source_args(load_database)
    load_database.add_argument(
        "--connections", type=int, default=8, help="writers per table"
    )

    add_command("views", _views, "warehouse", "namespace")
    add_source_args(add_command("land", _land, "landing_dir"))

    merge = add_command("merge", _merge, "warehouse", "data_dir")
    merge.add_argument(
        "--keep-unlisted-carts",
        action="store_true",
        help="replace lines cart by cart, not all",
    )

    export_parser = add_command("export", _export, "warehouse", "export_dir")
    export_parser.add_argument(
        "--month", help="replace only this month, YYYY-MM, of an earlier export"
    )

    publish = add_command("publish", _publish, "warehouse")
    publish.add_argument("--connections", type=int, default=8, help="writers per table")
    publish.add_argument(
        "--marts", action="store_true", help="copy the three marts instead"
    )

    sql = add_command("sql", _sql, "warehouse", "query")
    run = add_command("run", _run)
    run.add_argument("job", choices=get_jobs(), metavar="job")
    run.add_argument("data_dir")
    for subparser in (sql, run):
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )

    add_command("unused", _unused, "warehouse")
    add_command("jobs", _jobs)
    return parser
