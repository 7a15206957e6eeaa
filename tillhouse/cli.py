"""Run warehouse jobs. The exit status is 0 only if the job fully succeeds."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from tillhouse.errors import TillhouseError
from tillhouse.ingest import loads
from tillhouse.ingest.cleaning import clean_file
from tillhouse.ingest.history import CUSTOMER_HISTORY, merge_history
from tillhouse.ingest.landing import load_landing
from tillhouse.marts.daily import CUSTOMER_MART_AS_OF, MARTS
from tillhouse.marts.star import DIM_CUSTOMER, build_star_schema
from tillhouse.named_queries import query_warehouse, get_snapshot_queries
from tillhouse.periods import ALL_TIME, Period
from tillhouse.plans import flow
from tillhouse.plans.audit import find_stale_days
from tillhouse.plans.backfill import backfill
from tillhouse.plans.outcomes import RefreshReport
from tillhouse.plans.refresh import nightly_refresh, refresh_item_facts, refresh_mart
from tillhouse.plans.setup import list_relations, register_existing_tables, set_up
from tillhouse.session import start_session
from tillhouse.sketches.sessions import refresh_sketches
from tillhouse.sources.exports import EXPORTS
from tillhouse.sources.files import stream_parquet, write_csv
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import clicks as click_streams
from tillhouse.streaming import orders as order_streams
from tillhouse.tables import (
    CLICKS,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FACT_TABLES,
    TRANSACTIONS,
)

_EXPORTS = {export.table.name: export for export in EXPORTS}
_MARTS = {mart.name: mart for mart in (*MARTS, CUSTOMER_MART_AS_OF)}
_HASHED_TABLES = {
    table.name: table for table in (CUSTOMERS, CUSTOMER_HISTORY, DIM_CUSTOMER.table)
}
_DERIVED_TABLES = {
    "item-facts": refresh_item_facts,
    "session-sketches": refresh_sketches,
}

# Maps each streaming job to its start function and Parquet source tables, in argument order.
_STREAMS = {
    "hourly-traffic": (click_streams.maintain_hourly_traffic, [CLICKS]),
    "visits": (click_streams.maintain_visits, [CLICKS]),
    "product-sales": (order_streams.maintain_product_sales, [TRANSACTIONS]),
    "customer-totals": (order_streams.maintain_customer_totals, [TRANSACTIONS]),
    "payment-alerts": (order_streams.watch_payment_failures, [TRANSACTIONS]),
    "cart-activity": (order_streams.match_carts_to_orders, [TRANSACTIONS, CLICKS]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except (TillhouseError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _setup(options: argparse.Namespace) -> None:
    """Create any missing layers, tables and views, then list the warehouse's relations."""
    warehouse = _open_warehouse(options)
    set_up(warehouse, options.reset)
    list_relations(warehouse).show(n=100, truncate=False)


def _clean(options: argparse.Namespace) -> None:
    """Clean a click or order CSV and write the result to another CSV."""
    spark = start_session(options.master)
    export = _EXPORTS[options.table]
    report = clean_file(
        spark,
        export,
        options.source,
        options.target,
        _get_period(options),
        options.strict,
    )
    if options.issues:
        write_csv(report.issues, options.issues)


def _load(options: argparse.Namespace) -> None:
    """Load one CSV export into its raw table."""
    print(
        loads.load_file(
            _open_warehouse(options),
            _EXPORTS[options.table],
            options.source,
            _get_period(options),
        )
    )


def _landing(options: argparse.Namespace) -> int:
    """Validate the deliveries in a landing area, load those that are ready, and reconcile record counts."""
    reconciliation_df = load_landing(
        _open_warehouse(options), options.landing, _get_period(options)
    )
    for row in reconciliation_df.orderBy("delivery_id", "file_name").toLocalIterator():
        print(*(f"{name}={value}" for name, value in row.asDict().items()))
    return 0 if reconciliation_df.where("NOT delivery_ready").isEmpty() else 1


def _reshard(options: argparse.Namespace) -> None:
    """Change the number of partitions in a hash-partitioned table."""
    _open_warehouse(options).take_over(_HASHED_TABLES[options.table]).reshard(
        options.shards
    )


def _star(options: argparse.Namespace) -> None:
    """Merge the raw tables into the star schema's dimensions and rebuild its fact table."""
    build_star_schema(_open_warehouse(options))


def _nightly(options: argparse.Namespace) -> int:
    """Rebuild all four marts for the day before the run date."""
    return _report_outcome(
        nightly_refresh(
            _open_warehouse(options), options.run_date, not options.allow_no_orders
        )
    )


def _backfill(options: argparse.Namespace) -> int:
    """Backfill all four marts for a date range."""
    report = backfill(
        _open_warehouse(options),
        _get_period(options),
        options.run_id,
        not options.allow_no_orders,
    )
    return _report_outcome(report)


def _refresh(options: argparse.Namespace) -> int:
    """Rebuild one mart for a date range, clearing the days that have no source data."""
    warehouse = _open_warehouse(options)
    if options.changes:
        warehouse.attach(CUSTOMER_CHANGES, options.changes)
    return _report_outcome(
        refresh_mart(warehouse, _MARTS[options.mart], _get_period(options))
    )


def _derive(options: argparse.Namespace) -> None:
    """Rebuild the line-item facts or the session sketches for a date range."""
    _DERIVED_TABLES[options.table](_open_warehouse(options), _get_period(options))


def _history(options: argparse.Namespace) -> None:
    """Merge changed customer attributes into the history table as new versions."""
    warehouse = _open_warehouse(options)
    merge_history(warehouse, warehouse[CUSTOMERS].read(), options.effective)


def _audit(options: argparse.Namespace) -> int:
    """List the days on which the stored marts no longer match the raw tables."""
    stale_days = (
        find_stale_days(_open_warehouse(options), _get_period(options))
        .orderBy("mart", "mart_date")
        .collect()
    )
    for mart, day, missing, surplus, outdated in stale_days:
        print(
            f"{mart} {day}: {missing} row(s) missing, {surplus} surplus, {outdated} outdated"
        )
    return 1 if stale_days else 0


def _flow(options: argparse.Namespace) -> int:
    """Run the end-to-end pipeline from a landing folder's four CSV files to the marts."""
    report = flow.exports_to_marts(
        _open_warehouse(options), options.landing, _get_period(options)
    )
    print(*report.loaded, sep="\n")
    return _report_outcome(report.refreshed)


def _late_clicks(options: argparse.Namespace) -> int:
    """Load a CSV of late-arriving clicks and rebuild the traffic mart for the affected days."""
    return _report_outcome(
        flow.ingest_late_clicks(
            _open_warehouse(options), options.source, _get_period(options)
        )
    )


def _corrections(options: argparse.Namespace) -> int:
    """Merge order corrections and rebuild the order marts for the affected days."""
    return _report_outcome(
        flow.ingest_order_corrections(_open_warehouse(options), options.source)
    )


def _ingest(options: argparse.Namespace) -> None:
    """Stream click CSVs from a landing folder into the click table."""
    query = click_streams.ingest_clicks(
        _open_warehouse(options), options.folder, _get_period(options), options.every
    )
    query.awaitTermination()


def _stream(options: argparse.Namespace) -> None:
    """Incrementally update a table by streaming Parquet files from landing folders."""
    start_query, tables = _STREAMS[options.job]
    if len(options.folders) != len(tables):
        raise ValueError(
            f"{options.job} needs a folder for: {', '.join(table.name for table in tables)}"
        )
    warehouse = _open_warehouse(options)
    sources = zip(options.folders, tables, strict=True)
    streams = [
        stream_parquet(warehouse.spark, folder, table.ddl) for folder, table in sources
    ]
    start_query(warehouse, *streams, every=options.every).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a query on a snapshot folder, or a check or report on an existing warehouse."""
    if options.warehouse:
        result_df = query_warehouse(_open_warehouse(options), options.name)
    else:
        result_df = get_snapshot_queries()[options.name](
            start_session(options.master), options.snapshot
        )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query_fn in get_snapshot_queries().items():
        print(f"{name:34}{inspect.getdoc(query_fn)}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return register_existing_tables(
        Warehouse(start_session(options.master), options.warehouse, options.prefix)
    )


def _get_period(options: argparse.Namespace) -> Period:
    return Period(options.first, options.last)


def _report_outcome(report: RefreshReport) -> int:
    print(report)
    return 0 if report.succeeded else 1


def _build_parser() -> argparse.ArgumentParser:
    (
        warehouse_args,
        optional_period_args,
        required_period_args,
        no_orders_args,
        trigger_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_args.add_argument(
        "--prefix", default="", help="put before the names of its databases"
    )
    for flag, default_date in (("--first", ALL_TIME.first), ("--last", ALL_TIME.last)):
        optional_period_args.add_argument(
            flag,
            type=date.fromisoformat,
            default=default_date,
            metavar="DAY",
            help="default: no limit",
        )
        required_period_args.add_argument(
            flag, type=date.fromisoformat, required=True, metavar="DAY"
        )
    no_orders_args.add_argument(
        "--allow-no-orders",
        action="store_true",
        help="build traffic on days without orders",
    )
    trigger_args.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", _setup, warehouse_args).add_argument(
        "--reset", action="store_true", help="empty the raw tables"
    )

    clean_parser = add_command("clean", _clean, optional_period_args)
    clean_parser.add_argument("table", choices=[table.name for table in FACT_TABLES])
    clean_parser.add_argument("source")
    clean_parser.add_argument("target")
    clean_parser.add_argument(
        "--issues", help="write the dropped and repaired records to this CSV"
    )
    clean_parser.add_argument(
        "--strict", action="store_true", help="fail instead of dropping or repairing"
    )

    load_parser = add_command("load", _load, warehouse_args, optional_period_args)
    load_parser.add_argument("table", choices=_EXPORTS)
    load_parser.add_argument("source")

    nightly_parser = add_command("nightly", _nightly, warehouse_args, no_orders_args)
    nightly_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today(), metavar="DAY"
    )

    backfill_parser = add_command(
        "backfill", _backfill, warehouse_args, required_period_args, no_orders_args
    )
    backfill_parser.add_argument("--run-id", help="give the same id again to resume")

    refresh_parser = add_command(
        "refresh", _refresh, warehouse_args, required_period_args
    )
    refresh_parser.add_argument("mart", choices=_MARTS)
    refresh_parser.add_argument(
        "--changes", help="the Parquet log of customers' changes, for the as-of mart"
    )

    reshard_parser = add_command("reshard", _reshard, warehouse_args)
    reshard_parser.add_argument("table", choices=_HASHED_TABLES)
    reshard_parser.add_argument("shards", type=int)

    add_command("star", _star, warehouse_args)
    add_command("derive", _derive, warehouse_args, required_period_args).add_argument(
        "table", choices=_DERIVED_TABLES
    )
    add_command("history", _history, warehouse_args).add_argument(
        "--effective", type=date.fromisoformat, metavar="DAY"
    )
    add_command("audit", _audit, warehouse_args, optional_period_args)
    add_command("flow", _flow, warehouse_args, required_period_args).add_argument(
        "landing"
    )
    add_command("landing", _landing, warehouse_args, optional_period_args).add_argument(
        "landing"
    )
    add_command(
        "late-clicks", _late_clicks, warehouse_args, optional_period_args
    ).add_argument("source")
    add_command("corrections", _corrections, warehouse_args).add_argument("source")
    add_command(
        "ingest", _ingest, warehouse_args, optional_period_args, trigger_args
    ).add_argument("folder")

    stream_parser = add_command("stream", _stream, warehouse_args, trigger_args)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("folders", nargs="+")

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=get_snapshot_queries(), metavar="name")
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("snapshot", nargs="?")
    source_group.add_argument("--warehouse", help="the warehouse's root folder")
    query_parser.add_argument(
        "--prefix", default="", help="put before the names of its databases"
    )
    query_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )

    add_command("list", _list)
    return parser
