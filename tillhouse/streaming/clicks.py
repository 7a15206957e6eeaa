"""Clickstream jobs: ingestion, hourly traffic aggregation and sessionization into visits."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import hour_start, interval, time_bucket
from tillhouse.functions.measures import is_event, source_label
from tillhouse.functions.payloads import PAYLOAD
from tillhouse.ingest.cleaning import convert_payload_to_json
from tillhouse.ingest.journal import quarantine
from tillhouse.ingest.screening import cast_rows
from tillhouse.operators.joins import semi_join_on_ids
from tillhouse.operators.keys import get_first_row_per_key, nulls_last_sort_key
from tillhouse.operators.sequences import number_runs
from tillhouse.periods import ALL_TIME, Period, collect_distinct_days, is_on_days
from tillhouse.scratch import materialize, temporary_stashes
from tillhouse.sources.exports import CLICK_EXPORT
from tillhouse.sources.files import stream_lines
from tillhouse.sources.records import parse_records
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.event_index import find_existing_clicks
from tillhouse.streaming.sinks import BATCH_ID, append_idempotent, start
from tillhouse.tables import BI, CLICKS, OPS, Table, by_day, by_month

VISIT_TIMEOUT = timedelta(minutes=30)

# When duplicates of an event differ, deduplication keeps the first in this sort order.
_DEDUP_ORDER_COLUMNS = (
    "event_time",
    "session_id",
    "event_name",
    "traffic_source",
    PAYLOAD,
)

# An incoming payload can be arbitrary text. It is converted to JSON and never causes a click to be rejected.
_INCOMING_CLICKS = replace(CLICKS, columns={**CLICKS.columns, PAYLOAD: "string"})

HOURLY_TRAFFIC = Table(
    BI,
    "hourly_traffic",
    {
        "hour_start": "timestamp_ntz",
        "traffic_source": "string",
        "total_sessions": "bigint",
        "total_events": "bigint",
        "unique_events": "bigint",
    },
    key=("hour_start", "traffic_source"),
    partitioning=by_month("hour_start"),
)

# Distinct sessions and event names per micro-batch, hour and source. Each row holds a session or an event name.
TRAFFIC_LEDGER = Table(
    OPS,
    "hourly_traffic_ledger",
    {
        "hour_start": "timestamp_ntz",
        "traffic_source": "string",
        "session_id": "uuid",
        "event_name": "string",
        "clicks": "bigint",
        BATCH_ID: "bigint",
    },
    key=(),
    partitioning=by_day("hour_start"),
)

VISITS = Table(
    BI,
    "visits",
    {
        "session_id": "uuid",
        "visit_start": "timestamp_ntz",
        "visit_end": "timestamp_ntz",
        "click_count": "bigint",
        "checked_out": "boolean",
        BATCH_ID: "bigint",
    },
    key=("session_id", "visit_start"),
    partitioning=by_day("visit_end", "end_day"),
)

log = logging.getLogger(__name__)


def ingest_clicks(
    warehouse: Warehouse,
    folder: str,
    period: Period = ALL_TIME,
    every: str | None = None,
) -> StreamingQuery:
    """Clean, cast and store the click CSVs that land in ``folder``, deduplicating by event ID.

    Malformed records, rows with an invalid ID or timestamp, and all rows under an invalid header are quarantined.
    Rows outside ``period`` are skipped and their count is logged. Duplicates are detected however late they arrive.
    """
    generation = warehouse[CLICKS].generation()

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        with temporary_stashes(warehouse.spark):
            parsed_df = CLICK_EXPORT.with_nulls(
                parse_records(lines_df, CLICK_EXPORT.columns).records
            )
            typed_df = materialize(
                cast_rows(parsed_df, _INCOMING_CLICKS, required=("event_time",))
            )
        is_valid = col("reason").isNull()
        in_period = is_on_days("event_time", period)
        quarantine(
            warehouse,
            f"click-stream-{generation}-{batch_id}",
            CLICKS,
            typed_df.where(~is_valid),
        )
        if period != ALL_TIME and (
            skipped_count := typed_df.where(is_valid & ~in_period).count()
        ):
            log.warning(
                "micro-batch %d: %d click(s) outside the period",
                batch_id,
                skipped_count,
            )
        _upsert_clicks(
            warehouse,
            convert_payload_to_json(typed_df.where(is_valid & in_period)).select(
                *CLICKS.columns
            ),
        )

    return start(
        stream_lines(warehouse.spark, folder), warehouse, CLICKS, process_batch, every
    )


def maintain_hourly_traffic(
    warehouse: Warehouse, clicks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the traffic mart's exact metrics per hour and source.

    Distinct counts are not additive, so affected hours are recomputed from a ledger of sessions and event names.
    """
    key_columns = list(HOURLY_TRAFFIC.key)
    hourly_clicks_df = clicks.where(col("event_time").isNotNull()).withColumns(
        {"hour_start": hour_start("event_time"), "traffic_source": source_label()}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupingSets(
            [[*key_columns, "session_id"], [*key_columns, "event_name"]],
            *batch_df.columns,
        )
        entries_df = materialize(
            grouped.agg(when(grouping("event_name") == 1, count("*")).alias("clicks"))
        )
        ledger = warehouse.create(TRAFFIC_LEDGER)
        days = collect_distinct_days(entries_df, "hour_start")
        append_idempotent(ledger, entries_df, batch_id, days)
        # At most 24 hours per day, so small enough to broadcast.
        affected_df = ledger.read(days).join(
            broadcast(entries_df.select("hour_start").distinct()), "hour_start"
        )
        metrics_df = affected_df.groupBy(*key_columns).agg(
            count_distinct("session_id").alias("total_sessions"),
            F.sum("clicks").alias("total_events"),
            count_distinct("event_name").alias("unique_events"),
        )
        warehouse[HOURLY_TRAFFIC].upsert(materialize(metrics_df))

    return start(
        hourly_clicks_df.select(*key_columns, "session_id", "event_name"),
        warehouse,
        HOURLY_TRAFFIC,
        process_batch,
        every,
    )


def maintain_visits(
    warehouse: Warehouse, clicks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally split sessions into visits at gaps of over 30 minutes. A late click may merge two visits."""
    valid_clicks_df = clicks.dropna(subset=["session_id", "event_time"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_visits(warehouse, materialize(_build_partial_visits(batch_df)), batch_id)

    return start(
        valid_clicks_df.select("session_id", "event_time", "event_name"),
        warehouse,
        VISITS,
        process_batch,
        every,
    )


def _upsert_clicks(warehouse: Warehouse, incoming_df: DataFrame) -> None:
    """Append new events, and rewrite only the days where an incoming duplicate supersedes the stored row."""
    clicks_table = warehouse[CLICKS]
    deduped_df = materialize(
        get_first_row_per_key(incoming_df, "event_id", _DEDUP_ORDER_COLUMNS)
    )
    existing_df = materialize(find_existing_clicks(warehouse, deduped_df))
    if not existing_df.isEmpty():
        existing_keys_df = existing_df.select(
            "event_id", nulls_last_sort_key(_DEDUP_ORDER_COLUMNS).alias("rival")
        )
        updates_df = materialize(
            deduped_df.join(existing_keys_df, "event_id").where(
                nulls_last_sort_key(_DEDUP_ORDER_COLUMNS) < col("rival")
            )
        )
        clicks_table.swap(
            existing_df.join(updates_df, "event_id", "left_semi"), updates_df
        )
    clicks_table.append(deduped_df.join(existing_df, "event_id", "left_anti"))


def _build_partial_visits(clicks: DataFrame) -> DataFrame:
    """Pre-aggregate clicks into partial visits by session and time bucket.

    A session's clicks within one timeout-length bucket always belong to one visit, allowing map-side aggregation.
    """
    partial_visits_df = clicks.groupBy(
        "session_id", time_bucket(col("event_time"), VISIT_TIMEOUT).alias("slice")
    ).agg(
        F.min("event_time").alias("visit_start"),
        F.max("event_time").alias("visit_end"),
        count("*").alias("click_count"),
        bool_or(is_event("CHECKOUT")).alias("checked_out"),
    )
    return partial_visits_df.drop("slice")


def _merge_visits(
    warehouse: Warehouse, partial_visits_df: DataFrame, batch_id: int
) -> None:
    """Merge new partial visits with the stored visits that overlap them or fall within the visit timeout.

    A visit written by an earlier attempt of this micro-batch already includes those rows, so only it is counted.
    """
    visits_table = warehouse[VISITS]
    earliest_date = partial_visits_df.agg(
        to_date(F.min("visit_start") - interval(VISIT_TIMEOUT))
    ).first()[0]
    if earliest_date is None:
        return
    existing_df = semi_join_on_ids(
        visits_table.read(Period(earliest_date, ALL_TIME.last)),
        partial_visits_df,
        "session_id",
    )

    combined_df = existing_df.unionByName(partial_visits_df, allowMissingColumns=True)
    visit_window = Window.partitionBy("session_id", "run")
    is_new = col(BATCH_ID).isNull()
    is_replay = col(BATCH_ID).eqNullSafe(batch_id)
    affected_df = materialize(
        number_runs(
            combined_df, "session_id", "visit_start", "visit_end", VISIT_TIMEOUT
        )
        .withColumns(
            {
                "touched": bool_or(is_new).over(visit_window),
                "counts": is_replay | ~bool_or(is_replay).over(visit_window),
            }
        )
        .where("touched")
    )
    merged_df = (
        affected_df.where("counts")
        .groupBy("session_id", "run")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("click_count").alias("click_count"),
            bool_or("checked_out").alias("checked_out"),
        )
    )
    visits_table.swap(
        affected_df.where(~is_new),
        materialize(merged_df.withColumn(BATCH_ID, lit(batch_id))),
    )
