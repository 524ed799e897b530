"""Streaming jobs over feed responses. No watermark is set, because late-arriving pages must never be dropped."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventspans.operators.keys import lookup, running_total
from eventspans.operators.pages import (
    PAGE_KEY,
    accepted_pages,
    mark_reached,
    parse_pages,
)
from eventspans.session import state_partitions
from eventspans.sources.tables import UpsertTable, Table
from eventspans.streaming.runner import start

RELEASED_SCHEMA = {
    "request_id": "bigint",
    "page": "int",
    "snapshot": "date",
    "city": "string",
    "listings": "int",
    "listings_before": "bigint",
}

_HEALTH_METRICS = {
    "responses": "count(*)",
    "throttled": "count_if(status = 429)",
    "failed": "count_if(status NOT IN (200, 429))",
    "unreadable": "count_if(outcome = 'bad_json')",
    "listings": "sum(IF(outcome = 'accepted', listings, 0))",
}


def released_pages_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, RELEASED_SCHEMA)


def release_pages(
    responses: DataFrame,
    checkpoint: str,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each accepted page to `output` exactly once, as soon as all earlier pages of its request are appended.

    Metadata for every received page, without the body, is stored in a table under the checkpoint directory. Each
    micro-batch applies the pagination rule to the affected requests. A state store would have to buffer all of a
    request's pending pages in a single value.
    """
    pages_df = parse_pages(responses).select(
        *PAGE_KEY, "snapshot", "city", "listings", "total_pages", "outcome"
    )
    received_table = Table(
        responses.sparkSession, f"{checkpoint}/arrived", dict(pages_df.dtypes)
    )
    released_table = released_pages_table(responses.sparkSession, output)

    def release_ready_pages(batch_df: DataFrame, _: int) -> None:
        request_ids_df = received_table.append(batch_df).select("request_id").distinct()
        affected_df = lookup(
            received_table.read(), request_ids_df, ["request_id"], "left_semi"
        ).distinct()
        ready_df = accepted_pages(mark_reached(affected_df))
        cumulative_df = running_total(
            ready_df, ["request_id"], ["page"], F.col("listings"), "so_far"
        )
        candidates_df = cumulative_df.withColumn(
            "listings_before", F.expr("so_far - listings")
        ).select(*RELEASED_SCHEMA)
        existing_df = lookup(
            released_table.read(), request_ids_df, ["request_id"], "left_semi"
        )
        released_table.append(candidates_df.join(existing_df, PAGE_KEY, "left_anti"))

    return start(
        pages_df.writeStream.foreachBatch(release_ready_pages),
        checkpoint,
        trigger_interval,
    )


def health_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = {"interval_start": "timestamp_ntz"} | dict.fromkeys(
        _HEALTH_METRICS, "bigint"
    )
    return UpsertTable(spark, path, schema, ["interval_start"])


def watch_fetching(
    responses: DataFrame,
    checkpoint: str,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain response, failure and listing counts per 10-minute tumbling window in the table at `output`."""
    pages_df = parse_pages(responses.filter("status IS NOT NULL"))
    metrics_df = (
        _deduplicate_within_batches(
            pages_df.select(*PAGE_KEY, "fetched_at", "status", "outcome", "listings")
        )
        .dropDuplicates(PAGE_KEY)
        .groupBy(F.window("fetched_at", "10 minutes"))
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _HEALTH_METRICS.items()
            )
        )
        .selectExpr("window.start AS interval_start", *_HEALTH_METRICS)
    )
    table = health_table(responses.sparkSession, output)
    # Each micro-batch contains full totals rather than deltas, so the write is idempotent.
    writer = metrics_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.append(batch_df)
    )
    with state_partitions(responses.sparkSession):
        return start(writer, checkpoint, trigger_interval)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, since streaming `dropDuplicates` shuffles all of a key's rows to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
