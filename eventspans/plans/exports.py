"""File exports for downstream consumers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventspans.operators.keys import lookup
from eventspans.operators.listings import dedupe_listings, listing_order
from eventspans.plans.load import with_names
from eventspans.schemas import INPUT_TABLES, LISTING_COLUMNS, Tables, to_ddl
from eventspans.sources import files
from eventspans.sources.csv_files import number_records, read_csv, write_csv

LISTINGS_CSV_SCHEMA = {
    column: INPUT_TABLES["occurrences"][column] for column in ["seq", *LISTING_COLUMNS]
}

CATALOG_SCHEMA = {
    "id": "string",
    "name": "string",
    "event_category": "string",
    "venue": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "start_date": "date",
    "end_date": "date",
    "month": "string",
    "audience_bands": "array<string>",
    "restaurant_ids": "array<string>",
}


def export_listings(occurrences: DataFrame, folder: str) -> None:
    """Write deduplicated listings as CSV to a new directory. Rows are globally sorted when read in filename order."""
    write_csv(
        dedupe_listings(occurrences)
        .select(*LISTINGS_CSV_SCHEMA)
        .orderBy(*listing_order()),
        folder,
    )


def read_exported_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported listings, adding each row's position in the files as `row_no`."""
    return number_records(
        read_csv(spark, folder, to_ddl(LISTINGS_CSV_SCHEMA)), "row_no"
    )


def export_catalog(
    tables: Tables, output: str, months: Sequence[str] = ()
) -> DataFrame:
    """Publish denormalized events partitioned by month, and return the full catalog.

    If `months` is given (e.g. "2024-03" or "undated"), only those partitions are overwritten. Any Parquet reader can
    read the `month=` directories. Previous versions are retained under `_exports`, which readers ignore because of the
    leading underscore. Any export interrupted during its commit is completed first, regardless of `months`.
    """
    spark = tables["event_facts"].sparkSession
    for pending_dir in _pending_exports(spark, output):
        _commit_export(spark, pending_dir, output)
    month = F.expr("coalesce(date_format(start_date, 'yyyy-MM'), 'undated')")
    events = tables["event_facts"].withColumn("month", month)
    if months:
        events = events.filter(F.col("month").isin(list(months)))
    existing_restaurants = tables["restaurants"].selectExpr("id AS restaurant_id")
    restaurant_ids = (
        lookup(
            tables["event_restaurants"],
            existing_restaurants,
            ["restaurant_id"],
            "left_semi",
        )
        .groupBy(F.col("events_id").alias("id"))
        .agg(F.expr("sort_array(collect_set(restaurant_id)) AS restaurant_ids"))
    )
    bands = "array_remove(transform(split(coalesce(audience_type, ''), ','), band -> trim(band)), '')"
    catalog = (
        with_names(events.join(restaurant_ids, "id", "left"), tables)
        .withColumnRenamed("location", "venue")
        .withColumns(
            {
                "audience_bands": F.expr(bands),
                "restaurant_ids": F.expr("coalesce(restaurant_ids, array())"),
            }
        )
        .select(*CATALOG_SCHEMA)
    )
    export_dir = f"{output}/_exports/{uuid.uuid4().hex}"
    # Rebalance to avoid small files and to split skewed months that are too large for one task.
    catalog.hint("rebalance", "month").write.partitionBy("month").parquet(
        f"{export_dir}/new"
    )
    for empty_month in set(
        months or _list_month_partitions(spark, output)
    ) - _list_month_partitions(spark, f"{export_dir}/new"):
        files.make_dir(spark, f"{export_dir}/emptied/month={empty_month}")
    files.make_dir(spark, f"{export_dir}/begun")
    _commit_export(spark, export_dir, output)
    return read_catalog(spark, output)


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Read the published catalog. An interrupted export is visible in full or not at all, so no month is missing."""

    def scan(folder: str) -> DataFrame:
        return (
            spark.read.schema(to_ddl(CATALOG_SCHEMA))
            .parquet(folder)
            .select(*CATALOG_SCHEMA)
        )

    catalog = scan(output)
    for export_dir in _pending_exports(spark, output):
        catalog = catalog.filter(
            ~F.col("month").isin(_pending_months(spark, export_dir))
        ).union(scan(f"{export_dir}/new"))
    return catalog


def _commit_export(spark: SparkSession, export_dir: str, output: str) -> None:
    """Move staged month partitions into `output` and archive the ones they replace. Safe to rerun if interrupted."""
    files.make_dir(spark, f"{export_dir}/superseded")
    for month in _pending_months(spark, export_dir):
        for source, target in [
            (output, f"{export_dir}/superseded"),
            (f"{export_dir}/new", output),
        ]:
            if files.exists(spark, f"{source}/month={month}"):
                files.move(spark, f"{source}/month={month}", f"{target}/month={month}")
    files.make_dir(spark, f"{export_dir}/finished")


def _pending_exports(spark: SparkSession, output: str) -> list[str]:
    """List staged but uncommitted exports. There is at most one, since each export first commits the previous one."""
    export_dirs = (
        f"{output}/_exports/{name}"
        for name in files.list_names(spark, f"{output}/_exports")
    )
    return [
        path
        for path in export_dirs
        if {"begun", "finished"} & set(files.list_names(spark, path)) == {"begun"}
    ]


def _pending_months(spark: SparkSession, export_dir: str) -> list[str]:
    """List an export's uncommitted months, plus those marked for removal because they no longer have events."""
    return sorted(
        _list_month_partitions(spark, f"{export_dir}/new")
        | _list_month_partitions(spark, f"{export_dir}/emptied")
    )


def _list_month_partitions(spark: SparkSession, folder: str) -> set[str]:
    return {
        name.removeprefix("month=")
        for name in files.list_names(spark, folder)
        if name.startswith("month=")
    }
