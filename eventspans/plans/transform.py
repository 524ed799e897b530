"""Transform step: build spans from listings and persist them for the load step."""

from pyspark.sql import DataFrame, SparkSession

from eventspans.operators.spans import build_spans
from eventspans.schemas import SPAN_COLUMNS
from eventspans.sources.tables import Table


def spans_table(spark: SparkSession, path: str) -> Table:
    string_schema = dict.fromkeys(
        [*SPAN_COLUMNS, "raw_location", "full_name"], "string"
    )
    return Table(
        spark, path, string_schema | {"start_date": "date", "end_date": "date"}
    )


def write_spans(
    listings: DataFrame, aliases: DataFrame, output: str, clean_first: bool = False
) -> DataFrame:
    """Overwrite the table at `output` with spans built from `listings`, and return its contents."""
    table = spans_table(listings.sparkSession, output)
    return table.replace(build_spans(listings, aliases, clean_first=clean_first))
