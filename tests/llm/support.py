"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "1234",
    "x",
    "\x00",
    "😀 😀",
    "word " * 100_000,
    "y" * 300_000,
]


def documents(spark: SparkSession, rows: list[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0. Each row is either a text or a dict of column overrides."""
    records = []
    for doc_id, row in enumerate(rows):
        row = row if isinstance(row, dict) else {"text": row}
        n_chars = None if row.get("text") is None else len(row["text"])
        records.append(
            {"doc_id": doc_id, "lang": "en", "source": "web", "n_chars": n_chars} | row
        )
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", name).collect(), key=lambda row: row[0]
        )
    ]


def read_sample_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        name in get_physical_plan(df) for name in ("Python", "Pandas", "InArrow")
    )
