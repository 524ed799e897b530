"""Check that corpus queries with exact results match their reference SQL."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventspans.llm import queries, queries_sql
from tests.llm.support import EDGE_CASE_TEXTS, random_words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write synthetic documents that overlap each other and the benchmark, with varied whitespace and casing."""
    rng = Random(7)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    words = random_words(rng, 400, "abcdeé0ß")
    items = [
        " ".join(words[start : start + size])
        for start, size in [(0, 30), (10, 13), (90, 12), (200, 1)]
    ]
    items += [items[0], "word", None, "?!"]
    texts = [*EDGE_CASE_TEXTS, "X", "É", "é"]
    for _ in range(120):
        start = rng.randrange(300)
        text = rng.choice([" ", " ", "\x0b", "\r\n", ", ", "\xa0"]).join(
            words[start : start + 60]
        )
        texts.append(rng.choice([text, text, text.title()]))
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [9, 10, 2, None, 100, 4, 5, 6], "text": items}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_groups]
)
@pytest.mark.parametrize("tables", ["odd_corpus_dir", "sample_dir"])
def test_query_matches_reference_sql(spark, request, tables, query):
    corpus_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{corpus_dir}/{table_name}.parquet'"
            )
        expected = pa.table(
            connection.sql(getattr(queries_sql, f"{query.__name__.upper()}_SQL"))
        )
    actual = query(spark, corpus_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
