"""Tests for batching and chunking text passed to Python workers. All test data is synthetic."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from eventspans.llm.columns import CHUNK_BYTES, map_text_chunks
from eventspans.llm.language import fit_language_model

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def long_texts(spark):
    """Return a single-partition DataFrame containing 12 MB of text."""
    return spark.range(0, 1200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 9400 + int(id)) AS text"
    )


def get_max_batch_size(df) -> int:
    sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    return max(row.n for row in sizes_df.collect())


@pytest.mark.parametrize(
    "name", ["language_id", "near_duplicates", "decontamination", "personal_data"]
)
def test_stages_limit_arrow_batch_size(spark, sample_dir, name):
    session = spark.newSession()
    docs = session.range(1).selectExpr(
        "id AS doc_id", "'some words' AS text", "'en' AS lang", "10L AS n_chars"
    )
    dict(corpus_pipeline.STAGES)[name](session, docs, sample_dir)
    assert get_max_batch_size(long_texts(session)) <= 2 * CHUNK_BYTES


def test_preserves_user_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "5m")
    fit_language_model(session.sql("SELECT 'some words' AS text, 'en' AS lang"))
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "5m"


@pytest.mark.parametrize("columns", [["text"], ["text", "text"]])
@pytest.mark.parametrize("limit", [CHUNK_BYTES // 4, 8 * CHUNK_BYTES])
def test_map_text_chunks_uses_requested_size_and_preserves_row_alignment(
    spark, columns, limit
):
    def measure_sizes(*text_arrays):
        chunk_bytes = sum(
            pc.sum(pc.binary_length(array)).as_py() for array in text_arrays
        )
        return {
            "own": pc.binary_length(text_arrays[-1]).to_numpy(),
            "chunk": [chunk_bytes] * len(text_arrays[0]),
        }

    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)
    sizes = map_text_chunks(
        measure_sizes,
        pa.struct({"own": pa.int32(), "chunk": pa.int64()}),
        *columns,
        limit=limit
    )
    rows = long_texts(session).select("doc_id", sizes.alias("sizes")).collect()
    assert [(row.doc_id, row.sizes.own) for row in rows] == [
        (doc_id, 9400 + doc_id) for doc_id in range(1200)
    ]
    assert max(row.sizes.chunk for row in rows) == pytest.approx(limit, rel=0.1)
