import numpy as np
import pytest

from eventspans.llm.storage import list_files
from eventspans.llm.token_counts import count_tokens
from eventspans.llm.token_files import (
    Vocabulary,
    count_written_tokens,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_TEXTS, column, documents

SEPARATOR_TOKEN_ID = 0x0102


def brute_force_document_spans(tokens: list[int]) -> list[tuple]:
    spans, start = [], 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 1 << 22)]
)
def test_counts_match_sequential_scan_for_any_block_size(
    spark, tmp_path, dtype, block_tokens
):
    rng = np.random.default_rng(0)
    contents = {
        "mixed": rng.choice([SEPARATOR_TOKEN_ID, 5, 6, 7, 8], 1500).tolist(),
        "one_long": [1, SEPARATOR_TOKEN_ID] + [9] * 2500 + [SEPARATOR_TOKEN_ID],
        "only_separators": [SEPARATOR_TOKEN_ID] * 9,
        "no_separator": [3] * 20,
        "separator_bytes_across_tokens": [0x0200, 0x0001] * 4,
        "empty": [],
    }
    folder = tmp_path / "tokens é 100%"
    folder.mkdir()
    for name, tokens in contents.items():
        # The extra trailing byte simulates a truncated write.
        (folder / name).write_bytes(np.array(tokens, dtype).tobytes() + b"\x02")
    counts_df = count_tokens(
        list_files(spark, str(folder)), SEPARATOR_TOKEN_ID, dtype, block_tokens
    )
    expected = [
        (name, *span)
        for name, tokens in contents.items()
        for span in brute_force_document_spans(tokens)
    ]
    assert sorted(
        (row.path.rpartition("/")[2], *row[1:]) for row in counts_df.collect()
    ) == sorted(expected)


def test_ignores_duplicate_and_null_rows_in_file_listing(spark, tmp_path):
    path = tmp_path / "tokens"
    np.array([4, 4, SEPARATOR_TOKEN_ID], "<u2").tofile(path)
    rows = [
        (path.as_uri(), 6, 1),
        (path.as_uri(), 6, 2),
        (None, 6, 3),
        ("file:///absent", None, 4),
    ]
    files_df = spark.createDataFrame(rows, "path string, length long, block int")
    assert [
        row[1:] for row in count_tokens(files_df, SEPARATOR_TOKEN_ID).collect()
    ] == [(0, 0, 2, True)]
    assert count_tokens(files_df.limit(0), SEPARATOR_TOKEN_ID).collect() == []


def test_rejects_separator_outside_dtype_range(spark):
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], "path string, length long"), 70_000)


def test_token_counts_match_written_documents(spark, tmp_path):
    # Synthetic vocabulary: every single byte, plus one byte pair whose ID needs more than two bytes.
    vocabulary = Vocabulary(
        {bytes([value]): value for value in range(256)} | {b"wo": 70_000}
    )
    written_df = write_token_files(
        documents(spark, EDGE_CASE_TEXTS * 2), vocabulary, str(tmp_path)
    )
    expected = [
        len((text or "").encode().replace(b"wo", b"w")) for text in EDGE_CASE_TEXTS * 2
    ]
    assert column(count_written_tokens(written_df, vocabulary), "n_tokens") == expected
