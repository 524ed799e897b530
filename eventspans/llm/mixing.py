"""Sample a corpus to target shares of sources, languages and topics, using only DataFrame operations.

Documents are aggregated into cells, one per combination of values. Iterative proportional fitting (Deming and
Stephan, 1940) rescales the cell weights to each margin in turn until all margins are satisfied. A cell's weight is
then the sampling rate for its documents. The cells stay in a DataFrame regardless of cardinality.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.llm.columns import null_safe_key, unique_column_name
from eventspans.operators.keys import lookup
from eventspans.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """Target distribution of sampled tokens over the values of `column`. Null is treated as a regular value.

    Values listed in `shares` get those shares. The others split the remainder in proportion to their token counts
    raised to `exponent`: 1 preserves their proportions and 0 makes them uniform. If a share has no value with tokens
    to fill it, the remaining shares are renormalised.
    """

    column: str
    shares: Mapping[str | None, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"the shares of {self.column} must not be negative, nor add up to more than 1"
            )


def balanced_margins(
    source_col: str = "source", lang_col: str = "lang", topic_col: str = "topic"
) -> list[Margin]:
    """Return margins that downweight the largest sources strongly, and the largest languages and topics mildly."""
    return [
        Margin(topic_col, exponent=0.7),
        Margin(lang_col, exponent=0.7),
        Margin(source_col, exponent=0.5),
    ]


def estimate_tokens(text: Column | str) -> Column:
    """Estimate the token count of raw text as one token per four UTF-8 bytes, rounded up for each word.

    Counting bytes treats all scripts as a byte-level tokeniser would, whether or not they put spaces between words.
    """
    words = F.split(F.coalesce(text, F.lit("")), r"\s")
    return F.aggregate(
        words,
        F.expr("0L"),
        lambda acc, word: acc + F.shiftright(F.octet_length(word) + 3, 2),
    )


def mix_documents(
    docs: DataFrame,
    margins: Sequence[Margin],
    fraction: float,
    tokens_col: str = "n_tokens",
    into: str = "draw",
    max_rate: float = 1.0,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iter: int = 50,
) -> DataFrame:
    """Add a struct with each document's fitted sampling `rate` and number of sampled `copies`, which may be 0.

    In expectation, the sample contains `fraction` of all tokens, distributed according to `margins`. Rates are capped
    at `max_rate`. With a cap of 1, rates are probabilities and no document is repeated. If the margins cannot all be
    met under the cap, the last takes precedence, and `build_mixture_report` shows the resulting mixture. Fitting stops
    when an iteration changes less than `tolerance` of the sample.

    Sampling hashes `seed` and `doc_id`, so it is deterministic across retries, and rows with the same id (including
    null) get the same random value. Null or negative token counts are treated as 0, and documents without tokens are
    never sampled.
    """
    keys = [unique_column_name(docs, f"{into}_key_{i}") for i in range(len(margins))]
    token_count = F.greatest(F.col(tokens_col).cast("long"), F.lit(0))
    keyed_docs = docs.withColumns(
        {key: null_safe_key(F.col(margin.column)) for key, margin in zip(keys, margins)}
    )
    cells = materialize(
        keyed_docs.groupBy(*keys)
        .agg(F.sum(token_count).alias("tokens"))
        .filter("tokens > 0")
        .hint("rebalance")
    )
    rates = _rake_sampling_rates(
        cells, dict(zip(keys, margins)), fraction, max_rate, tolerance, max_iter
    )

    rate_col = unique_column_name(docs, f"{into}_rate")
    rate = F.when(token_count > 0, F.col(rate_col)).otherwise(0.0)
    random_value = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 16) / float(
        1 << 48
    )
    draw = F.struct(
        rate.alias("rate"), F.floor(rate + random_value).cast("int").alias("copies")
    )
    return (
        lookup(keyed_docs, rates.toDF(*keys, rate_col), keys)
        .withColumn(into, draw)
        .drop(*keys, rate_col)
    )


def build_mixture_report(
    mixed_docs: DataFrame,
    columns: Sequence[str],
    tokens_col: str = "n_tokens",
    draw_col: str = "draw",
) -> DataFrame:
    """Summarise `mix_documents` output as `available`, `expected` and `drawn` token counts per `margin` and `value`."""
    margin_values = [
        F.struct(F.lit(name).alias("margin"), F.col(name).cast("string").alias("value"))
        for name in columns
    ]
    unpivoted = mixed_docs.select(
        F.inline(F.array(*margin_values)),
        F.greatest(tokens_col, F.lit(0)).alias("size"),
        f"{draw_col}.*",
    )
    return unpivoted.groupBy("margin", "value").agg(
        F.expr("sum(size) AS available"),
        F.expr("sum(size * rate) AS expected"),
        F.expr("sum(size * copies) AS drawn"),
    )


def _target_token_counts(
    cells: DataFrame, margins: Mapping[str, Margin], fraction: float
) -> dict[str, Column]:
    """Map each key to an aggregate expression for the target token count when `cells` is grouped by that key."""
    explicit_shares = {}
    weights = {}
    margin_stats = []
    for key, margin in margins.items():
        value_shares = (
            (null_safe_key(F.lit(value)), float(share))
            for value, share in margin.shares.items()
        )
        cases = [F.when(F.col(key) == value, share) for value, share in value_shares]
        explicit_shares[key] = F.coalesce(*cases, F.lit(None).cast("double"))
        weights[key] = F.when(
            explicit_shares[key].isNull(), F.pow(F.sum("tokens"), margin.exponent)
        )
        value_totals = cells.groupBy(key).agg(
            F.sum("tokens").alias("tokens"), weights[key].alias("claim")
        )
        margin_stats.append(
            value_totals.select(
                F.lit(key).alias("key"),
                "tokens",
                explicit_shares[key].alias("share"),
                "claim",
            )
        )

    targets = {}
    for key, total_tokens, total_share, total_weight in (
        reduce(DataFrame.union, margin_stats).groupBy("key").sum().fillna(0).collect()
    ):
        remaining_share = (
            max(1 - sum(margins[key].shares.values()), 0) if total_weight else 0
        )
        share = F.coalesce(
            explicit_shares[key], weights[key] * (remaining_share / (total_weight or 1))
        )
        targets[key] = share * (
            fraction * total_tokens / (total_share + remaining_share or 1)
        )
    return targets


def _rake_sampling_rates(
    cells: DataFrame,
    margins: Mapping[str, Margin],
    fraction: float,
    max_rate: float,
    tolerance: float,
    max_iter: int,
) -> DataFrame:
    """Return each cell's keys and rate. Weights can exceed `max_rate` so that other cells make up for capped ones."""
    targets = _target_token_counts(cells, margins, fraction)
    rate = F.least("weight", F.lit(float(max_rate)))
    cells = cells.withColumn("weight", F.lit(float(fraction)))
    for _ in range(max_iter):
        cells = cells.withColumn("before", rate)
        for key in filter(targets.__contains__, margins):
            scales = cells.groupBy(key).agg(
                F.try_divide(targets[key], F.sum(rate * F.col("tokens"))).alias("scale")
            )
            weight = F.expr("least(weight * coalesce(scale, 0), 1e100)")
            cells = (
                lookup(cells, scales, [key]).withColumn("weight", weight).drop("scale")
            )
        cells = materialize(cells)
        relative_change = F.try_divide(
            F.sum(F.abs(rate - F.col("before")) * F.col("tokens")),
            F.sum(rate * F.col("tokens")),
        )
        if (cells.select(relative_change).first()[0] or 0) < tolerance:
            break
    else:
        log.warning(
            "the mixture was still moving after %d sweeps; its margins may contradict each other",
            max_iter,
        )
    return cells.select(*margins, F.round(rate, 12))
