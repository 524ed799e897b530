"""Merkle manifest: a root hash that commits to an entire dataset, with a compact inclusion proof for each row.

Each source has a Merkle tree over its rows, and a root tree combines the source roots. Trees are stored as blocks:
aligned subtrees of bounded size in van Emde Boas layout. The block roots of one tier are the leaves of the next.
This distributes tree building and proof generation for sources of any size; only the root is returned to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventspans.llm.columns import null_safe_key
from eventspans.llm.veb_tree import DIGEST_BYTES, Block
from eventspans.operators.keys import lookup, running_total
from eventspans.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 2 * DIGEST_BYTES
# Key of the tree that combines the source roots. It cannot collide with a source key.
_ROOT_TREE_KEY = "*"
_TABLES = ("leaves", "sources", "blocks")
_POSITION_FIELDS = {"tree": pa.string(), "position": pa.int64()}
_BLOCK_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {
        "height": pa.int32(),
        "width": pa.int32(),
        "nodes": pa.binary(),
        "digest": pa.string(),
    }
)
_PROOF_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
_RUN_SCHEMA = pa.schema(
    {
        "tree": pa.string(),
        "run": pa.int64(),
        "siblings": pa.string(),
        "above": _PROOF_TYPE,
    }
)


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle `root` (None for an empty dataset) and the tables used to generate proofs.

    leaves: each row's `doc_id`, `digest` and `position` in its source's `tree`.
    sources: each source's `tree`, root `digest` and `position` among the sources.
    blocks: the `nodes` of all trees, by `tier` and `position` within that tier.
    """

    root: str | None
    fields: Sequence[str]
    fanout: int
    block_height: int
    leaves: DataFrame
    sources: DataFrame
    blocks: DataFrame

    def write(self, folder: str) -> None:
        """Write the manifest to a new `folder`. The summary is written last so that a partial write cannot be read."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        summary = [(self.root, list(self.fields), self.fanout, self.block_height)]
        schema = "root string, fields array<string>, fanout int, block_height int"
        self.leaves.sparkSession.createDataFrame(summary, schema).write.parquet(
            f"{folder}/summary"
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        summary = spark.read.parquet(f"{folder}/summary").first().asDict()
        return cls(
            **summary,
            **{name: spark.read.parquet(f"{folder}/{name}") for name in _TABLES},
        )


def row_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of the untruncated `fields`, each encoded as "<byte length>:<text>", or "-" if null."""
    string_cols = (F.col(field).cast("string") for field in fields)
    encoded_cols = (
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in string_cols
    )
    return F.sha2(F.concat(*encoded_cols), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fanout: int = 16,
    block_height: int = 3,
) -> Manifest:
    """Build a Merkle manifest over the `fields` of all rows. Text of any length is read once and never shuffled.

    Other columns are ignored. Each source's leaves are sorted by `doc_id` (nulls first), then by digest, and each
    duplicate row gets its own leaf. Runs of `fanout` sibling nodes are hashed into parents until one root remains.
    Source roots are combined the same way, sorted bytewise by source (nulls first). `block_height` controls the size
    of a task's unit of work and does not affect any digest.
    """
    if fanout < 2 or block_height < 1:
        raise ValueError(
            "the fanout must be at least 2, and the block height at least 1"
        )
    leaves = _with_positions(
        materialize(_build_leaf_entries(docs, fields)), ["tree"], ["doc_id", "digest"]
    )
    source_blocks, subroots = _build_trees(leaves, fanout, block_height)
    sources = _with_positions(
        subroots.withColumn("top", F.lit(_ROOT_TREE_KEY)), ["top"], ["tree"]
    )
    root_blocks, roots = _build_trees(
        sources.selectExpr("top AS tree", "position", "digest"), fanout, block_height
    )
    root = roots.select(F.max("digest")).first()[0]
    return Manifest(
        root,
        tuple(fields),
        fanout,
        block_height,
        leaves,
        sources.drop("top"),
        source_blocks.union(root_blocks),
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row of `docs`, which may be any subset of a dataset, against the leaf with its source and `doc_id`.

    Returns `doc_id`, the committed `leaf`, `subroot` and `root`, and the leaf's `proof`: the sibling digests `before`
    and `after` the path at each level, bottom-up. `folded_root` is recomputed from the row's own digest and that proof,
    and the row is `verified` if it equals the root. If several leaves share an id, one with a matching digest is used,
    falling back to the first. A row with no leaf is unverified and has no proof. Only blocks on the rows' paths are
    decoded.
    """
    entries = materialize(_build_leaf_entries(docs, manifest.fields))
    # Equal digests imply the same source and id only if those columns are among the hashed fields.
    join_keys = [
        "digest",
        *(
            key
            for key, field in [("tree", "source"), ("id", "doc_id")]
            if field not in manifest.fields
        ),
    ]
    id_key = null_safe_key(F.col("doc_id")).alias("id")
    first_by_digest = (
        manifest.leaves.select("*", id_key)
        .groupBy(*join_keys)
        .agg(F.min("position").alias("equal"))
    )
    first_by_id = manifest.leaves.groupBy("tree", id_key).agg(
        F.min("position").alias("first")
    )
    candidates = lookup(
        lookup(entries.select("*", id_key), first_by_digest, join_keys),
        first_by_id,
        ["tree", "id"],
    )
    resolved = candidates.selectExpr(
        "doc_id", "digest", "tree", "coalesce(equal, first) AS position"
    )
    resolved = lookup(
        resolved,
        manifest.leaves.selectExpr("tree", "position", "digest AS leaf"),
        ["tree", "position"],
    )
    resolved = materialize(
        lookup(
            resolved, manifest.sources.selectExpr("tree", "digest AS subroot"), ["tree"]
        )
    )

    sources = manifest.sources.join(
        resolved.select("tree").distinct(), "tree", "left_semi"
    )
    root_entries = sources.select(
        F.col("tree").alias("source"), F.lit(_ROOT_TREE_KEY).alias("tree"), "position"
    )
    is_root_tree = F.col("tree") == _ROOT_TREE_KEY
    source_proofs = _with_proofs(
        root_entries, manifest.blocks.where(is_root_tree), manifest
    ).selectExpr("source AS tree", "proof")
    root = F.lit(manifest.root).cast("string")
    computed_root = compute_root_from_proof("digest", "proof")
    return (
        _with_proofs(
            resolved, manifest.blocks.where(~is_root_tree), manifest, source_proofs
        )
        .select(
            "doc_id",
            "leaf",
            "subroot",
            root.alias("root"),
            "proof",
            computed_root.alias("folded_root"),
        )
        .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
    )


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each `source` and `doc_id` that differs between two datasets, with `change`: added, removed or altered.

    Unlike inclusion proofs, this detects deleted rows. It needs no document text and skips sources whose subroots
    match. Sources and ids are compared null-safely, and a change in a row's duplicate count is reported as altered.
    """
    if (list(old.fields), old.fanout) != (list(new.fields), new.fanout):
        raise ValueError("the manifests must have the same fields and fanout")
    unchanged_sources = old.sources.join(
        new.sources, ["tree", "digest"], "left_semi"
    ).select("tree")
    leaves = old.leaves.withColumn("is_new", F.lit(False)).unionByName(
        new.leaves.withColumn("is_new", F.lit(True))
    )
    change_expr = "CASE WHEN sum(before) = 0 THEN 'added' WHEN sum(after) = 0 THEN 'removed' ELSE 'altered' END AS change"
    return (
        lookup(leaves, unchanged_sources, ["tree"], "left_anti")
        .groupBy("tree", "doc_id", "digest")
        .agg(
            F.expr("count_if(NOT is_new) AS before"),
            F.expr("count_if(is_new) AS after"),
        )
        .groupBy("tree", "doc_id")
        .agg(F.expr(change_expr), F.expr("bool_or(before <> after) AS differs"))
        .where("differs")
        .selectExpr("substr(nullif(tree, ''), 2) AS source", "doc_id", "change")
    )


def compute_root_from_proof(digest: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a row's `digest` and `proof`. Checking the result requires only the published root."""
    return F.aggregate(
        proof,
        digest,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all sibling digests in `proof`, concatenated level by level from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _build_leaf_entries(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.select(
        null_safe_key(F.col("source")).alias("tree"),
        "doc_id",
        row_digest(fields).alias("digest"),
    )


def _with_positions(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Add a zero-based `position` within `keys`. Duplicates are counted, then exploded across partitions to avoid skew."""
    row_counts = materialize(df.groupBy(*df.columns).count())
    end_offsets = running_total(row_counts, keys, order_by, F.col("count"), "end")
    unique_rows = end_offsets.where("count = 1")
    duplicate_rows = end_offsets.where("count > 1")
    if row_counts.where("count > 1").isEmpty():
        return materialize(unique_rows.selectExpr(*df.columns, "end - 1 AS position"))
    chunks = duplicate_rows.selectExpr(
        "*", "explode(sequence(end - count, end - 1, 4096)) AS start"
    ).repartition("start")
    exploded_rows = chunks.selectExpr(
        *df.columns, "explode(sequence(start, least(start + 4096, end) - 1))"
    )
    return materialize(
        unique_rows.selectExpr(*df.columns, "end - 1 AS position").union(exploded_rows)
    )


def _build_trees(
    nodes: DataFrame, fanout: int, block_height: int
) -> tuple[DataFrame, DataFrame]:
    """Build trees over `nodes` (`tree`, `position`, `digest`) and return all blocks and each `tree`'s root `digest`."""
    block_capacity, tiers = fanout**block_height, []
    max_leaf_count = nodes.selectExpr("coalesce(max(position), 0) + 1").first()[0]
    while not tiers or block_capacity ** len(tiers) < max_leaf_count:
        tree_sizes = nodes.groupBy("tree").agg(F.expr("count(*) AS size"))
        nodes_with_size = lookup(
            nodes.select(*_POSITION_FIELDS, "digest"), tree_sizes, ["tree"]
        )
        by_block = nodes_with_size.withColumn(
            "block", F.expr(f"position DIV {block_capacity}")
        ).groupBy("tree", "block")
        blocks = by_block.applyInArrow(
            lambda table: _build_block(table, fanout, block_height),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        nodes = materialize(blocks.withColumn("tier", F.lit(len(tiers))))
        tiers.append(nodes)
    return reduce(DataFrame.union, tiers), nodes.select("tree", "digest")


def _build_block(table: pa.Table, fanout: int, block_height: int) -> pa.Table:
    """Build one block from its leaves. It has full height unless it is the only block in its tier of the tree."""
    first_row = table.slice(0, 1).to_pylist()[0]
    height = next(
        (
            height
            for height in range(block_height)
            if fanout**height >= first_row["size"]
        ),
        block_height,
    )
    block = Block.build(table.sort_by("position")["digest"].to_pylist(), fanout, height)
    metadata = {
        "tree": first_row["tree"],
        "position": first_row["block"],
        "digest": block.root,
    }
    return pa.Table.from_pylist([metadata | block._asdict()], _BLOCK_SCHEMA)


def _with_proofs(
    entries: DataFrame,
    blocks: DataFrame,
    manifest: Manifest,
    parent_proofs: DataFrame | None = None,
) -> DataFrame:
    """Add the `proof` for each entry's `position` in its `tree`, extended with that tree's proof in `parent_proofs`.

    Proofs propagate top-down through the tiers. Sibling leaves share all but the first proof step, so the shared part
    is shuffled once per sibling run. Proofs are far larger than their source blocks, so Spark must not broadcast them.
    """
    fanout = manifest.fanout
    block_capacity = manifest.fanout**manifest.block_height
    max_tier = blocks.select(F.max("tier")).first()[0] or 0
    offset_expr = f"int(position % {fanout}) * {_DIGEST_HEX_LENGTH}"
    step_expr = f"named_struct('before', left(siblings, {offset_expr}), 'after', substr(siblings, {offset_expr} + {_DIGEST_HEX_LENGTH + 1}))"

    def add_tier_proofs(nodes: DataFrame, tier: int) -> DataFrame:
        block_keys = entries.selectExpr(
            "tree", f"position DIV {block_capacity ** (tier + 1)} AS position"
        ).distinct()
        path_blocks = blocks.where(F.col("tier") == tier).join(
            block_keys, list(_POSITION_FIELDS), "left_semi"
        )
        if tier < max_tier:
            path_blocks = add_tier_proofs(path_blocks, tier + 1)
        elif parent_proofs is not None:
            path_blocks = lookup(
                path_blocks, parent_proofs.hint("merge"), ["tree"], "inner"
            )
        runs = path_blocks.mapInArrow(
            partial(_read_runs, fanout=fanout), from_arrow_schema(_RUN_SCHEMA)
        )
        joined = lookup(
            nodes.withColumn("run", F.expr(f"position DIV {fanout}")),
            runs.hint("merge"),
            ["tree", "run"],
        )
        return joined.selectExpr(
            *nodes.columns,
            f"IF(siblings IS NULL, above, array_prepend(above, {step_expr})) AS proof",
        )

    return add_tier_proofs(entries, 0)


def _read_runs(
    batches: Iterator[pa.RecordBatch], fanout: int
) -> Iterator[pa.RecordBatch]:
    """Yield the digests and parent proof for each run of sibling leaves. A height-0 block's leaf has no parent."""
    for block_row in (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    ):
        block = Block(
            fanout, block_row["height"], block_row["width"], block_row["nodes"]
        )
        proofs = [block_row.get("proof", [])]
        for depth in range(1, block.height):
            proofs = [
                [
                    {"before": run[:start], "after": run[start + _DIGEST_HEX_LENGTH :]},
                    *proof,
                ]
                for run, proof in zip(block.runs(depth), proofs)
                for start in range(0, len(run), _DIGEST_HEX_LENGTH)
            ]
        first_run_index = block_row["position"] * fanout ** max(block.height - 1, 0)
        siblings = block.runs(block.height) if block.height else [None]
        run_indices = range(first_run_index, first_run_index + len(proofs))
        yield pa.record_batch(
            [[block_row["tree"]] * len(run_indices), run_indices, siblings, proofs],
            _RUN_SCHEMA,
        )
