"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

1. Documents with identical shingle sets are collapsed into one equivalence class, so exact duplicates add no more work.
2. Classes are assigned to LSH buckets, one for each pair of a left and a right half-key.
3. Each bucket member is compared with the bucket's centre on full shingle sets, unless the two are already connected.
   The edges are contracted into connected components, which resolves every bucket that lies within one component.
4. Members of unresolved buckets may still match each other. A lossless prefix filter on their rarest shingles generates
   candidate pairs. Only those are compared, and the resulting edges are contracted in turn.

No bucket is capped, expanded into all its pairs, or collected in a single task. Step 3 needs at most one comparison per
class and table. Step 4 is exact, so its cost grows with the number of near-threshold pairs not resolved by a centre.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.llm.columns import limit_arrow_batch_size
from eventspans.llm.minhash import PARITY_WORDS, Banding, alike, shingles, sketch
from eventspans.operators.graphs import label_components
from eventspans.operators.keys import lookup
from eventspans.scratch import materialize

_MAX_BROADCAST_IDS = 2_000_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    banding: Banding = Banding(),
) -> DataFrame:
    """For each row of `docs` (`doc_id`, `text`), return `doc_id`, `n_shingles`, `component_id` and `kept`.

    Text is split on ASCII whitespace, and A-Z are lower-cased. A document's shingles are its distinct sequences of
    `shingle_words` consecutive words, or the whole text if it is shorter. Two documents match if their Jaccard
    similarity is at least `percent`%. There are no false positives, and the false negative rate is bounded by
    `banding.miss_probability`. `component_id` is the smallest id in the connected component; that document is `kept`.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing; they are kept and have
    no component. Rows with the same id are treated as duplicates of one document. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sketches = docs.select(
        "doc_id", sketch("text", shingle_words, banding).alias("sketch")
    )
    sketches = materialize(sketches.select("doc_id", "sketch.*"))
    classes = materialize(
        sketches.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "size", "halves")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    members = materialize(_bucket_members(classes))
    texts = docs.selectExpr("doc_id AS id", "text")
    texts = materialize(
        texts.join(
            _broadcast_if_small(members.select("id").distinct()), "id", "left_semi"
        ).distinct()
    )
    verify = partial(_verify_pairs, shingle_words=shingle_words, percent=percent)

    size_filter = (
        f"100 * least(size, centre.size) >= {percent} * greatest(size, centre.size)"
    )
    centre_pairs = members.filter(f"id <> centre.id AND {size_filter}").selectExpr(
        "id", "centre.id AS other", "centre"
    )
    nodes = _cluster_by_centres(
        texts.select("id").distinct(), centre_pairs, partial(verify, texts=texts)
    )

    unresolved = materialize(texts.join(_find_unresolved_classes(members, nodes), "id"))
    if not unresolved.isEmpty():
        edges = verify(
            find_candidate_pairs(unresolved, shingle_words, percent), unresolved
        )
        nodes = materialize(label_components(nodes, edges))

    components = lookup(
        nodes, nodes.groupBy("node").agg(F.min("id").alias("smallest")), ["node"]
    )
    by_digest = classes.join(components, "id", "left").selectExpr(
        "digest", "coalesce(smallest, id) AS smallest"
    )
    return (
        lookup(sketches, by_digest, ["digest"])
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(smallest < doc_id, smallest, doc_id) AS component_id",
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    banding: Banding = Banding(),
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates` with all their columns, deduplicated on non-null `doc_id`."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, shingle_words, percent, banding)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
        .filter("NOT kept OR repeats > 1")
    )
    unique_docs = docs.join(
        _broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_docs = docs.join(
        _broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"])).to(docs.schema)


def find_candidate_pairs(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the pairs (`id`, `other`) from `texts` (`id`, `node`, `text`) that may connect different nodes (`a`, `b`).

    Applies prefix and positional filtering (Xiao et al., 2008) with shingles sorted by ascending frequency. The overlap
    of two sets is bounded by the shingles either has left at their first shared one, which gives the maximum size of a
    match at that position: the entry's `reach`. A heavily edited duplicate exhausts its prefix before any frequent
    shingle. Remaining pairs are pruned within the join if the Hamming distance of their parity bitmaps is too large.
    """
    shingle_sets = materialize(
        texts.select("id", "node", shingles("text", shingle_words).alias("own"))
    )
    postings = shingle_sets.selectExpr("id", "node", "explode(own.hashes) AS shingle")
    cross_node_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.expr("min(node) <> max(node) AS crosses"))
        .filter("crosses")
    )
    prefix_index = materialize(
        lookup(postings, cross_node_shingles, ["shingle"], "inner")
        .groupBy("id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS rarest"
            ),
            F.count("*").alias("n"),
        )
        .join(
            shingle_sets.selectExpr(
                "id", "node", "bigint(size(own.hashes)) AS size", "own.parity"
            ),
            "id",
        )
        .filter(f"100 * n >= {percent} * size")
        .selectExpr(
            "*",
            f"posexplode(slice(rarest, 1, int(n + 1 - ({percent} * size + 99) DIV 100))) AS (at, shingle)",
        )
        .withColumn("reach", F.expr(f"(n - at) * {100 + percent} DIV {percent} - size"))
        .select("shingle", "id", "node", "size", "reach", "parity")
    )
    # Every cross-node pair has an entry outside the shingle's largest node, so only those entries probe the index.
    node_counts = prefix_index.groupBy("shingle", "node").count()
    largest_nodes = node_counts.groupBy("shingle").agg(
        F.expr("max((count, node)).node AS top")
    )
    # Consecutive joins on the same key would share a shuffle, preventing Spark from splitting skewed partitions.
    probes = materialize(
        lookup(prefix_index, largest_nodes, ["shingle"], "inner").filter("node <> top")
    )
    # Find each probe's compatible set sizes first, so that it is never joined to entries of any other size.
    other_entries = prefix_index.toDF(
        "shingle", "other", "b", "other_size", "other_reach", "other_parity"
    )
    size_bounds = other_entries.groupBy("shingle", "other_size").agg(
        F.max("other_reach").alias("best_reach")
    )
    probes_by_size = lookup(probes, size_bounds, ["shingle"], "inner").filter(
        "other_size <= reach AND size <= best_reach"
    )
    hamming_distance = " + ".join(
        f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_WORDS)
    )
    return (
        lookup(probes_by_size, other_entries, ["shingle", "other_size"], "inner")
        .filter("size <= other_reach AND (b = top OR node < b)")
        .filter(
            f"{100 + percent} * ({hamming_distance}) <= {100 - percent} * (size + other_size)"
        )
        .selectExpr("id", "other", "node AS a", "b")
        .distinct()
    )


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Materialize `ids` and add a broadcast hint if the row count is small enough, to avoid shuffling the texts."""
    ids = materialize(ids)
    return F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids


def _bucket_members(classes: DataFrame) -> DataFrame:
    """Return one row per class and `centre` of its non-singleton buckets, with the largest bucket's size as `members`.

    A half-key unique to one class cannot be part of a shared table key, so it is dropped before pairing. The rest are
    identified by a checksum of their class ids, which deduplicates tables with identical buckets. The centre is the
    member with the most frequent half-keys, which tends to be the original in a group of edited copies.
    """
    half_keys = classes.selectExpr("id", "size", "copies", "explode(halves) AS half")
    shared_half_keys = (
        half_keys.groupBy("half")
        .agg(F.count("*").alias("holders"), F.expr("bit_xor(xxhash64(id)) AS checksum"))
        .filter("holders > 1")
    )
    keyed_classes = materialize(
        lookup(half_keys, shared_half_keys, ["half"], "inner")
        .groupBy("id", "size", "copies")
        .agg(
            F.sum("holders").alias("popularity"),
            F.expr("collect_set(checksum) FILTER (WHERE half & 1 = 0) AS lefts"),
            F.expr("collect_set(checksum) FILTER (WHERE half & 1 = 1) AS rights"),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )
    bucket_expr = "explode(flatten(transform(lefts, l -> transform(rights, r -> xxhash64(l, r)))))"
    bucketed = keyed_classes.selectExpr(
        "id",
        "size",
        "(popularity, copies, size, id) AS rank",
        f"{bucket_expr} AS bucket",
    )
    centres = bucketed.groupBy("bucket").agg(
        F.max("rank").alias("centre"), F.count("*").alias("members")
    )
    memberships = lookup(
        bucketed.drop("rank"), centres.filter("members > 1"), ["bucket"], "inner"
    )
    return memberships.groupBy("id", "size", "centre").agg(
        F.max("members").alias("members")
    )


def _cluster_by_centres(
    ids: DataFrame, centre_pairs: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign the same `node` to all ids connected by verified `centre_pairs`, so they need no pairwise comparison.

    Each class is first compared only with its top-ranked centre and merged into it on a match. In a group of
    duplicates, this puts both sides of most remaining pairs in one node, which avoids shuffling their texts again.
    """
    best_pairs = centre_pairs.groupBy("id").agg(F.expr("max(centre).id AS other"))
    nodes = materialize(
        ids.join(verify(best_pairs).distinct(), "id", "left").selectExpr(
            "id", "nvl(other, id) AS node"
        )
    )
    remaining_pairs = centre_pairs.select("id", "other").join(
        best_pairs, ["id", "other"], "left_anti"
    )
    node_pairs = lookup(
        lookup(remaining_pairs, nodes.toDF("id", "a"), ["id"]),
        nodes.toDF("other", "b"),
        ["other"],
    )
    merged_centres = nodes.toDF("a", "b").join(
        nodes.selectExpr("node AS a").distinct(), "a", "left_semi"
    )
    edges = (
        verify(materialize(node_pairs.filter("a <> b")))
        .select("a", "b")
        .union(merged_centres)
    )
    return materialize(label_components(nodes, edges))


def _find_unresolved_classes(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the classes (`id`, `node`) assigned to centres whose buckets span multiple nodes.

    A class has the same centre in many tables, so a centre's buckets are evaluated together. Buckets of size two are
    skipped because their only pair has already been compared.
    """
    memberships = members.filter("members > 2").selectExpr("id", "centre.id AS centre")
    member_nodes = lookup(memberships, nodes, ["id"])
    unresolved_centres = (
        member_nodes.groupBy("centre")
        .agg(F.expr("min(node) <> max(node) AS mixed"))
        .filter("mixed")
    )
    return (
        lookup(member_nodes, unresolved_centres, ["centre"], "left_semi")
        .select("id", "node")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the `pairs` (`id`, `other`) whose exact Jaccard similarity is at least `percent`%."""
    texts = texts.select("id", "text")
    text_pairs = lookup(
        lookup(pairs, texts, ["id"], "inner"),
        texts.toDF("other", "other_text"),
        ["other"],
        "inner",
    )
    return text_pairs.filter(
        alike("text", "other_text", shingle_words, percent)
    ).select(*pairs.columns)
