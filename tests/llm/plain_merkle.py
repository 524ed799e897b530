"""Pure-Python reference implementation of a dataset's Merkle tree and inclusion proofs, built level by level."""

import hashlib

from eventspans.llm.manifest import DOCUMENT_FIELDS


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = (row[field] for field in DOCUMENT_FIELDS)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        digest = sha256_hex(left_siblings, digest, right_siblings)
    return digest


def tree(level: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of the nodes in `level` and an inclusion proof for each."""
    proofs, indices = [[] for _ in level], range(len(level))
    while len(level) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % fanout
            proof.append(
                (
                    "".join(level[start:index]),
                    "".join(level[index + 1 : start + fanout]),
                )
            )
        level = [
            sha256_hex(*level[start : start + fanout])
            for start in range(0, len(level), fanout)
        ]
        indices = [index // fanout for index in indices]
    return level[0], proofs


def entries(rows: list[dict], fanout: int = 16) -> list[tuple]:
    """Return a (row, leaf hash, subtree root, root, proof) tuple for each row, in leaf order."""
    rows_by_source = {}
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], hash_leaf(row))
    ):
        rows_by_source.setdefault(row["source"], []).append(row)
    groups = [
        rows_by_source[name]
        for name in sorted(
            rows_by_source, key=lambda name: (name is not None, (name or "").encode())
        )
    ]
    subtrees = [tree([hash_leaf(row) for row in group], fanout) for group in groups]
    root, subroot_proofs = (
        tree([subroot for subroot, _ in subtrees], fanout) if rows else (None, [])
    )
    return [
        (row, hash_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
