"""A block of a Merkle tree, stored in van Emde Boas layout (Prokop, 1999).

The tree is split at half its height. The top subtree is stored first, followed by each bottom subtree, all laid out
recursively. The layout is cache-oblivious: a path touches few cache lines or pages, whatever their size. A node's
offset is computed from its depth and index, so a block stores only digests.
"""

import hashlib
from typing import NamedTuple, Self

import numpy as np

DIGEST_BYTES = 32


def node_offsets(
    fanout: int, levels: int, depth: int, indexes: np.ndarray
) -> np.ndarray:
    """Return the storage offsets of the nodes at `depth` with left-to-right `indexes`, in a tree of `levels` levels."""
    if levels == 1:
        return np.zeros_like(indexes)
    top_levels = levels // 2
    bottom_levels = levels - levels // 2
    if depth < top_levels:
        return node_offsets(fanout, top_levels, depth, indexes)
    subtree, local_indexes = np.divmod(indexes, fanout ** (depth - top_levels))
    return (
        _node_count(fanout, top_levels)
        + subtree * _node_count(fanout, bottom_levels)
        + node_offsets(fanout, bottom_levels, depth - top_levels, local_indexes)
    )


class Block(NamedTuple):
    """A subtree of the given `height` with its first `width` leaves populated. `nodes` ends at the last leaf."""

    fanout: int
    height: int
    width: int
    nodes: bytes

    @classmethod
    def build(cls, leaves: list[str], fanout: int, height: int) -> Self:
        """Build a block by hashing bottom-up in place.

        A parent is the SHA-256 of its children's concatenated hex digests, even if it has only one child.
        """
        leaf_offsets = node_offsets(fanout, height + 1, height, np.arange(len(leaves)))
        block = cls(
            fanout,
            height,
            len(leaves),
            bytearray(DIGEST_BYTES * int(leaf_offsets[-1] + 1)),
        )
        block._store(height, leaves)
        for depth in range(height, 0, -1):
            block._store(
                depth - 1,
                [
                    hashlib.sha256(children.encode()).hexdigest()
                    for children in block.runs(depth)
                ],
            )
        return block._replace(nodes=bytes(block.nodes))

    @property
    def root(self) -> str:
        return self.nodes[:DIGEST_BYTES].hex()

    def runs(self, depth: int) -> list[str]:
        """Return the concatenated hex digests of each parent's children at `depth`."""
        level_hex = self._digests()[self._places(depth)].tobytes().hex()
        run_length = 2 * DIGEST_BYTES * self.fanout
        return [
            level_hex[start : start + run_length]
            for start in range(0, len(level_hex), run_length)
        ]

    def _store(self, depth: int, digests: list[str]) -> None:
        level_bytes = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8)
        self._digests()[self._places(depth)] = level_bytes.reshape(-1, DIGEST_BYTES)

    def _digests(self) -> np.ndarray:
        return np.frombuffer(self.nodes, np.uint8).reshape(-1, DIGEST_BYTES)

    def _places(self, depth: int) -> np.ndarray:
        num_nodes = -(-self.width // self.fanout ** (self.height - depth))
        return node_offsets(self.fanout, self.height + 1, depth, np.arange(num_nodes))


def _node_count(fanout: int, levels: int) -> int:
    return (fanout**levels - 1) // (fanout - 1)
