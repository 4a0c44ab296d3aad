"""Merkle subtrees stored in van Emde Boas layout.

The tree is split at half its height. The upper half is stored first, followed by each lower
subtree, and each part is laid out recursively. A path and its siblings therefore span few pages
regardless of page size, and a node's address can be computed from its level and position.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

from millrace.llm.batches import build_struct_list_array

_DIGEST_DTYPE = np.dtype("V32")
_HEX_DIGEST_LENGTH = 2 * _DIGEST_DTYPE.itemsize


def tree_size(arity: int, levels: int) -> int:
    """Return the number of nodes in a full tree."""
    return (arity**levels - 1) // (arity - 1)


def node_index(
    arity: int, levels: int, depth: int, positions: np.ndarray
) -> np.ndarray:
    """Map node positions at the given depth of a full tree to their storage indices."""
    if levels == 1:
        return np.zeros_like(positions)
    upper_levels = levels // 2
    if depth < upper_levels:
        return node_index(arity, upper_levels, depth, positions)
    subtree, local_positions = np.divmod(positions, arity ** (depth - upper_levels))
    start = tree_size(arity, upper_levels) + subtree * tree_size(
        arity, levels - upper_levels
    )
    return start + node_index(
        arity, levels - upper_levels, depth - upper_levels, local_positions
    )


@dataclass(frozen=True)
class Subtree:
    """A Merkle subtree with ``n_leaves`` leaves and ``height`` levels above them.

    Each parent is the SHA-256 of its children's concatenated hex digests, even if it has only one
    child. Missing nodes in a partially filled tree are stored as zeros.
    """

    arity: int
    height: int
    n_leaves: int
    nodes: np.ndarray

    @classmethod
    def over(cls, leaves: list[str], arity: int, height: int) -> "Subtree":
        """Build a subtree from leaf digests, filling each level in place."""
        tree = cls(
            arity,
            height,
            len(leaves),
            np.zeros(tree_size(arity, height + 1), _DIGEST_DTYPE),
        )
        tree._write(0, bytes.fromhex("".join(leaves)))
        for level in range(height):
            hex_digests, group_length = (
                tree._read(level, np.arange(tree._width(level))).encode(),
                arity * _HEX_DIGEST_LENGTH,
            )
            parents = (
                sha256(hex_digests[i : i + group_length]).digest()
                for i in range(0, len(hex_digests), group_length)
            )
            tree._write(level + 1, b"".join(parents))
        return tree

    @classmethod
    def stored(
        cls, content: bytes, arity: int, height: int, n_leaves: int
    ) -> "Subtree":
        """Deserialize a subtree from the raw bytes of its ``nodes`` array."""
        return cls(arity, height, n_leaves, np.frombuffer(content, _DIGEST_DTYPE))

    @property
    def root(self) -> str:
        """The root digest as a hex string."""
        return self._read(self.height, np.arange(1))

    def proofs(
        self, leaf_indices: np.ndarray, upper_proof: list[dict[str, str]]
    ) -> pa.Array:
        """Build an inclusion proof for each of the given leaves.

        A proof lists the ``before`` and ``after`` siblings per level, followed by ``upper_proof``.
        """
        steps = [(step["before"], step["after"]) for step in upper_proof]
        paths = np.empty((len(leaf_indices), self.height + len(upper_proof)), np.int64)
        paths[:, self.height :] = np.arange(len(upper_proof))
        for level in range(self.height):
            ancestors, ancestor_indices = np.unique(
                leaf_indices // self.arity**level, return_inverse=True
            )
            paths[:, level] = len(steps) + ancestor_indices
            steps += self._siblings(level, ancestors)
        before, after = (
            pa.array([step[side] for step in steps], pa.string()).take(paths.ravel())
            for side in (0, 1)
        )
        offsets = np.arange(len(leaf_indices) + 1) * paths.shape[1]
        return build_struct_list_array(offsets, before=before, after=after)

    def _siblings(self, level: int, positions: np.ndarray) -> list[tuple[str, str]]:
        """Return each node's left and right sibling digests, reading only its sibling group."""
        parents, group_indices = np.unique(positions // self.arity, return_inverse=True)
        children = (parents[:, None] * self.arity + np.arange(self.arity)).ravel()
        hex_digests = self._read(level, children[children < self._width(level)])
        group_length = self.arity * _HEX_DIGEST_LENGTH
        starts = group_indices * group_length
        offsets = zip(
            starts.tolist(),
            (starts + positions % self.arity * _HEX_DIGEST_LENGTH).tolist(),
        )
        return [
            (
                hex_digests[start:node_start],
                hex_digests[node_start + _HEX_DIGEST_LENGTH : start + group_length],
            )
            for start, node_start in offsets
        ]

    def _width(self, level: int) -> int:
        return -(-self.n_leaves // self.arity**level)

    def _read(self, level: int, positions: np.ndarray) -> str:
        return self.nodes[self._address(level, positions)].tobytes().hex()

    def _write(self, level: int, digests: bytes) -> None:
        indices = self._address(level, np.arange(self._width(level)))
        self.nodes[indices] = np.frombuffer(digests, _DIGEST_DTYPE)

    def _address(self, level: int, positions: np.ndarray) -> np.ndarray:
        return node_index(self.arity, self.height + 1, self.height - level, positions)
