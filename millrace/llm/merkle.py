"""Merkle manifest of a dataset: a root hash that commits to every row, with inclusion proofs.

Each group of rows has its own tree, and a top-level tree (``crown``) combines their subroots. Trees
are stored as blocks, which are aligned subtrees in the layout of :mod:`millrace.llm.subtrees`. The
block roots of one tier are the leaves of the next. No task holds more than one block, regardless of
group size.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.expressions import Expression, as_column
from millrace.llm.subtrees import Subtree
from millrace.operators.columns import derive, project, schema_of
from millrace.operators.ranking import add_running_sum
from millrace.shipping import ship_package
from millrace.sources import filesystem
from millrace.workspace import materialize, new_run_folder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_MANIFEST_FILENAME = "manifest.json"
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_BLOCK_SCHEMA = "tree string, position long, size long, leaf string, height long, n long, nodes binary"


def leaf_hash(fields: Sequence[Expression] = DOCUMENT_FIELDS) -> Column:
    """Hash a row with SHA-256, encoding fields as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [as_column(field).cast("string") for field in fields]
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256)


def compute_root_from_proof(leaf: Expression, proof: Expression = "proof") -> Column:
    """Recompute the root hash from a leaf and its inclusion proof, without reading the manifest."""
    return F.aggregate(
        as_column(proof),
        as_column(leaf),
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class TreeConfig:
    """Children per node and levels above a block's leaves. Block height does not affect digests."""

    arity: int = 8
    block_height: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.block_height < 1:
            raise ValueError("arity must be at least 2 and block_height at least 1")

    @property
    def block_leaves(self) -> int:
        """Number of leaves in a full block."""
        return self.arity**self.block_height

    def height_for(self, n_leaves: int) -> int:
        """Return the height of a tree with ``n_leaves`` leaves, capped at ``block_height``."""
        return min(
            next(h for h in count() if self.arity**h >= n_leaves), self.block_height
        )


class Manifest:
    """A stored manifest. Its ``root`` is None if the dataset had no rows."""

    def __init__(self, spark: SparkSession, folder: str):
        metadata = filesystem.read_text(spark, f"{folder}/{_MANIFEST_FILENAME}")
        if not metadata:
            raise FileNotFoundError(f"{folder} holds no finished manifest")
        metadata = json.loads(metadata)
        self.folder = folder
        self.root = metadata["root"]
        self.shape = TreeConfig(**metadata["shape"])
        self._spark = spark
        self._tiers = metadata["tiers"]

    @property
    def leaves(self) -> DataFrame:
        """Each row's ``id``, ``group``, ``leaf`` and ``kept`` values, and its tree position."""
        return self._spark.read.parquet(f"{self.folder}/leaves")

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to a subset of :attr:`leaves` (default: all).

        A proof has one step per level up to the root, with the sibling digests ``before`` and
        ``after`` the node. Proofs are propagated top-down through the blocks, so row-level proofs,
        which are larger than most rows, are built last and never shuffled.
        """
        ship_package(self._spark)
        top_tiers, group_tiers = (
            self._read_tiers(subdir) for subdir in ("crown", "trees")
        )
        root_proof = project(
            top_tiers[-1],
            "tree",
            "position",
            subroot="leaf",
            proof=F.array().cast(_PROOF_TYPE),
        )
        subroots = self._spark.read.parquet(f"{self.folder}/subroots")
        subroots = self._descend(top_tiers, root_proof, subroots)
        group_proofs = project(
            subroots, "proof", tree="id", position="0L", subroot="leaf"
        )
        proofs = self._descend(
            group_tiers, group_proofs, self.leaves if leaves is None else leaves
        )
        return proofs.withColumn("root", F.lit(self.root).cast("string"))

    def _read_tiers(self, subdir: str) -> list[DataFrame]:
        reader = self._spark.read.schema(_BLOCK_SCHEMA)
        return [
            reader.parquet(f"{self.folder}/{subdir}/{n}")
            for n in range(self._tiers[subdir])
        ]

    def _descend(
        self, tiers: list[DataFrame], proofs: DataFrame, leaves: DataFrame
    ) -> DataFrame:
        """Propagate proofs from each tier's block roots to its leaves, starting at the top tier."""
        targets_by_tier = [
            leaves,
            *(tier.select("tree", "position") for tier in tiers[:-1]),
        ]
        for tier, targets in zip(reversed(tiers), reversed(targets_by_tier)):
            proofs = _attach_proofs(
                targets, tier.join(proofs, ["tree", "position"]), self.shape
            )
        return proofs


def build_manifest(
    df: DataFrame,
    folder: str | None = None,
    fields: Sequence[Expression] = DOCUMENT_FIELDS,
    group_by: str = "lang",
    order_by: str = "doc_id",
    shape: TreeConfig = TreeConfig(),
    kept: Expression = "true",
) -> Manifest:
    """Hash ``fields`` of every row and write the manifest to ``folder``.

    ``folder`` must be new and defaults to a run folder in shared storage. Leaves are sorted by
    ``order_by`` within each ``group_by`` group, and groups are sorted bytewise, both ascending with
    nulls first. Ties are broken by leaf digest. Every row becomes a leaf, including duplicates.
    Nulls and empty strings hash differently, texts are never truncated, and unreferenced columns
    are ignored. ``kept`` is stored with each leaf but is not hashed. Empty input produces no leaves
    and no root.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = folder or new_run_folder(spark, "manifest")
    leaves = project(df, id=order_by, group=group_by, leaf=leaf_hash(fields), kept=kept)
    # Build a non-null key that preserves the sort order of the groups.
    leaves = derive(leaves, tree="coalesce(concat(':', string(`group`)), '')")
    group_tiers = _build_tiers(
        _store_indexed_leaves(leaves, f"{folder}/leaves"), f"{folder}/trees", shape
    )
    subroots = project(group_tiers[-1], "leaf", id="tree", tree="''")
    top_tiers = _build_tiers(
        _store_indexed_leaves(subroots, f"{folder}/subroots"), f"{folder}/crown", shape
    )
    metadata = {
        "root": top_tiers[-1].agg(F.max("leaf")).first()[0],
        "shape": asdict(shape),
        "tiers": {"trees": len(group_tiers), "crown": len(top_tiers)},
    }
    filesystem.write_text(spark, f"{folder}/{_MANIFEST_FILENAME}", json.dumps(metadata))
    return Manifest(spark, folder)


def _store_indexed_leaves(leaves: DataFrame, path: str) -> DataFrame:
    """Write each leaf with its ``position`` in its tree and that tree's ``size``."""
    # The last sort key is a tiebreaker, so that even identical rows can span multiple ranges.
    hashed = materialize(leaves.withColumn("copy", F.monotonically_increasing_id()))
    indexed = add_running_sum(hashed, ["tree"], ["id", "leaf", "copy"], "1L", "n")
    return _save(
        project(indexed, *leaves.columns, position="n - 1", size="n_total"), path
    )


def _build_tiers(
    leaves: DataFrame, folder: str, shape: TreeConfig, tier_index: int = 0
) -> list[DataFrame]:
    """Recursively build and write tiers of blocks until each tree has a single root block."""

    def build_block(block: pa.Table) -> pa.Table:
        tree, position, size = (
            block[name][0].as_py() for name in ("tree", "block", "size")
        )
        digests = block.sort_by("position")["leaf"].to_pylist()
        subtree = Subtree.over(digests, shape.arity, shape.height_for(size))
        leaf_fields = {
            "tree": tree,
            "position": position,
            "size": -(-size // shape.block_leaves),
        }
        block_fields = {
            "height": subtree.height,
            "n": subtree.n_leaves,
            "nodes": subtree.nodes.tobytes(),
        }
        return pa.Table.from_pylist(
            [{**leaf_fields, "leaf": subtree.root, **block_fields}]
        )

    blocks = _group_by_block(leaves.select("tree", "position", "size", "leaf"), shape)
    tier = _save(
        blocks.applyInArrow(build_block, _BLOCK_SCHEMA), f"{folder}/{tier_index}"
    )
    if tier.where("size > 1").isEmpty():
        return [tier]
    return [tier, *_build_tiers(tier, folder, shape, tier_index + 1)]


def _attach_proofs(
    leaves: DataFrame, blocks: DataFrame, shape: TreeConfig
) -> DataFrame:
    """Add the block's ``subroot`` and ``proof`` to each leaf, prepending its in-block steps."""

    def build_proofs(targets: pa.Table, block_table: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        subtree = Subtree.stored(
            block["nodes"], shape.arity, block["height"], block["n"]
        )
        proofs = subtree.proofs(
            targets["position"].to_numpy() % shape.block_leaves, block["proof"]
        )
        subroots = pa.repeat(block["subroot"], len(targets))
        targets = targets.drop_columns("block")
        return targets.append_column("subroot", subroots).append_column("proof", proofs)

    schema = StructType(
        [*leaves.schema, *schema_of(f"subroot string, proof {_PROOF_TYPE}")]
    )
    keyed_blocks = project(
        blocks, "tree", "height", "n", "nodes", "subroot", "proof", block="position"
    )
    cogrouped = _group_by_block(leaves, shape).cogroup(
        keyed_blocks.groupBy("tree", "block")
    )
    return cogrouped.applyInArrow(build_proofs, schema)


def _group_by_block(leaves: DataFrame, shape: TreeConfig):
    return derive(leaves, block=f"position DIV {shape.block_leaves}").groupBy(
        "tree", "block"
    )


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
