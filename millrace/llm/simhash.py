"""Near-duplicate document detection using SimHash and pigeonhole blocking.

If fingerprints that differ in at most k bits are split into k + 1 blocks, at least one block must
match. Fingerprints are therefore bucketed by block, and Hamming distances are verified within each
bucket. Buckets too large for one task are split recursively on the bits that vary among their
members. No match is lost, whether the skew comes from chance collisions or from near-duplicates.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from millrace.llm.batches import Columns, add_batch_columns, map_batches
from millrace.llm.components import connected_components
from millrace.llm.identity import document_key, select_documents_by_key
from millrace.operators.aggregates import add_group_aggregates, summarize
from millrace.operators.columns import project, union_by_name
from millrace.workspace import materialize, store_with_metrics

HASH_SEED = 42
_BUCKET_KEYS = ["mask", "bits"]
_SHINGLE_BATCH_SIZE = 1 << 16
_DISTANCE_BATCH_SIZE = 1 << 18


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Each bit is set if it is set in more than half of the shingles' XXH64 hashes, counting
    duplicates. Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a
    single shingle, and a text with no words returns 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hash_iter = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    for offset in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        hashes = np.fromiter(
            hash_iter, np.uint64, min(_SHINGLE_BATCH_SIZE, n_shingles - offset)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the group's ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. ``key`` distinguishes rows with the same id, and ``leader`` is the key of the group's
    representative document. ``bucket_size`` caps the number of fingerprints compared pairwise in
    one bucket and does not affect the result.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated, repeated rows count as duplicates, extra columns are ignored, and empty input
    returns no rows.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        return [
            [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()]
        ]

    keyed = project(docs, "text", key=document_key())
    fingerprinted = materialize(
        add_batch_columns(keyed, compute_fingerprints, "fingerprint long").drop("text")
    )
    # Deduplicate identical fingerprints. Null ids sort last when choosing the representative.
    distinct = summarize(
        fingerprinted, ["fingerprint"], first="min(struct(isnull(key.id) AS last, key))"
    )
    distinct = materialize(distinct)
    roots = connected_components(
        find_hamming_edges(distinct, max_distance, bucket_size)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = project(
        with_roots, "fingerprint", "first", root="coalesce(root, fingerprint)"
    )
    with_leaders = add_group_aggregates(with_roots, ["root"], leader="min(first).key")
    grouped = fingerprinted.join(
        with_leaders.select("fingerprint", "leader"), "fingerprint"
    )
    return grouped.selectExpr(
        "key.id AS doc_id", "fingerprint", "leader.id AS component_id", "key", "leader"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return select_documents_by_key(docs, project(groups, key="leader").distinct())


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError("bucket_size must be at least 2 to the power of max_distance")
    pending = project(fingerprints, "fingerprint", varying="-1L")
    edge_dfs = []
    while True:
        members = _assign_buckets(pending, max_distance + 1)
        # Deduplicate, since two oversized buckets can produce the same sub-bucket.
        members = materialize(members.distinct()) if edge_dfs else members
        varying_expr = "bit_or(fingerprint) ^ bit_and(fingerprint)"
        bucket_stats = summarize(
            members, _BUCKET_KEYS, size="count(*)", varying=varying_expr
        )
        oversized, metrics = store_with_metrics(
            bucket_stats.where(f"size > {bucket_size}"), n="count(*)"
        )
        members = members.join(oversized, _BUCKET_KEYS, "left")
        edge_dfs.append(_verify(members.where("size IS NULL"), max_distance))
        if not metrics["n"]:
            return union_by_name(*edge_dfs)
        pending = members.where("size IS NOT NULL")


def _assign_buckets(fingerprints: DataFrame, n_blocks: int) -> DataFrame:
    """Assign one bucket per block, distributing the ``varying`` bits round-robin across blocks.

    Members of a bucket match on every bit of its mask.
    """

    def compute_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            remaining_bits = batch["varying"].to_numpy().copy()
            masks = np.tile(~remaining_bits, (n_blocks, 1))
            for i in range(64):
                lowest_bit = remaining_bits & -remaining_bits
                masks[i % n_blocks] |= lowest_bit
                remaining_bits ^= lowest_bit
            yield masks.ravel(), (masks & values).ravel(), np.tile(values, n_blocks)

    schema = "mask long, bits long, fingerprint long"
    return map_batches(
        fingerprints.select("fingerprint", "varying"), compute_bucket_keys, schema
    )


def _verify(members: DataFrame, max_distance: int) -> DataFrame:
    """Emit an edge from each member to the smallest fingerprint connected to it in its bucket.

    This produces fewer edges than members.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            values = batch["members"].values.to_numpy()
            roots = values.copy()
            for indices in _batch_buckets_by_size(batch["members"].offsets.to_numpy()):
                roots[indices] = _label_bucket_components(values[indices], max_distance)
            yield values[values != roots], roots[values != roots]

    buckets = summarize(
        members, _BUCKET_KEYS, members="sort_array(collect_list(fingerprint))"
    )
    return map_batches(
        buckets.where("size(members) > 1").select("members"),
        build_edges,
        "a long, b long",
    )


def _batch_buckets_by_size(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield matrices of member indices for equal-sized buckets, with one row per bucket.

    Sub-buckets are tiny and far outnumber the documents, so they are verified in batches.
    """
    sizes = np.diff(offsets)
    for size in np.unique(sizes).tolist():
        starts = offsets[:-1][sizes == size]
        batch_size = max(_DISTANCE_BATCH_SIZE // size**2, 1)
        for i in range(0, len(starts), batch_size):
            yield starts[i : i + batch_size, None] + np.arange(size)


def _label_bucket_components(buckets: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each fingerprint with the smallest one in its component, per sorted bucket row."""
    bits = buckets.view(np.uint64)
    size = buckets.shape[1]
    close_pairs = np.flatnonzero(
        np.bitwise_count(bits[:, :, None] ^ bits[:, None, :]) <= max_distance
    )
    left = close_pairs // size
    right = left - left % size + close_pairs % size
    labels = np.arange(buckets.size)
    while not np.array_equal(labels[left], labels[right]):
        np.minimum.at(labels, labels[left], labels[right])
        labels = labels[labels]
    return buckets.ravel()[labels].reshape(buckets.shape)
