"""Near-duplicate detection using b-bit MinHash, verified with exact Jaccard similarity.

Texts that share an LSH band form candidate pairs. Their similarity is estimated from packed
signatures, and pairs that may meet the threshold are connected into candidate groups. Only texts in
those groups are fetched again, and only pairs verified on their full shingle sets become edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.batches import Columns, add_batch_columns, text_or_empty
from millrace.llm.buckets import find_bucket_components
from millrace.llm.identity import document_key, select_documents_by_key
from millrace.llm.signatures import MinHashConfig, hashed_shingles, numbered_shingles
from millrace.operators.aggregates import add_group_aggregates
from millrace.operators.columns import derive, project
from millrace.operators.ranking import first_per_key
from millrace.operators.scopes import KeyFilter
from millrace.workspace import store

# Number of shingles per additional unit of a text's weight in a comparison cell.
_SHINGLES_PER_WEIGHT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts match if their shingle Jaccard similarity reaches ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    hashing: MinHashConfig = MinHashConfig()

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def estimated(self, batch: pa.RecordBatch):
        """Return a predicate that prefilters row pairs by shingle count and MinHash estimate."""
        sizes = batch["n_shingles"].to_numpy()
        min_estimate = self.hashing.lowest_estimate(self.share)
        signatures = (
            batch["signature"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(batch), -1)
        )

        def is_candidate_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            size_ok = self._reached(
                np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            )
            return size_ok & (
                self.hashing.estimate(signatures[a], signatures[b]) >= min_estimate
            )

        return is_candidate_pair

    def confirmed(self, batch: pa.RecordBatch):
        """Return a predicate that verifies candidate row pairs with exact Jaccard similarity."""
        is_candidate_pair = self.estimated(batch)
        shingles = numbered_shingles(batch["text"], self.shingle_words)

        def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
            n_shared = len(np.intersect1d(left, right, assume_unique=True))
            return self._reached(n_shared, len(left) + len(right) - n_shared)

        def verify_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            mask = is_candidate_pair(a, b)
            mask[mask.copy()] = [
                is_similar(shingles[i], shingles[j]) for i, j in zip(a[mask], b[mask])
            ]
            return mask

        return verify_pairs

    @property
    def share(self) -> float:
        """The Jaccard similarity threshold as a fraction."""
        return self.percent / 100

    def _reached(
        self, numerator: np.ndarray | int, denominator: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * numerator >= self.percent * denominator


def add_signatures(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add or replace ``n_shingles``, the packed ``signature`` and the LSH keys in ``bands``."""
    minhash = config.hashing

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        shingles = hashed_shingles(batch["text"], config.shingle_words)
        minima = minhash.minima(shingles)
        return (
            list(map(len, shingles)),
            _to_list_array(minhash.pack(minima)),
            _to_list_array(minhash.bands(minima)),
        )

    return add_batch_columns(
        docs,
        compute_signatures,
        "n_shingles long, signature array<long>, bands array<long>",
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), cell_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the near-duplicate group for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Texts that are null or have no words have no shingles and match nothing. Each text is
    processed in full by a single task. Repeated rows count as duplicates, other columns are
    ignored, and empty input returns no rows. ``key`` distinguishes rows with the same id, and
    ``leader`` is the key of the group's canonical document. ``cell_size`` is the approximate number
    of texts compared at once (fewer for long texts) and does not affect the result.
    """
    keyed = project(docs, "text", key=document_key(), digest="unhex(sha2(text, 256))")
    signatures = store(add_signatures(keyed, config).drop("text"), "signatures")
    # Deduplicate identical texts first. Null ids sort last when choosing the canonical document.
    ranked = derive(
        signatures.where("n_shingles > 0"), first="struct(isnull(key.id) AS last, key)"
    )
    deduped = first_per_key(ranked, ["digest"], ["first"])
    deduped = store(derive(deduped, node="monotonically_increasing_id()"), "texts")
    candidates = _find_candidates(deduped, config, cell_size)
    weight = f"1 + n_shingles DIV {_SHINGLES_PER_WEIGHT}"
    members = project(candidates, "bucket", "node", weight=weight)
    roots = find_bucket_components(
        members, _join_candidate_texts(candidates, docs), config.confirmed, cell_size
    )
    components = deduped.join(roots, "node", "left")
    components = project(components, "digest", "first", root="coalesce(root, node)")
    canonical_keys = add_group_aggregates(
        components, ["root"], leader="min(first).key"
    ).select("digest", "leader")
    grouped = derive(
        signatures.join(canonical_keys, "digest", "left"),
        leader="coalesce(leader, key)",
    )
    return grouped.selectExpr(
        "key.id AS doc_id", "n_shingles", "leader.id AS component_id", "key", "leader"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns."""
    groups = near_duplicate_groups(docs, config)
    return select_documents_by_key(docs, project(groups, key="leader").distinct())


def _find_candidates(
    texts: DataFrame, config: SimilarityConfig, cell_size: int
) -> DataFrame:
    """Return texts matching another by LSH band and estimate, with their group as ``bucket``."""
    banded = project(texts, "node", bucket="explode(bands)", weight="1")
    signatures = texts.select("node", "n_shingles", "signature")
    roots = find_bucket_components(banded, signatures, config.estimated, cell_size)
    members = project(
        roots, bucket="root", node="explode(array(node, root))"
    ).distinct()
    return store(
        members.join(texts.select(*signatures.columns, "key"), "node"), "suspects"
    )


def _join_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    texts = project(docs, key=document_key(), text=text_or_empty())
    texts = texts.where(KeyFilter.of(candidates, ["key"]).passes).join(
        candidates, "key"
    )
    return store(
        first_per_key(texts.drop("key", "bucket"), ["node"], ["node"]), "suspects"
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        matrix.ravel().view(np.int64), matrix.shape[1]
    )
