"""Interleave sources according to target weights using proportionate-fair scheduling.

Each source is shuffled and split into blocks of documents, and :mod:`millrace.llm.pfair` schedules
one block per slot. Every source stays less than one block from its weighted share, regardless of
the length of the mix, so training can stop at any point.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import create_small_dataframe
from millrace.llm.identity import document_key, select_documents_by_key
from millrace.llm.pfair import earliest_deadline_first, add_scheduling_windows
from millrace.operators.aggregates import per_key, summarize
from millrace.operators.columns import derive, project
from millrace.operators.ranking import add_running_sum
from millrace.workspace import materialize, materialize_with_metrics, parallelism

# Targets are rounded to six decimal places so that weights are exact integer ratios.
_SHARES_PER_UNIT = 10**6


@dataclass(frozen=True)
class BlockSizing:
    """The SQL expression that measures a document, and the block size in the same unit.

    To mix by characters, use ``BlockSizing("length(text)", 100_000)``. A document has a minimum
    size of 1 and belongs to the block in which it starts.
    """

    measure: str = "1"
    size: int = 4

    @property
    def amount(self) -> str:
        """SQL expression for a document's size."""
        return f"greatest(bigint({self.measure}), 1)"


# Byte length is a proxy for training tokens. A block is roughly one long sequence.
BY_LENGTH = BlockSizing("octet_length(text)", 16_384)


def build_fixed_targets(
    spark: SparkSession, weights: Mapping[str | None, float], total: int
) -> DataFrame:
    """Build per-source targets that split ``total`` in proportion to ``weights``."""
    weight_sum = sum(weights.values())
    targets = [total * weight / weight_sum for weight in weights.values()]
    return create_small_dataframe(
        spark, [list(weights), targets], "source string, target double"
    )


def build_tempered_targets(
    docs: DataFrame, temperature: float = 2.0, blocks: BlockSizing = BlockSizing()
) -> DataFrame:
    """Build targets that downsample large sources without repeating any document.

    A source no larger than the mean size is included in full. A source r times the mean gets a
    target of ``mean * r ** (1 / temperature)``.
    """
    sizes = summarize(docs, ["source"], size=f"sum({blocks.amount})")
    mean_size = sizes.select(F.avg("size")).scalar()
    tempered_size = mean_size * F.pow(F.col("size") / mean_size, 1 / temperature)
    return project(
        sizes, "source", target=F.least(F.col("size"), F.round(tempered_size))
    )


def schedule_sources(
    docs: DataFrame,
    targets: DataFrame,
    blocks: BlockSizing = BlockSizing(),
    slots_per_task: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mix, given a ``target`` amount per ``source``.

    Each row has ``doc_id``, ``source``, the source's ``weight``, the document's ``amount`` and
    ``block``, the block's ``release``, ``deadline`` and ``slot``, and the document's ``position``
    and ``key``. The weight is exactly the source's fraction of the total target, for any number of
    sources. ``in_mix`` flags the slots up to the total target; later slots keep the same weights.

    An exhausted source leaves empty slots, and a source without a positive target is not scheduled.
    A null source is treated as a regular source, and multiple targets for a source are summed. Rows
    with the same id and text are deduplicated, keeping the source that sorts first. Null, empty and
    very long texts are scheduled normally, extra columns are ignored, and empty input returns no
    rows. ``slots_per_task`` does not affect the result.
    """
    if min(blocks.size, slots_per_task) < 1:
        raise ValueError("the block size and slots_per_task must be positive")
    shares, period = _compute_source_shares(targets)
    rows = project(docs, "source", key=document_key(), amount=blocks.amount)
    rows = summarize(rows, ["key"], source="min(source)", amount="min(amount)")
    rows = materialize(
        derive(rows, stream="struct(source)", draw=f"xxhash64(key, {seed})")
    )
    queued = add_running_sum(rows, ["stream"], ["draw", "key"], "amount", "through")
    queued = derive(
        queued, before="through - amount", block=f"before DIV {blocks.size}"
    )
    queued = materialize(queued.join(shares, "stream", "left"))
    windows = add_scheduling_windows(
        _build_stream_blocks(queued, shares, blocks.size, slots_per_task), period
    )
    # Force a sort-merge join. Spark would estimate the size from the few streams and broadcast the
    # slots, but they grow with the mix.
    slots = earliest_deadline_first(windows, slots_per_task).hint("merge")
    scheduled = derive(
        queued.join(slots, ["stream", "block"], "left"),
        doc_id="key.id",
        weight=f"double(share) / {max(period, 1)}D",
        position=f"try_add(try_multiply(slot, {blocks.size}), before % {blocks.size})",
        in_mix=f"coalesce(slot < {-(-period // (blocks.size * _SHARES_PER_UNIT))}, false)",
    )
    return scheduled.select(
        "doc_id",
        "source",
        "weight",
        "amount",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
        "key",
    )


def mix_sources(
    docs: DataFrame, targets: DataFrame, blocks: BlockSizing = BlockSizing()
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, in mix order.

    The order is also stored in the ``mix_position`` column, which is added or replaced.
    """
    selected = schedule_sources(docs, targets, blocks).where("in_mix")
    positions = project(selected, "key", mix_position="position")
    return select_documents_by_key(docs.drop("mix_position"), positions).orderBy(
        "mix_position"
    )


def _compute_source_shares(targets: DataFrame) -> tuple[DataFrame, int]:
    """Return a ``stream`` and integer ``share`` per source with a positive target, and the sum."""
    share_expr = f"sum((target::decimal(26,6) * {_SHARES_PER_UNIT})::decimal(26,0))"
    shares = per_key(targets.where("target > 0"), ["source"], share=share_expr).where(
        "share > 0"
    )
    shares, metrics = materialize_with_metrics(
        project(shares, "share", stream="struct(source)"),
        period="string(coalesce(sum(share), 0))",
    )
    return shares, int(metrics["period"])


def _build_stream_blocks(
    queued: DataFrame, shares: DataFrame, block_size: int, chunk_size: int
) -> DataFrame:
    """Generate one row per block, covering both the documents and the target of each stream."""
    last_filled = per_key(
        queued, ["stream"], filled=f"(max(through) - 1) DIV {block_size}"
    )
    last_block_expr = (
        f"greatest(filled, (share - 1) DIV {block_size * _SHARES_PER_UNIT})"
    )
    streams = derive(shares.join(last_filled, "stream", "left"), last=last_block_expr)
    chunks = derive(streams, first=f"explode(sequence(0, last, {chunk_size}))")
    chunks = chunks.repartition(parallelism(queued.sparkSession), "stream", "first")
    block_expr = f"explode(sequence(first, least(first + {chunk_size - 1}, last)))"
    return project(chunks, "stream", "share", block=block_expr)
