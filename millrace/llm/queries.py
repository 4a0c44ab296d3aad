"""Queries that run each corpus operator on its full table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    merkle,
    minhash,
    mixing,
    packing,
    pii,
    simhash,
    token_counts,
    whitening,
)
from millrace.llm.chat import ChatTemplate, assemble_conversations, format_segments
from millrace.llm.neighbours import nearest_neighbours
from millrace.llm.quality_classifier import fit_quality_model, score_quality
from millrace.llm.quality_rules import apply_rules
from millrace.llm.substrings import remove_duplicate_substrings
from millrace.llm.tokenizing import Vocabulary
from millrace.llm.words import WORD_PATTERN
from millrace.operators.columns import derive, project

END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used for sequence packing."""
    return Vocabulary.load("word_bpe_49k.json", drops_white_space=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels from training."""
    held_out_expr = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels").where(f"NOT {held_out_expr}")
    model = fit_quality_model(docs, project(train_labels, "doc_id", label="quality"))
    scored_docs = score_quality(docs, model)
    predicted_expr = "int(score >= 0.7)"
    return project(
        scored_docs,
        "doc_id",
        held_out=held_out_expr,
        score="score",
        predicted=predicted_expr,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prose rules to every document and report the counts used by the basic rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_docs = apply_rules(
        read_table(spark, data_dir, "documents"), report=count_cols
    )
    base_failed_expr = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return project(
        evaluated_docs, "doc_id", *count_cols, base_failed=base_failed_expr, kept="kept"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product of every 20th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = "lower(lpad(hex(fingerprint), 16, '0'))"
    return project(
        groups, "doc_id", fingerprint=fingerprint_hex, component_id="component_id"
    )


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the byte-level BPE tokens in each paragraph of every document."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.split_and_count(docs, Vocabulary.load("byte_bpe_50k.tiktoken"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's sequence packing layout, replacing each piece's token ids with a checksum."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.decompose_documents(
        docs, training_vocabulary(), END_OF_DOCUMENT_ID
    )
    bucketed_pieces = packing.assign_length_buckets(
        derive(pieces, ids_crc32="crc32(ids)").drop("ids")
    )
    piece_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return bucketed_pieces.select(
        *piece_cols, "sequence_id", "offset", "bucket", "batch"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a length-based mix, using temperature scaling to downweight large sources."""
    docs = read_table(spark, data_dir, "documents")
    targets = mixing.build_tempered_targets(docs, blocks=mixing.BY_LENGTH)
    return mixing.schedule_sources(docs, targets, mixing.BY_LENGTH).drop("key")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = pii.detect_pii(docs, pii.fit_pii_model(docs))
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(certain, span -> span.kind = '{kind}')))"
        for kind in ("email", "ip", "card", "phone")
    }
    return project(
        derive(detections, certain="filter(spans, span -> span.certain)"),
        "doc_id",
        **count_exprs,
        base_sha256=F.sha2(_format_spans("certain"), 256),
        spans=_format_spans("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages and hash the remaining words."""
    deduplicated_docs = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.array_join(
        F.regexp_extract_all("kept_text", F.lit(WORD_PATTERN), 0), " "
    )
    return project(
        deduplicated_docs,
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=F.sha2(normalized_text, 256),
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text included in the loss."""
    formatted = assemble_conversations(format_segments(turns, template))
    loss_text = F.expr("array_join(filter(segments, segment -> segment.loss).text, '')")
    parsed_turns = template.parse(F.col("text"))
    round_tripped = derive(
        formatted, turns=parsed_turns, trained=template.unescape(loss_text)
    )
    lines_expr = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return project(
        round_tripped,
        "conv_id",
        n_turns="bigint(size(turns))",
        turns_sha256=f"sha2(array_join({lines_expr}, ''), 256)",
        loss_chars="bigint(length(trained))",
        loss_sha256="sha2(trained, 256)",
        formatted_chars="bigint(length(text))",
        valid="valid",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding in steps of 1/64 and return its top 32 whitened components.

    ``deviation`` is exactly n squared times the squared distance from the mean, or null if that
    overflows a long. Vectors whose quantized values overflow a long are dropped, like non-finite ones.
    """
    quantize_expr = "IF(abs(double(c)) < 1e17, floor(64 * double(c)) + 1000000, NULL)"
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = project(
        embeddings, "vec_id", x=f"transform(embedding, c -> {quantize_expr})"
    )
    vectors = whitening.index_vectors(quantized, "x")
    model = whitening.fit_whitening(vectors, n_components=32)
    n = f"{vectors.n}L"
    sums = f"array({', '.join(map(str, vectors.sums))})::array<long>"
    scaled_diffs = f"zip_with(x, {sums}, (entry, total) -> try_subtract(try_multiply({n}, entry), total))"
    sum_of_squares = f"aggregate({scaled_diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    whitened = whitening.whiten(vectors.with_columns(deviation=sum_of_squares), model)
    return project(
        whitened.rows.selectExpr("*", "posexplode(whitened) AS (place, value)"),
        "vec_id",
        component="place + 1",
        n=n,
        deviation="deviation",
        whitened="value",
        explained=F.lit(model.explained).cast("array<double>")[F.col("place")],
        identity_error=F.lit(whitening.identity_error(whitened)),
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = minhash.near_duplicate_groups(
        docs, minhash.SimilarityConfig(shingle_words=4, percent=80)
    )
    return project(
        groups, "doc_id", "n_shingles", "component_id", kept="doc_id <=> component_id"
    )


def verify_document_copies(docs: DataFrame, copied_text: Column) -> DataFrame:
    """Build a Merkle manifest and verify each document's copy, with ``copied_text``, against its proof."""
    copy_hash = merkle.leaf_hash([*merkle.DOCUMENT_FIELDS[:-1], copied_text])
    changed_hash = F.when(~copied_text.eqNullSafe(F.col("text")), copy_hash)
    proofs = merkle.build_manifest(docs, kept=changed_hash).proofs()
    sibling_hashes = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    recomputed_roots = project(
        proofs.withColumnRenamed("id", "doc_id"),
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_sha256=f"sha2({sibling_hashes}, 256)",
        folded_root=merkle.compute_root_from_proof("coalesce(kept, leaf)"),
    )
    return derive(recomputed_roots, verified="folded_root = root")


def _format_spans(spans: str) -> Column:
    span_strings = (
        f"transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end))"
    )
    return F.expr(f"array_join({span_strings}, ',')")
