"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Its result is checkpointed to Parquet, so losing an executor recomputes at most one stage.

Every stage processes full texts of any length and returns no rows for empty input. All but the
last preserve their input columns, including any extra columns regardless of name.
The mixing stage also sets ``mix_position``, which the packing stage uses as its sort key.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import mixing, packing, pii, quality_rules, simhash
from millrace.llm.queries import END_OF_DOCUMENT_ID, read_table, training_vocabulary
from millrace.session import build_session
from millrace.workspace import store


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Only the text is checked: duplicates get the same outcome and nulls elsewhere are ignored.
    """
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows count as duplicates, as do all texts with no words, including nulls. Null ids
    sort last, and ties on id are broken by a hash of the text and then by the other columns.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` if that column exists.

    All rows are kept, including duplicates. Null text stays null and has a null length.
    """
    length_columns = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return pii.redact(docs, pii.fit_pii_model(docs)).withColumns(length_columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources with above-average text volume and interleave all by target weight.

    A null source, id or text is treated as a regular value. Rows are deduplicated on id and text,
    and ties between blocks are broken by source sort order.
    """
    targets = mixing.build_tempered_targets(docs, blocks=mixing.BY_LENGTH)
    return mixing.mix_sources(docs, targets, mixing.BY_LENGTH)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token id sequences, preserving mix order within each bucket.

    Null or empty text yields only the end-of-document token, and duplicates are not removed. Of
    the other columns, only ``doc_id``, ``source`` and ``mix_position`` pass through, even if null.
    Input without ``mix_position`` is ordered by ``doc_id``.
    """
    sort_columns = (
        ["mix_position", "doc_id"] if "mix_position" in docs.columns else ["doc_id"]
    )
    texts = docs.select(*reversed(sort_columns), "source", "text")
    sequences = packing.decompose_documents(
        texts, training_vocabulary(), END_OF_DOCUMENT_ID
    )
    return packing.assign_length_buckets(sequences, sort_columns)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="a new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.partitionBy("bucket").parquet(args.out)
