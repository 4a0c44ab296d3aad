"""Document keys for tables whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.expressions import quoted


def document_key() -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``text``."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("variant")
    )


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_documents_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by document key and join them to ``selected_keys`` on its ``key``.

    The other columns of ``selected_keys`` are included in the result. Among rows with the same id
    and text, the one whose other columns sort first is kept. Texts are shuffled once, and
    duplicates are reduced map-side before the shuffle.
    """
    key = temp_column_name(docs, "_key")
    rank = temp_column_name(docs, "_rank")
    tiebreakers = [
        F.col(quoted(name)).cast("string") for name in docs.columns if name != "text"
    ]
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(*tiebreakers))
    deduped = (
        docs.withColumn(key, document_key())
        .withColumn(rank, row_num)
        .where(F.col(rank) == 1)
    )
    return deduped.join(selected_keys.withColumnRenamed("key", key), key).drop(
        key, rank
    )
