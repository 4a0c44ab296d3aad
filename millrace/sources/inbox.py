"""A shared folder of hand-kept files as a table: ``path``, ``modified`` and ``content``.

The files come from the folder itself or from an archive table with one row per file. Either way
``path`` is relative to the top of the shared folder, and hidden files are left out.

Spark's own file sources pass over empty files and names that start with an underscore, both of
which people do make. So executors list the folder and open the listed files themselves.
"""

import math
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.columns import derive, project
from millrace.sources import filesystem, folders
from millrace.workspace import materialize, parallelism

# One row per file; ``stored`` is its physical path relative to the listed folder.
LISTING_SCHEMA = "path string, modified timestamp_ntz, stored string"

# Metadata folder of a restored inbox, holding each file's original path and modification time.
_NAMES = ".names"
# Approximate limit on entries per folder, which determines how deeply restored files are nested.
_FOLDER_ENTRIES = 256
_BATCH_BYTES = 16 << 20


def get_archived_files(archive: DataFrame, subfolder: str) -> DataFrame:
    """Return the non-hidden files under ``subfolder`` from the archive table."""
    visible_files = archive.where(
        F.col("path").startswith(f"{subfolder}/") & ~F.col("hidden")
    )
    return visible_files.select("path", "modified", "content")


def filter_by_extension(files: DataFrame, extensions: Collection[str]) -> DataFrame:
    """Return the files with one of the given extensions, ignoring case."""
    return files.where(F.col("path").rlike(rf"(?i)\.({'|'.join(extensions)})\z"))


def read_folder(spark: SparkSession, root: str, subfolder: str) -> DataFrame:
    """Read the files under ``root/subfolder``. A missing folder yields no rows."""
    return read_file_contents(list_folder(spark, root, subfolder), root, subfolder)


def list_folder(spark: SparkSession, root: str, subfolder: str) -> DataFrame:
    """Snapshot a folder's files as :data:`LISTING_SCHEMA` rows, skipping dot-prefixed names."""
    files = folders.list_tree(spark, f"{root}/{subfolder}").files
    return materialize(to_listing(files, root, subfolder))


def to_listing(files: DataFrame, root: str, subfolder: str) -> DataFrame:
    """Convert the files found under ``root/subfolder`` to :data:`LISTING_SCHEMA` rows."""
    spark = files.sparkSession
    metadata_path = f"{root}/{_NAMES}/{subfolder}"
    if filesystem.exists(spark, metadata_path):
        listing = files.join(
            spark.read.schema(LISTING_SCHEMA).parquet(metadata_path), "stored"
        )
    else:
        path = F.concat(F.lit(f"{subfolder}/"), "stored")
        listing = derive(files, path=path, modified="CAST(touched AS timestamp_ntz)")
    return listing.select("path", "modified", "stored")


def read_file_contents(listing: DataFrame, root: str, subfolder: str) -> DataFrame:
    """Read each listed file into ``content``, which is null if the file is missing or locked."""
    uri = folders.prepare_executor_uri(listing.sparkSession, f"{root}/{subfolder}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["stored"].to_pylist(), 1):
                contents.append(_try_read_bytes(fs, f"{folder}/{name}"))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes > _BATCH_BYTES or end == len(batch):
                    files = batch[end - len(contents) : end]
                    yield files.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return (
        repartition_files(listing)
        .mapInArrow(read_partition, f"{LISTING_SCHEMA}, content binary")
        .drop("stored")
    )


def restore_files(files: DataFrame, root: str, subfolder: str) -> None:
    """Write archived files, byte for byte, to a new folder ``root/subfolder``, from the executors.

    Not every path is a valid file name, so each file is named by the hash of its path, and a
    sidecar table records the original. Files are sharded into folders by hash prefix so they can be
    listed in parallel. Task retries are idempotent: they write the same bytes to the same paths.
    """
    filesystem.make_folder(files.sparkSession, f"{root}/{subfolder}")
    uri = folders.prepare_executor_uri(files.sparkSession, f"{root}/{subfolder}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["stored"].to_pylist(), batch["content"]):
                fs.create_dir(f"{folder}/{name.rpartition('/')[0]}")
                with fs.open_output_stream(
                    f"{folder}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_py())
            yield batch.drop_columns("content")

    prefix_len = math.ceil(math.log(max(files.count() / _FOLDER_ENTRIES, 16), 16))
    digest = F.sha2("path", 256)
    shards = [
        digest.substr(i + 1, min(2, prefix_len - i)) for i in range(0, prefix_len, 2)
    ]
    sharded_df = project(
        files, "path", "modified", "content", stored=F.concat_ws("/", *shards, digest)
    )
    repartition_files(sharded_df).mapInArrow(
        write_partition, LISTING_SCHEMA
    ).write.parquet(f"{root}/{_NAMES}/{subfolder}")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files evenly. Decoding costs far more per byte than Spark's split sizes assume."""
    return files.repartition(parallelism(files.sparkSession), "path")


def _try_read_bytes(fs: FileSystem, path: str) -> bytes | None:
    try:
        with fs.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None
