"""Source tables, validated and cleaned consistently for every job.

Strings are trimmed, null strings become empty and null numbers become 0. Products, yarns and
machines are deduplicated by keeping the lowest ``rec_no``. All other duplicates are retained.
"""

from collections.abc import Mapping, Sequence
from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import start_of_day
from millrace.model import SKU, YARN_KEYS
from millrace.operators.columns import clean_columns, require_columns, schema_of
from millrace.operators.ranking import first_per_key
from millrace.sources import inbox
from millrace.sources.pushdown import PushdownFilter, build_codes_predicate
from millrace.sources.schemas import PRESERVE_NULL_COLUMNS, SCHEMAS
from millrace.workspace import new_run_folder, map_concurrently


def clean_table(df: DataFrame, name: str) -> DataFrame:
    """Apply a source table's cleaning rules to a batch or streaming DataFrame."""
    return clean_columns(df, PRESERVE_NULL_COLUMNS.get(name, ()))


class Tables:
    """The source tables in one folder, each stored as ``<name>.parquet``.

    Manually maintained files are read from the shared folder ``inbox_root`` if given, and otherwise
    from its archive table, ``inbox_files``. For tables in a database, see
    :class:`~millrace.sources.relational.DatabaseTables`.
    """

    def __init__(self, spark: SparkSession, folder: str, inbox_root: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.inbox_root = inbox_root
        self._raw: dict[str, DataFrame] = {}
        self.cutoff: date | None = None

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def load(self, name: str) -> DataFrame:
        """Load a table. Raise if a column declared in its schema is missing."""
        df = self.spark.read.parquet(self.path(name))
        require_columns(df.columns, schema_of(SCHEMAS[name]).names, f"table {name}")
        return df

    def raw(self, name: str) -> DataFrame:
        """Return a table without cleaning, loading it on first access."""
        if name not in self._raw:
            self._raw[name] = self.load(name)
        return self._raw[name]

    def require(self, *names: str) -> None:
        """Validate the given tables before a job uses them."""
        map_concurrently(self.spark, self.raw, names)

    def filtered(self, filters: Mapping[str, PushdownFilter]) -> "Tables":
        """Apply pushdown filters. A no-op for file sources, where the job's own filters suffice."""
        return self

    def clean(self, name: str) -> DataFrame:
        """Return all rows of a table with the cleaning rules applied."""
        return clean_table(self.raw(name), name)

    @cached_property
    def products(self) -> DataFrame:
        """The product master, one row per SKU."""
        return first_per_key(self.clean("products"), SKU, ["rec_no"])

    @cached_property
    def yarns(self) -> DataFrame:
        """The yarn master, one row per yarn."""
        return first_per_key(self.clean("yarns"), YARN_KEYS, ["rec_no"])

    @cached_property
    def machines(self) -> DataFrame:
        """The machine master, one row per machine."""
        return first_per_key(self.clean("machines"), ["machine"], ["rec_no"])

    @cached_property
    def order_lines(self) -> DataFrame:
        """Customer order lines."""
        return self.clean("order_lines")

    @cached_property
    def invoice_lines(self) -> DataFrame:
        """Invoice and credit lines."""
        return self.clean("invoice_lines")

    @cached_property
    def pay_lines(self) -> DataFrame:
        """Paycheck line items."""
        return self.clean("pay_lines")

    def stock_units(self, *kinds: str, stored_as: Column | None = None) -> DataFrame:
        """Return stock of the given kinds: FIN and GRG rolls, CASE boxed stock, RSV its reservations.

        The ``stored_as`` predicate is applied before cleaning so it can be pushed down to the scan.
        """
        return self._rows_with("stock_units", "kind", kinds, stored_as)

    def mill_orders(self, *kinds: str) -> DataFrame:
        """Return mill orders of the given kinds: PRD (production) or TFT (tufting)."""
        return self._rows_with("mill_orders", "kind", kinds)

    def yarn_records(self, *kinds: str) -> DataFrame:
        """Return yarn records of the given kinds: FIN and WIP stock, PO, STEP, ISSUE and TXN."""
        return self._rows_with("yarn_records", "kind", kinds)

    def floor_events(self, *codes: str) -> DataFrame:
        """Return scan events with the given codes (default: all), including duplicate deliveries."""
        return self._arrived(
            self._rows_with("floor_events", "code", codes), "posted_at"
        )

    def inbox(self, subfolder: str) -> DataFrame:
        """Return the non-hidden files in an inbox subfolder."""
        if self.inbox_root:
            files = inbox.read_folder(self.spark, self.inbox_root, subfolder)
        else:
            files = inbox.get_archived_files(self.raw("inbox_files"), subfolder)
        return self._arrived(files, "modified")

    def as_of(self, cutoff: date) -> "Tables":
        """Return a copy with only the scan events and inbox files that arrived before ``cutoff``."""
        tables = copy(self)
        tables.cutoff = cutoff
        return tables

    def only_files(self, name: str, files: Sequence[str]) -> "Tables":
        """Return a copy with table ``name`` restricted to ``files`` and given a ``file`` column."""
        file_path = F.col("_metadata.file_path")
        tables = copy(self)
        df = self.raw(name).where(file_path.isin(*files)).withColumn("file", file_path)
        tables._raw = {**self._raw, name: df}
        return tables

    def with_inbox_files(self, *subfolders: str) -> "Tables":
        """Return tables with a file-backed inbox, restoring archived ``subfolders`` if needed."""
        if self.inbox_root:
            return self
        tables = copy(self)
        tables.inbox_root = new_run_folder(self.spark, "inbox")
        for subfolder in subfolders:
            inbox.restore_files(self.inbox(subfolder), tables.inbox_root, subfolder)
        return tables

    def _arrived(self, df: DataFrame, arrival_col: str) -> DataFrame:
        return (
            df.where(F.col(arrival_col) < start_of_day(self.cutoff))
            if self.cutoff
            else df
        )

    def _rows_with(
        self,
        name: str,
        column: str,
        codes: Sequence[str],
        stored_as: Column | None = None,
    ) -> DataFrame:
        df = self.raw(name) if stored_as is None else self.raw(name).where(stored_as)
        if not codes:
            return clean_table(df, name)
        # Parquet cannot filter on trimmed strings, but it can skip row groups without the substring.
        prefiltered_df = df.where(build_codes_predicate(column, *codes))
        return clean_table(prefiltered_df, name).where(F.col(column).isin(*codes))
