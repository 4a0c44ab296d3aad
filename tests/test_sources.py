"""Tests for reading source tables and writing results safely."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace import workspace
from millrace.operators.columns import MissingColumnsError
from millrace.plans.sales.orders import get_external_orders
from millrace.sources import exports
from millrace.sources.database import Database, get_session_database
from millrace.sources.history import HistoryTable, overwrite_date_range
from millrace.sources.publication import NotPublishedError, publishing, read_published
from tests.builders import sku
from tests.comparison import assert_same_rows

JAN = date(2026, 1, 5)
FEB = date(2026, 2, 5)
MAR = date(2026, 3, 5)
SCHEMA = "day date, name string, value int"


def test_master_data_keeps_first_record_per_trimmed_key(mill):
    tables = mill(
        products=[sku("A\t") | {"style_name": " first "}, sku("A") | {"roll_size": 9}]
    )
    products_df = tables.products.select("style", "style_name", "roll_size")
    assert products_df.collect() == [("A", "first", 0)]


def test_scans_use_predicate_pushdown_and_column_pruning(mill, capsys):
    tables = mill()
    tables.stock_units("FIN").select("roll").explain("formatted")
    get_external_orders(tables.order_lines, JAN).select("style").explain("formatted")
    plans = capsys.readouterr().out
    assert (
        "StringContains(kind,FIN)" in plans
        and "GreaterThanOrEqual(entry_day,45661)" in plans
    )
    assert "ReadSchema: struct<roll:string,kind:string>" in plans


def test_run_folders_are_unique_and_under_shared_folder(spark):
    shared_folder = workspace.get_shared_folder(spark)
    assert shared_folder == spark.conf.get(
        "spark.checkpoint.dir", shared_folder
    ).rstrip("/")
    assert workspace.new_run_folder(spark, "a").startswith(shared_folder)
    assert workspace.new_run_folder(spark, "a") != workspace.new_run_folder(spark, "a")


def test_csv_round_trips_special_characters_and_overwrites_previous_export(spark, out):
    edge_cases = [
        "007",
        "",
        '"',
        '""',
        "a,b",
        "\\",
        'end\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#1",
        "null",
    ]
    rows = [(text, None) for text in edge_cases] + [
        ("é" * 70000, Decimal("-0.0001")),
        ("\0x\0", None),
    ]
    schema = "text string, qty decimal(19,4)"
    exports.write_csv(spark.createDataFrame([("old", None)], schema), out, "list")
    exports.write_csv(spark.createDataFrame(rows, schema), out, "list")
    assert_same_rows(exports.read_csv(spark, f"{out}/list", schema).collect(), rows)


def test_csv_resolves_columns_by_name_and_validates_required_columns(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_bytes(b"qty,extra,code\r\n5,x,007\r\n")
    schema = "code string, qty int, note string"
    df = exports.read_csv(spark, str(path), schema, optional=["note"])
    assert df.collect() == [("007", 5, "")]
    with pytest.raises(MissingColumnsError, match="note"):
        exports.read_csv(spark, str(path), schema)


def test_csv_handles_mixed_line_endings_within_and_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'qty,code\n1,x\r\n2,"a\r\nb\r"\n3,"y"\r\n')
    (tmp_path / "b.csv").write_bytes(b'qty,code\r\n4,z\n5,"c\nd"\r\n6,\r\n\r\n')
    df = exports.read_csv(spark, str(tmp_path), "qty int, code string")
    assert_same_rows(
        df.collect(), enumerate(["x", "a\r\nb\r", "y", "z", "c\nd", ""], 1)
    )
    assert df.count() == 6
    with pytest.raises(Exception, match="malformed CSV record"):
        exports.read_csv(spark, str(tmp_path), "code int").collect()


def test_csv_supports_legacy_single_byte_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "€ a yard,name\r\n2,Müller’s".encode("cp1252") + b"\x81"
    )
    schema = "name string, `€ a yard` int"
    df = exports.read_csv(spark, str(tmp_path), schema, encoding="cp1252")
    assert df.collect() == [("Müller’s�", 2)]
    with pytest.raises(ValueError, match="single bytes"):
        exports.read_csv(spark, str(tmp_path), schema, encoding="utf-16")


def test_missing_export_raises_unless_missing_ok(spark, out):
    empty_df = exports.read_csv(spark, out, "code string, qty int", missing_ok=True)
    assert (
        empty_df.dtypes == [("code", "string"), ("qty", "int")] and empty_df.isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        exports.read_csv(spark, out, "code string")


def test_failed_run_invalidates_previously_published_outputs(spark, out):
    with publishing(spark, out) as run:
        run.table("good", spark.range(1))
    with pytest.raises(Exception, match="stage broke"), publishing(spark, out) as run:
        run.table(
            "bad",
            spark.range(1).select(F.raise_error("stage broke").cast("int").alias("x")),
        )
    with pytest.raises(NotPublishedError, match="no finished run"):
        read_published(spark, out, "good")


def test_only_latest_run_outputs_are_published(spark, out):
    with publishing(spark, out) as run:
        run.table("old", spark.range(1))
        run.table("kept", spark.range(1))
    with publishing(spark, out) as run:
        run.meanwhile(lambda: run.table("kept", spark.range(5, 6)))
    assert read_published(spark, out, "kept").collect() == [(5,)]
    assert read_published(spark, out, "old", "id long", missing_ok=True).isEmpty()
    with pytest.raises(NotPublishedError, match="did not write old"):
        read_published(spark, out, "old")


def test_writers_reject_folder_containing_unrelated_files(spark, tmp_path):
    (tmp_path / "stage").write_text("somebody's notes")
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path)) as run:
        run.table("stage", spark.range(1))
    with pytest.raises(FileExistsError):
        updates_df = spark.createDataFrame([(JAN, "a", 1)], SCHEMA)
        HistoryTable(spark, str(tmp_path), SCHEMA, ["day"]).upsert(updates_df, "first")
    assert [file.read_text() for file in tmp_path.iterdir()] == ["somebody's notes"]


def test_overwrite_date_range_clears_in_range_partitions_without_new_rows(spark, out):
    initial_df = spark.createDataFrame(
        [(JAN, "a", 1), (FEB, "a", 2), (MAR, "a", 3)], SCHEMA
    )
    overwrite_date_range(initial_df, out, "t", "day", None, None)
    overwrite_date_range(
        spark.createDataFrame([(MAR, "b", 4)], SCHEMA), out, "t", "day", FEB, None
    )
    rows = spark.read.parquet(f"{out}/t").select("day", "name", "value").collect()
    assert_same_rows(rows, [(JAN, "a", 1), (MAR, "b", 4)])


def test_database_appends_loads_and_extracts_in_parallel_with_predicate_pushdown(
    spark, capsys, monkeypatch
):
    database = get_session_database(spark)
    schema = "SOLD date, NAME string"
    database.execute(spark, "CREATE TABLE SALES (SOLD DATE, NAME VARCHAR(9))")
    # Simulate a task retry, which writes the same rows twice.
    original_insert = Database.insert
    monkeypatch.setattr(
        Database,
        "insert",
        lambda *args: (original_insert(*args), original_insert(*args)),
    )
    for rows in ([(JAN, ""), (JAN, ""), (FEB, "b")], [(MAR, "c")]):
        database.append(spark.createDataFrame(rows, schema), "SALES", "NAME VARCHAR(9)")
    extracted_df = database.extract(spark, "SALES", split_by="SOLD").where(
        "NAME <> 'b'"
    )
    assert_same_rows(extracted_df.collect(), [(JAN, ""), (JAN, ""), (MAR, "c")])
    extracted_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "numPartitions=8" in plan and "Not(EqualTo(NAME,b))" in plan


def test_failed_load_inserts_no_rows_and_drops_staging_table(spark):
    database = get_session_database(spark)
    database.execute(spark, "CREATE TABLE NAMES (NAME VARCHAR(4))")
    names_df = spark.createDataFrame([("fits",), ("does not fit",)], "NAME string")
    with pytest.raises(Exception, match="truncation"):
        database.append(names_df, "NAMES", "NAME VARCHAR(4)")
    assert database.extract(spark, "NAMES").isEmpty()
    tables_df = database.extract(spark, "SYS.SYSTABLES").where("TABLETYPE = 'T'")
    assert [table.TABLENAME for table in tables_df.collect()] == ["NAMES"]


@pytest.fixture
def sales(spark):
    database = get_session_database(spark)
    database.execute(spark, "CREATE TABLE SALES (QTY INTEGER CHECK (QTY > 0))")
    return database


def make_quantity_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "QTY int")


def test_append_is_idempotent_per_load_id_and_keeps_duplicates_within_load(
    spark, sales
):
    loads = [("it's a", 1, 1), ("IT'S A ", 1), ("it's a", 2)]
    append_results = [
        sales.append(make_quantity_df(spark, *quantities), "SALES", None, load_id)
        for load_id, *quantities in loads
    ]
    assert append_results == [True, True, False]
    assert sales.extract(spark, "SALES").collect() == [(1,)] * 3


def test_load_violating_constraint_is_not_recorded_in_ledger(spark, sales):
    with pytest.raises(Exception, match="check constraint"):
        sales.append(make_quantity_df(spark, 1, -1), "SALES", load_id="monday")
    assert not sales.has_load(spark, "SALES", "monday")
    assert sales.append(make_quantity_df(spark, 1), "SALES", load_id="monday")
    assert sales.extract(spark, "SALES").count() == 1


def test_concurrent_loads_with_same_id_apply_only_first_commit(
    spark, sales, monkeypatch
):
    original_insert = Database.insert

    def insert_after_concurrent_commit(*args):
        monkeypatch.undo()
        assert sales.append(make_quantity_df(spark, 7), "SALES", load_id="monday")
        original_insert(*args)

    monkeypatch.setattr(Database, "insert", insert_after_concurrent_commit)
    assert not sales.append(make_quantity_df(spark, 7), "SALES", load_id="monday")
    assert sales.extract(spark, "SALES").collect() == [(7,)]


def test_database_repr_hides_credentials():
    # The URL and password are dummy test values.
    database = Database("jdbc:example://host;password=made-up", {"password": "made-up"})
    assert "made-up" not in repr(database)
