"""Jobs that write: rebuilds, upserts, audit appends, quarantine and readers.

Each test writes under a fresh folder of its own.
"""

import io
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from statpanel.plans import storage
from statpanel.plans.base import current_area_totals, table
from statpanel.sources.sinks import replace_tables
from statpanel.sources.tables import SCHEMAS
from statpanel.sources.workbooks import read_workbook_cells


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="statpanel-test-")


@pytest.fixture
def database(scratch):
    return "test_" + scratch.rsplit("-", 1)[-1]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_rebuild_is_repeatable_and_keeps_the_audit_log(spark, data_dir, scratch, database):
    root = f"{data_dir}/odd"
    log = table(spark, root, "request_log")
    replace_tables(spark, {"request_log": log}, scratch, database)
    first = {r.table_name: r.row_count for r in storage.rebuild_tables(spark, root, scratch, database).collect()}
    second = {r.table_name: r.row_count for r in storage.rebuild_tables(spark, root, scratch, database).collect()}
    assert first == second
    for name, n in first.items():
        assert n == table(spark, root, name).dropna(how="all").count() == spark.table(f"{database}.{name}").count()
    assert rows_of(spark.table(f"{database}.request_log")) == rows_of(log)
    assert "measure_count" in spark.table(f"{database}.area_breakdowns").columns


def test_a_failed_write_leaves_the_old_tables(spark, scratch, database):
    part = {"a": ["part"]}
    old = {"a": spark.range(3).withColumn("part", F.lit("x")), "b": spark.range(5)}
    replace_tables(spark, old, scratch, database, part)
    fails = spark.range(100).repartition(4).selectExpr("if(id = 77, raise_error('stopped half-way'), id) AS id")
    with pytest.raises(Exception, match="stopped half-way"):
        replace_tables(spark, {"a": old["a"].limit(1), "b": fails}, scratch, database, part)
    assert (spark.table(f"{database}.a").count(), spark.table(f"{database}.b").count()) == (3, 5)
    reader = spark.table(f"{database}.b")
    replace_tables(spark, {"a": old["a"].limit(0), "b": spark.range(7)}, scratch, database, part)
    assert reader.count() == 5
    assert (spark.table(f"{database}.a").count(), spark.table(f"{database}.b").count()) == (0, 7)
    assert spark.table(f"{database}.a").columns == ["id", "part"]


def test_upsert_is_order_independent_and_idempotent(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    at = table(spark, root, "area_totals")
    releases = sorted(r[0] for r in at.select("published_on").distinct().collect())
    expected = rows_of(current_area_totals(at).select(*storage.STORED_AREA_COLUMNS))
    forward, backward = f"{scratch}/forward", f"{scratch}/backward"
    for day in releases:
        storage.upsert_area_release(spark, at.filter(F.col("published_on") == day), forward)
    for day in reversed(releases):
        storage.upsert_area_release(spark, at.filter(F.col("published_on") == day), backward)
    again = storage.upsert_area_release(spark, at, forward)
    assert rows_of(again) == expected
    assert rows_of(spark.read.parquet(backward).select(*storage.STORED_AREA_COLUMNS)) == expected


def _xlsx(cells_by_sheet):
    """A minimal workbook: inline strings only, made up for the test."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        sheets = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, n in enumerate(cells_by_sheet, 1))
        zf.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    f"<sheets>{sheets}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="worksheet"/>'
                       for i in range(1, len(cells_by_sheet) + 1))
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                    "</Relationships>")
        for i, cells in enumerate(cells_by_sheet.values(), 1):
            body = "".join(f'<row><c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c></row>' for ref, v in cells)
            zf.writestr(f"xl/worksheets/sheet{i}.xml",
                        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                        f"<sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_reader_picks_sheets_and_columns(spark, scratch):
    with open(f"{scratch}/book.xlsx", "wb") as f:
        f.write(_xlsx({"Table 1": [("A1", "Title"), ("AB6", "far"), ("B6", "2024–25")], "Notes": [("A1", "x")]}))
    got = rows_of(read_workbook_cells(spark, scratch, sheets=["Table 1"], max_col=10))
    assert got == [("book.xlsx", "Table 1", 0, 0, "Title"), ("book.xlsx", "Table 1", 5, 1, "2024–25")]


def test_a_sheet_is_read_cell_by_cell():
    """The cells of a large sheet, made up for the test, never lie in memory together."""
    import tracemalloc

    from statpanel.sources.workbooks import decode_sheet, list_sheets

    book = _xlsx({"Big": [(f"{'ABCDEFGH'[i % 8]}{i // 8 + 1}", f"value {i}") for i in range(80000)]})
    (title, cells, shared), = list_sheets(book)
    tracemalloc.start()
    count = sum(value == f"value {row * 8 + col}" for row, col, value in decode_sheet(cells, shared))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (title, count) == ("Big", 80000) and peak < 3e6


def test_an_interrupted_batch_is_taken_in_once(spark, scratch):
    """Batches run again after they stopped between the ledger and the last cells."""
    from statpanel.streaming import landing

    schema = "workbook string, sheet string, row int, col int, value string, _file string, _mtime timestamp"
    cells = spark.range(40).selectExpr("if(id < 20, 'a', 'b') AS workbook", "'s' AS sheet", "int(id) AS row", "0 AS col",
                                       "string(id) AS value", "'/in/one/x' AS _file", "timestamp '2024-01-01' AS _mtime")
    handle = landing._store_batch(spark, f"{scratch}/store")
    # What a stopped job leaves: its line in the ledger and some of the cells.
    spark.createDataFrame([("a", "/in/one", 0)], landing.LEDGER_SCHEMA).write.parquet(f"{scratch}/store/{landing.LEDGER}")
    cells.where("row < 7").drop("_file", "_mtime").write.partitionBy("workbook").parquet(f"{scratch}/store/batch=0")
    handle(cells.to(spark.createDataFrame([], schema).schema), 0)
    handle(cells, 0)
    late = cells.selectExpr("workbook", "sheet", "row + 30 AS row", "col", "'late' AS value", "_file", "_mtime")
    handle(late.where("workbook = 'b'"), 1)
    handle(late.withColumn("_file", F.lit("/in/two/x")), 2)
    stored = spark.read.schema(landing.RAW_CELL_SCHEMA).parquet(f"{scratch}/store").select("workbook", "row", "value")
    expected = [("a" if i < 20 else "b", i, str(i)) for i in range(40)] + [("b", i + 30, "late") for i in range(20, 40)
                                                                            if i + 30 >= 40]
    assert rows_of(stored) == sorted(expected, key=lambda row: tuple((False, str(v)) for v in row))


def test_named_statements_are_numbered(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    frames = {"suburb_offences": table(spark, root, "suburb_offences")}
    out = storage.run_statements(spark, frames, [("Rows", "SELECT COUNT(*) AS n FROM suburb_offences"),
                                                 ("Years", "SELECT DISTINCT year FROM suburb_offences")], scratch)
    got = sorted((r.number, r.name) for r in out.collect())
    assert got == [(1, "01_rows"), (2, "02_years")]


def test_refresh_source_replaces_one_publisher_only(spark, data_dir, scratch, database):
    root = f"{data_dir}/sf0.001"
    storage.rebuild_tables(spark, root, scratch, database)
    before = rows_of(spark.table(f"{database}.suburb_offences"))
    written = storage.refresh_source(spark, f"{data_dir}/odd", scratch, database, "national").collect()
    assert {r.table_name for r in written} == {"national_offenders"}
    assert rows_of(spark.table(f"{database}.suburb_offences")) == before
    assert spark.table(f"{database}.national_offenders").count() == table(
        spark, f"{data_dir}/odd", "national_offenders").dropna(how="all").count()


def test_warehouse_tables_read_back_their_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    manifest = storage.publish_warehouse(spark, root, database="warehouse_test").collect()
    assert len(manifest) == 11
    for r in manifest:
        if r.status == "replaced":
            assert spark.table(f"warehouse_test.{r.table_name}").count() == r.row_count


def test_workbook_in_several_files_and_batches_arrives_whole(spark):
    from statpanel.streaming.landing import ingest_landed_cells

    base = tempfile.mkdtemp(prefix="statpanel-test-")
    cells = spark.range(600).selectExpr("'a.xlsx' AS workbook", "'Table 1' AS sheet", "int(id div 6) AS row",
                                        "int(id % 6) AS col", "string(id) AS value")
    cells.repartition(6).write.parquet(f"{base}/landing/first")
    args = f"{base}/landing", f"{base}/store", f"{base}/checkpoint"
    stored = ingest_landed_cells(spark, *args, max_files_per_trigger=2)
    assert stored.count() == 600 and stored.exceptAll(cells).count() == 0
    # The same workbook landed again, with other values and one more row, changes nothing.
    again = cells.selectExpr("workbook", "sheet", "row + 1 AS row", "col", "value || ' again' AS value")
    again.write.parquet(f"{base}/landing/second")
    stored = ingest_landed_cells(spark, *args)
    assert stored.count() == 600 and stored.exceptAll(cells).count() == 0


@pytest.mark.parametrize("releases", [1, 2, 3])
def test_upsert_of_any_number_of_releases(spark, releases):
    from statpanel.plans.storage import refresh_area_store

    rows = [("Recorded offences", f"202{i}-06-19", 2020, "North", "Elm", 10 + i, 1.0) for i in range(releases)]
    root = tempfile.mkdtemp(prefix="statpanel-test-")
    (spark.createDataFrame(rows, "product string, published_on string, year int, police_region string, "
                                 "local_government_area string, measure_count bigint, "
                                 "rate_per_100_000_population double")
     .withColumn("published_on", F.to_date("published_on")).write.parquet(f"{root}/area_totals.parquet"))
    assert [r.measure_count for r in refresh_area_store(spark, root).collect()] == [9 + releases]


@pytest.mark.parametrize("years", [16, 17, 18])
def test_crosstab_with_any_number_of_years_keeps_them_all(spark, years):
    from statpanel.plans.crosstabs import tidy_cells

    labels = [f"20{8 + i:02d}-{9 + i:02d}" for i in range(years)]
    cells = [("w.xlsx", "Table 1", 0, 0, "Offenders"), ("w.xlsx", "Table 1", 6, 0, "01 Homicide"),
             ("w.xlsx", "Table 1", 7, 0, "Total")]
    for i, label in enumerate(labels):
        for col in (1 + i, 1 + years + i):
            cells += [("w.xlsx", "Table 1", 5, col, label), ("w.xlsx", "Table 1", 6, col, str(col)),
                      ("w.xlsx", "Table 1", 7, col, str(col))]
    # A workbook with only a jurisdiction sheet takes its year from the title.
    cells += [("j.xlsx", "Table 2", 0, 0, "Offenders, 2023-24"), ("j.xlsx", "Table 2", 5, 1, "Commonwealth"),
              ("j.xlsx", "Table 2", 5, 2, "Commonwealth"), ("j.xlsx", "Table 2", 6, 0, "Total"),
              ("j.xlsx", "Table 2", 6, 1, "7"), ("j.xlsx", "Table 2", 6, 2, "0.5")]
    tidy = tidy_cells(spark.createDataFrame(cells, "workbook string, sheet string, row int, col int, value string"))
    found = {(r.source_workbook, r.principal_offence, r.year_end): r.offender_count for r in tidy.collect()}
    assert found == {("w.xlsx", name, 2009 + i): 1.0 + i for i in range(years)
                     for name in ("01 Homicide", "Total")} | {("j.xlsx", "Total", 2024): 7.0}


def test_keys_in_use_never_change(spark, scratch, database):
    """A second publication brings a new area and a new offence that sort before the old ones."""
    def tables(version, areas, offence):
        root = f"{scratch}/{version}"
        rows = {
            "suburb_offences": [(2020, "March", a, 1, "Town", offence, "s", "g", 5) for a in areas],
            "area_offence_counts": [("Criminal incidents", 2020, "North", f"{a} Shire", offence, "s", None, 2, 1.5)
                                    for a in areas] + [("Criminal incidents", 2020, "North", " TOTAL", "A", "s", None, 9, 1.5)],
            "area_totals": [], "area_lookup": [], "offender_profiles": [], "statewide_series": [],
            "national_offenders": [],
        }
        for name, some in rows.items():
            spark.createDataFrame(some, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
        return root

    storage.publish_star(spark, tables("one", ["Oak"], "B"), scratch, database)
    first = {r.local_government_area: r.lga_key for r in spark.table(f"{database}.dim_area").collect()}
    assert first == {"Oak": 1, "Oak Shire": 2}
    yearly = spark.sql(f"SELECT recorded_offences FROM {database}.view_offences_by_year")
    assert yearly.first()[0] == 5
    storage.publish_star(spark, tables("two", ["Ash", "Oak"], "A"), scratch, database)
    second = {r.local_government_area: r.lga_key for r in spark.table(f"{database}.dim_area").collect()}
    assert second == first | {"Ash": 3, "Ash Shire": 4}
    offences = {r.offence_division: r.offence_key for r in spark.table(f"{database}.dim_offence").collect()
                if r.offence_subgroup}
    assert offences["B"] == 1 and offences["A"] > 1
    # The view was defined over the fact, so it shows what the fact holds now.
    assert spark.sql(f"SELECT recorded_offences FROM {database}.view_offences_by_year").first()[0] == 10
    facts = spark.table(f"{database}.fact_criminal_incidents").join(spark.table(f"{database}.dim_area"), "lga_key")
    assert sorted((r.local_government_area, r.measure_count) for r in facts.collect()) == [
        ("Ash Shire", 2), ("Oak Shire", 2)]
