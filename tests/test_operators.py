"""Operators on small hand-built rows: edge cases and invariants."""

from pyspark.sql import functions as F
from statpanel.operators import reshape as rs
from statpanel.operators.aggregate import correlate_measures, describe_measures, period_totals
from statpanel.operators.window import dominant_category, period_change, rolling_mean, share_of_total
from statpanel.plans import crosstabs


def test_yearly_change(spark):
    df = spark.createDataFrame([(2024, 100), (2025, 110), (2026, 99)], "year int, n bigint")
    rows = {r.year: r for r in period_change(df, "n", "year").collect()}
    assert rows[2024].n_yoy is None and rows[2024].n_yoy_pct is None
    assert rows[2025].n_yoy == 10 and abs(rows[2025].n_yoy_pct - 10.0) < 1e-9
    assert rows[2026].n_yoy == -11


def test_change_on_zero_base_null_and_missing_year(spark):
    df = spark.createDataFrame([(2020, 0), (2021, 5), (2023, None), (2024, 8)], "year int, n bigint")
    rows = {r.year: r for r in period_change(df, "n", "year").collect()}
    assert rows[2021].n_yoy == 5 and rows[2021].n_yoy_pct is None
    assert rows[2023].n_yoy is None
    assert rows[2024].n_yoy is None and rows[2024].n_yoy_pct is None


def test_rolling_mean_needs_three_values(spark):
    df = spark.createDataFrame([(1, 3), (2, 6), (3, 9), (4, None), (5, 1), (6, 2), (7, 3)], "year int, n bigint")
    got = {r.year: r.n_3yr_avg for r in rolling_mean(df, "n", "year").collect()}
    assert got == {1: None, 2: None, 3: 6.0, 4: None, 5: None, 6: None, 7: 2.0}


def test_shares_sum_to_100(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "c", 3), (2, "a", 0), (2, "b", 0)],
                               "y int, m string, n bigint")
    out = share_of_total(df, ["y"], "n", digits=None).groupBy("y").agg(F.sum("share_pct").alias("s"))
    got = {r.y: r.s for r in out.collect()}
    assert abs(got[1] - 100.0) < 1e-9 and got[2] is None


def test_dominant_keeps_ties(spark):
    df = spark.createDataFrame([("x", "A", 5), ("x", "B", 5), ("x", "C", 1), ("y", "A", 0)],
                               "area string, cat string, n bigint")
    got = sorted((r.area, r.cat, r.share_pct) for r in dominant_category(df, "area", "cat", "n").collect())
    assert got == [("x", "A", 45.5), ("x", "B", 45.5), ("y", "A", None)]


def test_totals_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(y % 5 + 2020, y) for y in range(200)], "year int, n bigint")
    a = sorted(period_totals(df, "year", ["n"]).collect())
    b = sorted(period_totals(df.repartition(7), "year", ["n"]).collect())
    assert a == b


def test_describe_and_correlate_empty_and_constant(spark):
    empty = spark.createDataFrame([], "a double, b double")
    d = {r.measure: r for r in describe_measures(empty, ["a", "b"]).collect()}
    assert d["a"].n == 0 and d["a"].mean is None and d["a"].p50 is None
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "a double, b double")
    c = {(r.measure_a, r.measure_b): r for r in correlate_measures(const, ["a", "b"]).collect()}
    assert c[("a", "b")].correlation is None and c[("a", "b")].n == 2
    assert c[("b", "b")].correlation == 1.0 and c[("b", "b")].n == 3


def _cells(spark, rows):
    return spark.createDataFrame([("w", "s", r, c, v) for r, c, v in rows],
                                 "workbook string, sheet string, row int, col int, value string")


def test_table_printed_twice_is_read_once(spark):
    cells = _cells(spark, [(5, 0, "Offence"), (6, 0, "01 A"), (7, 0, "Total(x)"), (9, 0, "01 A"),
                           (10, 0, "Total"), (11, 0, "Footnote")])
    rows = rs.label_cells(cells).select("workbook", "sheet", "row", F.col("value").alias("label"))
    got = sorted((r.row, r.is_total) for r in rs.cut_at_first_total(rows, F.lower("label")).collect())
    assert got == [(6, 0), (7, 1)]


def test_sections_fill_down_within_sheet(spark):
    cells = _cells(spark, [(5, 0, "Offence"), (6, 1, "Males(a)"), (7, 0, "01 A"), (8, 0, "Total"),
                           (9, 0, ""), (9, 1, "FEMALES"), (10, 0, "01 A")])
    got = sorted((r.row, r.section) for r in rs.section_of(cells, {"males": "Males", "females": "Females"}).collect())
    assert got == [(7, "Males"), (8, "Males"), (9, "Males"), (10, "Females")]


def test_unpivot_undoes_pivot(spark):
    long = spark.createDataFrame([("A", 2020, 1), ("A", 2021, 2), ("B", 2021, 3), ("B", 2021, 4)],
                                 "d string, y int, n bigint")
    wide = rs.pivot_measure(long, ["d"], "y", "n", [2020, 2021], ["y2020", "y2021"])
    back = wide.unpivot("d", ["y2020", "y2021"], "col", "n").filter(F.col("n") != 0)
    got = sorted((r.d, r.col, r.n) for r in back.collect())
    assert got == [("A", "y2020", 1), ("A", "y2021", 2), ("B", "y2021", 7)]


def test_share_matrix_fills_missing_members(spark):
    from statpanel.operators.reshape import share_matrix

    df = spark.createDataFrame([("a", "X", 3), ("a", "Y", 1), ("b", "X", 5), ("c", "Y", 0)],
                               "area string, div string, n bigint")
    got = sorted((r.area, r.div, r.share_pct) for r in share_matrix(df, "area", "div", "n", 2).collect())
    assert got == [("a", "X", 75.0), ("a", "Y", 25.0), ("b", "X", 100.0), ("b", "Y", 0.0)]


def test_a_period_sheet_with_one_year_gives_records(spark):
    cells = [("w", "s", 5, 1, "2023–24"), ("w", "s", 5, 2, "2023–24"), ("w", "s", 6, 0, "Theft"),
             ("w", "s", 6, 1, "12"), ("w", "s", 6, 2, "3.5")]
    table = spark.createDataFrame(cells, "workbook string, sheet string, row int, col int, value string")
    found = crosstabs.unpivot_period_cells(table).collect()
    assert [(r.label, r.financial_year, r.offender_count, r.rate) for r in found] == [("Theft", "2023–24", 12, 3.5)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_crosstab_numbers_are_gathered_by_sheet(spark):
    cells = spark.createDataFrame([("w", "s", 6, 0, "Theft"), ("w", "s", 6, 1, "5"), ("w", "s", 6, 3, "0.5"),
                                   ("w", "s", 7, 0, "Fraud"), ("w", "s", 7, 2, "x")],
                                  "workbook string, sheet string, row int, col int, value string")
    rows = cells.where("col = 0").selectExpr("workbook", "sheet", "row", "value AS label")
    blocks = spark.createDataFrame([("w", "s", "a", 1, 3), ("w", "s", "b", 2, 4)],
                                   "workbook string, sheet string, year string, count_col int, rate_col int")
    found = rs.pair_values(rows, blocks, cells, "year", keep_empty=True)
    assert "hashpartitioning(workbook" in _plan(found) and ", row#" not in "".join(
        line for line in _plan(found).splitlines() if "Exchange" in line)
    assert {tuple(r)[2:] for r in found.collect()} == {
        (6, "Theft", "a", 5.0, 0.5), (6, "Theft", "b", None, None),
        (7, "Fraud", "a", None, None), (7, "Fraud", "b", None, None)}
