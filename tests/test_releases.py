"""Expected rows written by hand for release checks and for keys of late members."""

import datetime as dt

from pyspark.sql import functions as F

from statpanel.operators.warehouse import extend_members, swap_keys
from statpanel.plans.facts import national_fact
from statpanel.plans.releases import release_revisions, totals_against_parts
from statpanel.sources.tables import SCHEMAS


def test_late_members_are_numbered_after_known_ones(spark):
    known = spark.createDataFrame([("b", 1), ("d", 2)], "name string, k int")
    rows = spark.createDataFrame([("c", 5), ("b", 6), (None, 7), ("c", 8)], "name string, n int")
    members = extend_members(known, rows, ["name"], "k")
    assert {(r.name, r.k) for r in members.select("name", "k").collect()} == {("b", 1), ("d", 2), (None, 3), ("c", 4)}
    keyed = swap_keys(rows, [(members, ["name"], "k")])
    assert sorted((r.n, r.k) for r in keyed.collect()) == [(5, 4), (6, 1), (7, 3), (8, 4)]


def test_totals_stand_against_their_parts(spark):
    rows = [("x", True, 10.0), ("x", False, 4.0), ("x", False, None), (None, True, None), (None, False, 1.0),
            ("no total", False, 2.0), ("no parts", True, 3.0)]
    found = totals_against_parts(spark.createDataFrame(rows, "member string, is_total boolean, value double"), ["member"])
    assert {tuple(r) for r in found.collect()} == {
        ("x", 10.0, 4.0, 2, 1, -6.0), (None, None, 1.0, 1, 0, None), ("no parts", 3.0, None, 0, 0, None)}


def test_revisions_compare_with_the_latest_earlier_release(spark):
    first, second, third = (dt.date(2024, m, 1) for m in (1, 2, 3))
    rows = [("P", first, 2023, None, "A", 10, 1.0), ("P", first, 2023, None, "B", 5, 1.0),
            ("P", first, 2023, None, "TOTAL", 15, 1.0), ("P", second, 2023, None, "A", 10, 1.0),
            ("P", second, 2023, None, "C", None, None), ("P", third, 2023, None, " A", 12, 1.0),
            ("P", third, 2023, None, "B", 4, 1.0), ("P", third, 2023, None, "C", 1, 1.0)]
    found = release_revisions(spark.createDataFrame(rows, SCHEMAS["area_totals"]))
    assert {tuple(r) for r in found.collect()} == {
        (first, "P", 2023, 2, 0, 0, 0, None), (second, "P", 2023, 1, 0, 1, 0, 0.0),
        (third, "P", 2023, 0, 3, 0, 1, 20.0)}


def test_a_national_figure_printed_twice_counts_once(spark):
    def row(book, count, rate):
        return book, "t", "2023–24", 2024, "Eastvale", "Persons ", "All ages 10+", "Total", "total", count, rate, "p", None

    rows = [row("a", 7.0, 1.0), row("b", 7.0, 2.0), row("c", None, 9.0)]
    found = national_fact(spark.createDataFrame(rows, SCHEMAS["national_offenders"])).collect()
    assert [(r.sex, r.offender_count, r.rate_per_100000_age_10_plus) for r in found] == [("Persons", 7.0, 2.0)]


def test_national_series_come_whole_from_their_newest_workbook(spark):
    from statpanel.plans.releases import consolidate

    rows = [("2020.xlsx", "T1", "2018–19", "Eastvale", 10.0, 1.0), ("2021.xlsx", "T1", "2018–19", "Eastvale", 12.0, 1.2),
            ("2022.xlsx", "T1", "2018–19", "Eastvale", 15.0, 1.5), ("2022.xlsx", "T1", "2019–20", "Eastvale", None, 9.0),
            ("2021.xlsx", "T1", "2019–20", "Eastvale", 20.0, 2.0), ("2021.xlsx", "T1", "2017–18", "Eastvale", 5.0, None),
            ("2020.xlsx", "T1", "2018–19", "Westmark", 7.0, None)]
    records = spark.createDataFrame(rows, "source_workbook string, source_table string, financial_year string, "
                                          "jurisdiction string, offender_count double, rate_per_100000_age_10_plus double")
    for name in ("sex", "age_group", "principal_offence"):
        records = records.withColumn(name, F.lit("x"))
    found = {(r.jurisdiction, r.financial_year): tuple(r)[6:] for r in consolidate(records).collect()}
    assert found == {("Eastvale", "2018–19"): ("2022.xlsx", 15.0, 1.5, 12.0, 3.0, 3),
                     ("Eastvale", "2019–20"): ("2022.xlsx", None, 9.0, 20.0, None, 1),
                     ("Westmark", "2018–19"): ("2020.xlsx", 7.0, None, None, None, 1)}


def test_rows_alone_with_their_key_stay_where_they_are(spark):
    from pyspark.sql import functions as F

    from statpanel.plans.gate import part_by_repeats

    rows = spark.range(2000).selectExpr("IF(id < 1990, id, id - 1990) AS k", "id AS v").repartition(4)
    alone, others = part_by_repeats(rows, [F.col("k")])
    held = {r.k for r in others.collect()}
    assert set(range(10)) <= held and len(held) < 20
    assert sorted(r.v for r in alone.unionByName(others).collect()) == list(range(2000))
