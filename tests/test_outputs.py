"""Queries without a SQL statement, checked by brute force, round trips or invariants."""

import json
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statpanel.plans import areas, crosstabs, marts, offences, statewide, storage, summaries
from statpanel.plans.base import current_area_rows, table
from statpanel.sources.sinks import export_json


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_within_five_percent(spark, root):
    est = {r.year: r.suburbs_estimate for r in offences.approx_distinct_suburbs(spark, root).collect()}
    so = table(spark, root, "suburb_offences").filter(F.col("year").isNotNull() & F.col("offence_count").isNotNull())
    exact = so.groupBy("year").agg(F.count_distinct(F.trim("local_government_area"), F.trim("suburb_town_name")))
    for year, n in exact.collect():
        assert abs(est[year] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, root):
    got = {r.year: r for r in areas.approx_area_rate_quantiles(spark, root).collect()}
    rows = current_area_rows(table(spark, root, "area_totals"), "Recorded offences").filter(
        F.col("rate_per_100_000_population").isNotNull())
    by_year = {}
    for r in rows.select("year", "rate_per_100_000_population").collect():
        by_year.setdefault(r[0], []).append(r[1])
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        for q, name in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = getattr(got[year], name)
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def _brute_force_periods(cells):
    """Period sheets parsed in plain Python: (workbook, sheet, row, fy) -> (count, rate)."""
    pattern = re.compile(r"(20[0-9]{2})[-–—]([0-9]{2})")
    sheets = {}
    for wb, sh, r, c, v in cells:
        sheets.setdefault((wb, sh), {})[(r, c)] = v
    out = {}
    for key, grid in sheets.items():
        first = {}
        for (r, c), v in sorted(grid.items(), key=lambda x: x[0][1]):
            m = pattern.search(v) if r == 5 else None
            if m:
                first.setdefault(f"{m.group(1)}–{m.group(2)}", c)
        if len(first) < 17:
            continue
        cols = sorted(first.items(), key=lambda x: x[1])[:17]
        width = cols[-1][1] - cols[0][1] + 1

        def num(v):
            try:
                return float(v) if v is not None and re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", v) else None
            except ValueError:
                return None
        for (r, c), v in grid.items():
            if c != 0 or r <= 5:
                continue
            for fy, cc in cols:
                n, rate = num(grid.get((r, cc))), num(grid.get((r, cc + width)))
                if n is not None or rate is not None:
                    out[(key[0], key[1], r, fy)] = (n, rate)
    return out


def test_period_unpivot_matches_brute_force(spark, root):
    cells = [tuple(r) for r in table(spark, root, "sheet_cells").collect()]
    want = _brute_force_periods(cells)
    got = {(r.workbook, r.sheet, r.row, r.financial_year): (r.offender_count, r.rate)
           for r in crosstabs.unpivot_period_blocks(spark, root).collect()}
    assert got == want


def test_tidy_records_are_unique_and_classified(spark, root):
    tidy = crosstabs.tidy_national_workbooks(spark, root)
    key = ["source_workbook", "source_table", "financial_year", "jurisdiction", "sex", "age_group",
           "principal_offence"]
    assert tidy.count() == tidy.select(*key).distinct().count() > 0
    assert tidy.filter(F.col("offence_level").isNull() | F.col("year_end").isNull()).count() == 0
    assert tidy.filter(F.col("principal_offence").rlike(r"\([A-Za-z]{1,3}\)")).count() == 0


def test_long_mart_shape(spark, root):
    mart = marts.build_long_mart(spark, root)
    assert len(mart.columns) == 28
    names = [r[0] for r in mart.select("dataset").distinct().collect()]
    assert len(names) == 24 and set(names) == set(marts.DATASETS)
    area = mart.filter(F.col("dataset").startswith("area_") & F.col("figure").isNull())
    assert area.count() == 0
    products = {r[0] for r in mart.filter(F.col("dataset") == "product_trends")
                .select("product").distinct().collect()}
    assert products == {"Recorded offences", "Criminal incidents", "Alleged offender incidents"}


def test_headline_counts_match_stacked_products(spark, root):
    k = marts.headline_kpis(spark, root).collect()
    assert len(k) == 1
    s = statewide.stack_products(spark, root)
    latest = s.agg(F.max("year")).collect()[0][0]
    got = {r.product: r.measure_count for r in s.filter(F.col("year") == latest).collect()}
    assert k[0].latest_year == latest
    assert k[0].offences_count == got["Recorded offences"]
    assert k[0].incidents_count == got["Criminal incidents"]


def test_json_records_round_trip_with_nulls(spark, root):
    target = tempfile.mkdtemp(prefix="statpanel-test-")
    mart = marts.build_long_mart(spark, root)
    manifest = {r.dataset: r.records for r in export_json(spark, mart, target, "dataset", marts.DATASETS).collect()}
    expected = {r[0]: r[1] for r in mart.groupBy("dataset").count().collect()}
    assert manifest == expected
    sample = spark.read.text(f"{target}/*/*.json").first()
    record = json.loads(sample[0])
    assert len(record) == 27 and any(v is None for v in record.values())


def test_extracts_round_trip(spark, root):
    frames = storage.extract_frames(spark, root)
    got = {r.name: r.row_count for r in storage.export_extracts(spark, root).collect()}
    assert got == {name: df.count() for name, df in frames.items()}


def test_star_schema_keeps_fact_totals(spark, root):
    target = tempfile.mkdtemp(prefix="statpanel-test-")
    database = "star_" + target.rsplit("-", 1)[-1]
    manifest = {r.table_name: r for r in storage.publish_star(spark, root, target, database).collect()}
    kinds = [r.kind for r in manifest.values()]
    assert (kinds.count("dimension"), kinds.count("fact"), kinds.count("view")) == (3, 4, 4)
    fact = offences.annual_totals(spark, root).agg(F.sum("offence_count")).collect()[0][0]
    stored = spark.table(f"{database}.fact_offences").agg(F.sum("offence_count")).collect()[0][0]
    assert stored == fact
    for name in ("fact_offences", "fact_criminal_incidents", "fact_alleged_offender_incidents"):
        rows = spark.table(f"{database}.{name}")
        assert rows.where("lga_key IS NULL OR offence_key IS NULL").count() == 0
        assert rows.count() == rows.select("year", "lga_key", "offence_key").distinct().count() == manifest[name].row_count


def test_reduced_tables_give_the_same_results(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        whole = f"{data_dir}/{folder}"
        reduced = summaries.reduced_tables(spark, whole)
        for query in (offences.annual_change, offences.division_breakdown, offences.subdivision_change,
                      offences.fastest_moving_subgroups, offences.dominant_division, areas.area_product_profile,
                      areas.area_year_change, areas.long_term_change, areas.metro_regional_summary, areas.top_areas):
            assert sorted(map(str, query(spark, reduced).collect())) == sorted(map(str, query(spark, whole).collect()))


def test_quantiles_equal_numpy(spark):
    import numpy as np

    from statpanel.operators.aggregate import describe_measures

    pick = np.random.default_rng(1)
    for size in (1, 2, 3, 50, 1001):
        a, b = pick.integers(0, 30, size).astype(float), pick.normal(size=size)
        df = spark.createDataFrame([(float(x), float(y), None) for x, y in zip(a, b)], "a double, b double, c double")
        found = {r.measure: r for r in describe_measures(df.union(df.limit(0)), ["a", "b", "c"]).collect()}
        for name, values in (("a", a), ("b", b)):
            assert np.allclose([found[name][f"p{p}"] for p in (25, 50, 75)], np.quantile(values, [0.25, 0.5, 0.75]))
        assert found["c"].n == 0 and found["c"].p50 is None


def test_extracts_profile_the_tables_once(spark, root):
    frames = storage.extract_frames(spark, root)
    assert "parquet" not in frames["Score quality"]._jdf.queryExecution().executedPlan().toString().lower()
    assert frames["Score quality"].count() == 1 and frames["Profile tables"].count() == 5


def test_partitioned_tables_are_written_without_sorting(spark, tmp_path, monkeypatch):
    from statpanel.sources import sinks

    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(name), sinks.write_parquet
    monkeypatch.setattr(sinks, "write_parquet", lambda *a, **k: (seen.append(int(spark.conf.get(name))), write(*a, **k)))
    rows = spark.range(1000).selectExpr("id", "id % 40 AS part")
    sinks.write_tables(spark, {"rows": rows}, str(tmp_path), {"rows": ["part"]})
    assert seen == [sinks.OPEN_PARTITIONS] and spark.conf.get(name) == before
    stored = spark.read.parquet(f"{tmp_path}/rows")
    assert sorted(map(tuple, stored.select("id", "part").collect())) == [(i, i % 40) for i in range(1000)]
