"""Reshaping crosstab cell tables and long tables.

A crosstab arrives as a cell table ``(workbook, sheet, row, col, value)``.
Every operation keys on ``(workbook, sheet)`` explicitly, so sheets are
independent: row order is carried in ``row`` and ``col`` rather than in the
order rows happen to be read, and work spreads over sheets and workbooks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import number_or_null
from statpanel.functions.text import standardise_name, strip_footnotes, trim_ws

SHEET = ["workbook", "sheet"]


def header_cells(cells: DataFrame, header_row: int = 5) -> DataFrame:
    return cells.filter(F.col("row") == header_row)


def label_cells(cells: DataFrame, header_row: int = 5, label_col: int = 0) -> DataFrame:
    """Column-0 cells below the header: one per table row."""
    return cells.filter((F.col("col") == label_col) & (F.col("row") > header_row))


def sheet_to_table(cells: DataFrame, header_row: int = 5) -> DataFrame:
    """Cells below the header as named fields: the column name is the header cell
    of the same column, standardised; columns without a header give no rows."""
    names = header_cells(cells, header_row).select(*SHEET, "col", standardise_name("value").alias("column_name"))
    body = cells.filter(F.col("row") > header_row)
    return body.join(names, [*SHEET, "col"], "inner").select(*SHEET, "row", "col", "column_name", "value")


def block_columns(headers: DataFrame, key: str, limit: int | None = None,
                  min_members: int | None = None) -> DataFrame:
    """Count columns of a repeated block: the first cell of each distinct ``key``
    in column order, with the block width ``w`` (rates sit ``w`` columns right).

    ``headers`` has ``workbook, sheet, col`` and the parsed ``key``; ``limit``
    keeps the first members only and ``min_members`` drops sheets with fewer.
    """
    first = headers.filter(F.col(key).isNotNull()).groupBy(*SHEET, key).agg(F.min("col").alias("count_col"))
    w = Window.partitionBy(*SHEET)
    ordered = first.withColumn("_k", F.row_number().over(w.orderBy("count_col")))
    ordered = ordered.withColumn("_members", F.count("*").over(w))
    if min_members is not None:
        ordered = ordered.filter(F.col("_members") >= min_members)
    if limit is not None:
        ordered = ordered.filter(F.col("_k") <= limit)
    ordered = ordered.withColumn("width", F.max("count_col").over(w) - F.min("count_col").over(w) + 1)
    return ordered.select(*SHEET, key, "count_col", (F.col("count_col") + F.col("width")).alias("rate_col"))


def pair_values(rows: DataFrame, blocks: DataFrame, cells: DataFrame, key: str,
                keep_empty: bool) -> DataFrame:
    """For each table row and block member, the count and rate cells read as numbers.

    ``rows`` holds ``workbook, sheet, row`` plus any row attributes. Cells and rows are
    shuffled once, by sheet, and every table row gathers its numbers there. What the rows
    become by block member, many times as much, isn't shuffled, and windows or groups
    within a sheet can follow on the spot.
    """
    attrs = [c for c in rows.columns if c not in (*SHEET, "row")]
    numbers = cells.select(*SHEET, "row", F.struct("col", number_or_null("value").alias("num")).alias("_cell")).where(
        "_cell.num IS NOT NULL")
    both = rows.select(*SHEET, "row", F.struct(*attrs).alias("_attrs")).unionByName(numbers, allowMissingColumns=True)
    lines = both.repartition(*SHEET).groupBy(*SHEET, "row").agg(
        F.collect_set("_attrs").alias("_attrs"), F.collect_list("_cell").alias("_cells")).where(F.size("_attrs") > 0)
    members = blocks.groupBy(*SHEET).agg(F.collect_list(F.struct(key, "count_col", "rate_col")).alias("_members"))
    found = (lines.join(members, SHEET).select(*SHEET, "row", "_cells", "_members", F.inline("_attrs"))
             .select(*SHEET, "row", *attrs, "_cells", F.inline("_members")))

    def number(col: str) -> Column:
        return F.array_max(F.filter("_cells", lambda c: c["col"] == F.col(col))["num"])

    out = found.select(*SHEET, "row", *attrs, key, number("count_col").alias("offender_count"),
                       number("rate_col").alias("rate"))
    if not keep_empty:
        out = out.filter(F.col("offender_count").isNotNull() | F.col("rate").isNotNull())
    return out


def section_of(cells: DataFrame, sections: Mapping[str, str], header_row: int = 5,
               label_col: int = 0, section_col: int = 1) -> DataFrame:
    """Each column-0 row below the header with the section opened by the nearest
    section row above it in the same sheet (null when there is none).

    A section row has no (or an empty) column-0 cell and a known label in the
    next column; the label is matched footnotes removed, ignoring case.
    """
    body = cells.filter(F.col("row") > header_row)
    rows = body.groupBy(*SHEET, "row").agg(
        F.max(F.when(F.col("col") == label_col, F.col("value"))).alias("label"),
        F.max(F.when(F.col("col") == label_col, F.lit(1))).alias("_has_label"),
        F.max(F.when(F.col("col") == section_col, F.col("value"))).alias("_second"))
    key = F.lower(strip_footnotes("_second"))
    mapping = F.create_map(*[x for k, v in sections.items() for x in (F.lit(k.lower()), F.lit(v))])
    empty_label = F.col("_has_label").isNull() | (F.coalesce(trim_ws("label"), F.lit("")) == "")
    opened = F.when(empty_label, F.try_element_at(mapping, key))
    w = Window.partitionBy(*SHEET).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_opened", opened).withColumn("section", F.last("_opened", ignorenulls=True).over(w))
    return rows.filter(F.col("_has_label") == 1).select(*SHEET, "row", "label", "section")


def cut_at_first_total(rows: DataFrame, label: Column, within: Sequence[str] = SHEET) -> DataFrame:
    """Keep rows up to and including the first total row of each ``within`` group.

    ``is_total`` is 1 on that row. Groups without a total keep every row.
    """
    total = F.lower(label).startswith("total")
    cut = F.min(F.when(total, F.col("row"))).over(Window.partitionBy(*within))
    return (rows.withColumn("_cut", cut)
                .filter(F.col("_cut").isNull() | (F.col("row") <= F.col("_cut")))
                .withColumn("is_total", (F.col("row") == F.coalesce(F.col("_cut"), F.lit(-1))).cast("int"))
                .drop("_cut"))


def pivot_measure(df: DataFrame, index: Sequence[str], column: str, measure: str,
                  values: Sequence, names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: sum ``measure`` per index and listed ``column`` value, gaps as 0."""
    grid = df.groupBy(*index).pivot(column, list(values)).agg(F.sum(measure))
    labels = names or [str(v) for v in values]
    return grid.select(*index, *[F.coalesce(F.col(str(v)), F.lit(0)).alias(n) for v, n in zip(values, labels)])


def share_matrix(df: DataFrame, index: str, column: str, measure: str, top_n: int,
                 rank_by: str | None = None) -> DataFrame:
    """Each ``column`` member's % share of the ``index`` member's total, for the
    ``top_n`` index members with the largest ``rank_by`` (default ``measure``)
    sum, ties by name; every column member present appears for every chosen
    index member (0 where it has no rows, null where the total is 0).

    The chosen members are at most ``top_n`` rows, gathered into one array and
    laid against the column members, so no join pairs every row with every other.
    """
    from statpanel.functions.numbers import pct
    from statpanel.operators.ranking import top_k

    by = rank_by or measure
    sums = [F.sum(measure).alias("_cell")] + ([F.sum(by).alias("_rank_cell")] if by != measure else [])
    cells = df.groupBy(index, column).agg(*sums)
    rank_col = "_rank_cell" if by != measure else "_cell"
    totals = cells.groupBy(index).agg(F.sum("_cell").alias("_total"), F.sum(rank_col).alias("_rank"))
    chosen = top_k(totals, [F.col("_rank").desc_nulls_last(), F.col(index).asc()], top_n, "_k")
    listed = chosen.agg(F.collect_list(F.struct(index, "_total"))).scalar()
    grid = cells.select(column).distinct().select(column, F.inline(listed))
    out = grid.join(cells.select(index, column, "_cell"), [index, column], "left")
    return out.select(index, column, pct(F.coalesce(F.col("_cell"), F.lit(0)), F.col("_total")).alias("share_pct"))
