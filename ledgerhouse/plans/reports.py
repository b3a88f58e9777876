"""The four report procedures over the star schema, their variants and exports.

Every report aggregates the fact on integer keys first and attaches
dimension labels to the (much smaller) aggregate afterwards.  Year, month
and month name come from the fact's ``month_key``; a fact row with no date
has no month key and drops out of the reports that group by month, as an
inner join with the date dimension would drop it.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.config import new_run_id, output_root
from ledgerhouse.functions.keys import text_key
from ledgerhouse.operators.ranking import (
    movement,
    previous_value,
    rank_desc_in_large_groups,
    running_total,
    top_n_per_group,
)
from ledgerhouse.operators.sizing import with_one_row
from ledgerhouse.operators.star import Star, month_name
from ledgerhouse.plans.ledger import CLEAN_LEDGER_CTES, spend_star
from ledgerhouse.sources import sinks

MONEY_SUM = "decimal(38,2)"


def _year(mk="month_key"):
    return (F.col(mk) / 100).cast("int")


def _month(mk="month_key"):
    return (F.col(mk) % 100).cast("int")


def _dated(star: Star, key_col: str, start=None, end=None) -> DataFrame:
    return in_period(star.fact, start, end).where(F.col("date_key").isNotNull() & F.col(key_col).isNotNull())


def in_period(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Fact rows dated from ``start`` to ``end``, both inclusive; all rows without bounds.

    The bounds are put on the month as well, which prunes a stored fact's partitions.
    """
    for bound, test in ((start, F.Column.__ge__), (end, F.Column.__le__)):
        if bound is not None:
            key = _date_key_of(bound)
            fact = fact.where(test(F.col("month_key"), key // 100) & test(F.col("date_key"), key))
    return fact


def _date_key_of(d) -> int:
    if isinstance(d, str):
        d = datetime.date.fromisoformat(d)
    return d.year * 10000 + d.month * 100 + d.day


# ---------------------------------------------------------------- top suppliers


def top_suppliers(star: Star, n: int = 3, start=None, end=None) -> DataFrame:
    """The ``n`` suppliers with the largest total spend; undated lines count unless a period is given.

    Ties are broken by the supplier's text key; NULL totals come last.
    """
    totals = (
        in_period(star.fact, start, end)
        .where(F.col("supplier_key").isNotNull())
        .groupBy("supplier_key")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("total_spend"))
    )
    named = totals.join(star.dim_supplier, "supplier_key")
    return (
        named.orderBy(F.col("total_spend").desc_nulls_last(), text_key("supplier_name"))
        .limit(n)
        .select("supplier_name", "total_spend")
    )


def monthly_supplier_spend(star: Star, start=None, end=None) -> DataFrame:
    """Spend per (month_key, supplier_key) over dated lines."""
    return (
        _dated(star, "supplier_key", start, end)
        .groupBy("month_key", "supplier_key")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("monthly_spend"))
    )


def top_suppliers_by_month(star: Star, n: int = 3, chronological: bool = False, start=None, end=None) -> DataFrame:
    """Suppliers ranked ``n`` or better by spend within each month.

    Ordered by year, month name alphabetically (so August precedes July) and
    rank; ``chronological=True`` orders by month number instead.
    """
    top = top_n_per_group(monthly_supplier_spend(star, start, end), ["month_key"], "monthly_spend", n)
    named = top.join(star.dim_supplier, "supplier_key").select(
        _year().alias("year"),
        month_name(_month()).alias("month_name"),
        "supplier_name",
        "monthly_spend",
        "rank_position",
        "month_key",
    )
    order = ["year", "month_key" if chronological else "month_name", "rank_position", "supplier_name"]
    return named.orderBy(*order).drop("month_key")


# ---------------------------------------------------------------- expense types above average


def expense_type_totals(star: Star, start=None, end=None) -> DataFrame:
    return (
        _dated(star, "expense_type_key", start, end)
        .groupBy("expense_type_key")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("two_month_spend"))
    )


def _type_stats(totals: DataFrame) -> DataFrame:
    return totals.agg(
        F.count("two_month_spend").alias("type_count"),
        F.sum("two_month_spend").cast(MONEY_SUM).alias("grand_total"),
    )


def mean_of_totals(star: Star, start=None, end=None) -> DataFrame:
    """type_count, grand_total and their ratio rounded half away from zero to 6 places."""
    stats = _type_stats(expense_type_totals(star, start, end))
    mean = F.when(
        F.col("type_count") > 0,
        F.round(F.col("grand_total").cast("decimal(38,2)") / F.col("type_count").cast("decimal(20,0)"), 6),
    ).cast("decimal(38,6)")
    return stats.select("type_count", "grand_total", mean.alias("mean_total"))


def types_above_average(star: Star, start=None, end=None) -> DataFrame:
    """Expense types whose total is strictly above the mean type total.

    Compared exactly as ``total * count > grand total``.  Despite the
    report's historical name the default period is all months.
    """
    totals = expense_type_totals(star, start, end)
    above = with_one_row(totals, _type_stats(totals)).where(
        F.col("two_month_spend") * F.col("type_count") > F.col("grand_total")
    )
    return (
        above.join(star.dim_expense_type, "expense_type_key")
        .select("expense_type", "two_month_spend")
        .orderBy(F.col("two_month_spend").desc(), "expense_type")
    )


def json_document(above: DataFrame, root: str = "ExpenseTypesAboveAverage") -> DataFrame:
    """One row: the above-average types as a JSON document under ``root``.

    The document is a single value by nature; it holds one entry per
    expense type, which the type dimension bounds.
    """
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("two_month_spend").alias("s"), F.col("expense_type").alias("t"))),
        asc=False,
    )
    objects = F.transform(entries, lambda e: F.struct(e["t"].alias("ExpenseType"), e["s"].alias("TwoMonthSpend")))
    return above.agg(F.to_json(F.struct(objects.alias(root))).alias("json_text"))


# ---------------------------------------------------------------- expense area rank movement


def area_rank_movement(star: Star, n: int = 10, previous: str = "last_appearance", start=None, end=None) -> DataFrame:
    """Top ``n`` expense areas per month with their movement.

    ``previous='last_appearance'`` compares with the area's latest earlier
    top-``n`` month however old; ``'calendar_month'`` only with the month
    immediately before, so an area returning after a gap is 'New'.
    """
    monthly = (
        _dated(star, "expense_area_key", start, end)
        .groupBy("month_key", "expense_area_key")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("monthly_spend"))
    )
    top = top_n_per_group(monthly, ["month_key"], "monthly_spend", n)
    month_index = _year() * 12 + _month()
    top = top.withColumn("_mi", month_index)
    prev_rank = previous_value(["expense_area_key"], ["month_key"], "rank_position")
    if previous == "calendar_month":
        prev_mi = previous_value(["expense_area_key"], ["month_key"], "_mi")
        prev_rank = F.when(prev_mi == F.col("_mi") - 1, prev_rank)
    elif previous != "last_appearance":
        raise ValueError(f"unknown previous mode {previous!r}")
    moved = top.withColumn("previous_rank", prev_rank.cast("bigint"))
    label, positions = movement()
    named = moved.join(star.dim_expense_area, "expense_area_key")
    return named.select(
        _year().alias("year"),
        month_name(_month()).alias("month_name"),
        "expense_area",
        "monthly_spend",
        "rank_position",
        "previous_rank",
        label.alias("movement"),
        positions.alias("positions_moved"),
        "month_key",
    ).orderBy("year", "month_key", "rank_position", "expense_area").drop("month_key")


# ---------------------------------------------------------------- supplier time hierarchy


def time_hierarchy(star: Star, reset_yearly: bool = False, start=None, end=None) -> DataFrame:
    """Monthly and cumulative supplier spend, supplier-months ranked within each year.

    The running total spans all years unless ``reset_yearly``, and begins
    with the period if one is given.
    """
    monthly = monthly_supplier_spend(star, start, end).withColumn("year", _year())
    entity = ["supplier_key", "year"] if reset_yearly else ["supplier_key"]
    cumulative = monthly.withColumn(
        "cumulative_spend", running_total(entity, ["month_key"], "monthly_spend").cast(MONEY_SUM)
    )
    ranked = rank_desc_in_large_groups(cumulative, "year", "cumulative_spend", "supplier_rank")
    named = ranked.join(star.dim_supplier, "supplier_key")
    return named.select(
        "year",
        month_name(_month()).alias("month_name"),
        "supplier_name",
        "monthly_spend",
        "cumulative_spend",
        "supplier_rank",
    ).orderBy("year", "supplier_rank", "supplier_name")


TIME_HIERARCHY_ORDER = ["year", "supplier_rank", "supplier_name"]

TIME_HIERARCHY_SCHEMA = (
    "year int, month_name string, supplier_name string, monthly_spend decimal(38,2), "
    "cumulative_spend decimal(38,2), supplier_rank bigint"
)


# ---------------------------------------------------------------- jobs over the landed tables


def top_suppliers_overall(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three suppliers with the largest total spend across the whole ledger."""
    return top_suppliers(spend_star(spark, data_dir, "clean_supplier"), n)


def top_suppliers_monthly(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Suppliers ranked by spend within each month, top three kept, ties included."""
    return top_suppliers_by_month(spend_star(spark, data_dir, "clean_supplier"), n)


def expense_types_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense types whose total spend is strictly above the average type total."""
    return types_above_average(spend_star(spark, data_dir, "clean_expense_type"))


def expense_types_above_average_period(
    spark: SparkSession, data_dir: str, start: str = "2016-02-01", end: str = "2016-03-31"
) -> DataFrame:
    """As ``expense_types_above_average`` over a chosen period, bounds inclusive."""
    return types_above_average(spend_star(spark, data_dir, "clean_expense_type", by_day=True), start, end)


def expense_type_mean_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean expense type total that the above-average report compares against."""
    return mean_of_totals(spend_star(spark, data_dir, "clean_expense_type"))


def expense_area_rank_movement(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ten expense areas per month, moved against their last top-ten month."""
    return area_rank_movement(spend_star(spark, data_dir, "clean_expense_area"), n)


def expense_area_rank_movement_calendar(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ten expense areas per month, moved against the calendar month before only."""
    return area_rank_movement(spend_star(spark, data_dir, "clean_expense_area"), n, previous="calendar_month")


def supplier_time_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier monthly and cumulative spend, ranked within each year."""
    return time_hierarchy(spend_star(spark, data_dir, "clean_supplier"))


def supplier_time_hierarchy_yearly_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier monthly and year-to-date spend, ranked within each year."""
    return time_hierarchy(spend_star(spark, data_dir, "clean_supplier"), reset_yearly=True)


def export_above_average_json(spark: SparkSession, data_dir: str, path: str = None) -> DataFrame:
    """Write the above-average expense types as one JSON document; returns it as one row."""
    doc = json_document(types_above_average(spend_star(spark, data_dir, "clean_expense_type")))
    path = path or f"{output_root(spark)}/exports/expense_types_above_average/run={new_run_id()}"
    sinks.export_json_document(doc, path)
    return spark.read.text(path).withColumnRenamed("value", "json_text")


def export_time_hierarchy_csv(spark: SparkSession, data_dir: str, path: str = None) -> DataFrame:
    """Write the supplier time-hierarchy report as CSV in report order; returns the rows read back."""
    report = time_hierarchy(spend_star(spark, data_dir, "clean_supplier"))
    path = path or f"{output_root(spark)}/exports/supplier_time_hierarchy/run={new_run_id()}"
    sinks.export_csv(report, path, TIME_HIERARCHY_ORDER)
    return sinks.read_csv(spark, path, TIME_HIERARCHY_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LABELLED_CTES = CLEAN_LEDGER_CTES + r""",
supplier_labels AS (
    SELECT lower(rtrim(clean_supplier, ' ')) AS tk, min(rtrim(clean_supplier, ' ')) AS supplier_name
    FROM clean_ledger WHERE clean_supplier IS NOT NULL GROUP BY 1
),
type_labels AS (
    SELECT lower(rtrim(clean_expense_type, ' ')) AS tk, min(rtrim(clean_expense_type, ' ')) AS expense_type
    FROM clean_ledger WHERE clean_expense_type IS NOT NULL GROUP BY 1
),
area_labels AS (
    SELECT lower(rtrim(clean_expense_area, ' ')) AS tk, min(rtrim(clean_expense_area, ' ')) AS expense_area
    FROM clean_ledger WHERE clean_expense_area IS NOT NULL GROUP BY 1
),
supplier_months AS (
    SELECT year(clean_date) AS year, month(clean_date) AS month, l.supplier_name,
        CAST(sum(clean_amount) AS DECIMAL(38,2)) AS monthly_spend
    FROM clean_ledger c JOIN supplier_labels l ON lower(rtrim(c.clean_supplier, ' ')) = l.tk
    WHERE clean_date IS NOT NULL
    GROUP BY 1, 2, 3
),
type_totals AS (
    SELECT l.expense_type, CAST(sum(clean_amount) AS DECIMAL(38,2)) AS two_month_spend
    FROM clean_ledger c JOIN type_labels l ON lower(rtrim(c.clean_expense_type, ' ')) = l.tk
    WHERE clean_date IS NOT NULL
    GROUP BY 1
)"""

TOP_SUPPLIERS_OVERALL_SQL = _LABELLED_CTES + r"""
SELECT l.supplier_name, CAST(sum(clean_amount) AS DECIMAL(38,2)) AS total_spend
FROM clean_ledger c JOIN supplier_labels l ON lower(rtrim(c.clean_supplier, ' ')) = l.tk
GROUP BY l.tk, l.supplier_name
ORDER BY total_spend DESC NULLS LAST, l.tk
LIMIT 3"""

TOP_SUPPLIERS_MONTHLY_SQL = _LABELLED_CTES + r"""
SELECT year, monthname(make_date(year, month, 1)) AS month_name, supplier_name, monthly_spend, rank_position
FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY monthly_spend DESC NULLS LAST) AS BIGINT) AS rank_position
    FROM supplier_months
)
WHERE rank_position <= 3
ORDER BY year, month_name, rank_position, supplier_name"""

EXPENSE_TYPES_ABOVE_AVERAGE_SQL = _LABELLED_CTES + r"""
SELECT expense_type, two_month_spend FROM type_totals
WHERE two_month_spend * (SELECT count(two_month_spend) FROM type_totals) > (SELECT sum(two_month_spend) FROM type_totals)
ORDER BY two_month_spend DESC, expense_type"""

EXPENSE_TYPES_ABOVE_AVERAGE_PERIOD_SQL = _LABELLED_CTES + r""",
period_totals AS (
    SELECT l.expense_type, CAST(sum(clean_amount) AS DECIMAL(38,2)) AS two_month_spend
    FROM clean_ledger c JOIN type_labels l ON lower(rtrim(c.clean_expense_type, ' ')) = l.tk
    WHERE clean_date BETWEEN DATE '2016-02-01' AND DATE '2016-03-31'
    GROUP BY 1
)
SELECT expense_type, two_month_spend FROM period_totals
WHERE two_month_spend * (SELECT count(two_month_spend) FROM period_totals) > (SELECT sum(two_month_spend) FROM period_totals)
ORDER BY two_month_spend DESC, expense_type"""

EXPENSE_TYPE_MEAN_TOTAL_SQL = _LABELLED_CTES + r"""
SELECT count(two_month_spend) AS type_count,
    CAST(sum(two_month_spend) AS DECIMAL(38,2)) AS grand_total,
    CASE WHEN count(two_month_spend) > 0 THEN
        CAST(round(CAST(sum(two_month_spend) AS DECIMAL(38,8)) / count(two_month_spend), 6) AS DECIMAL(38,6)) END AS mean_total
FROM type_totals"""

_AREA_RANKED_CTES = _LABELLED_CTES + r""",
area_months AS (
    SELECT year(clean_date) AS year, month(clean_date) AS month, l.expense_area,
        CAST(sum(clean_amount) AS DECIMAL(38,2)) AS monthly_spend
    FROM clean_ledger c JOIN area_labels l ON lower(rtrim(c.clean_expense_area, ' ')) = l.tk
    WHERE clean_date IS NOT NULL
    GROUP BY 1, 2, 3
),
area_top AS (
    SELECT * FROM (
        SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY monthly_spend DESC NULLS LAST) AS BIGINT) AS rank_position
        FROM area_months
    ) WHERE rank_position <= 10
),
area_prev AS (
    SELECT *,
        lag(rank_position) OVER (PARTITION BY expense_area ORDER BY year, month) AS lag_rank,
        lag(year * 12 + month) OVER (PARTITION BY expense_area ORDER BY year, month) AS lag_index
    FROM area_top
)"""

_MOVEMENT_SELECT = r"""
SELECT year, monthname(make_date(year, month, 1)) AS month_name, expense_area, monthly_spend, rank_position,
    previous_rank,
    CASE WHEN previous_rank IS NULL THEN 'New' WHEN rank_position < previous_rank THEN 'Up'
         WHEN rank_position > previous_rank THEN 'Down' ELSE 'No Change' END AS movement,
    CAST(abs(rank_position - previous_rank) AS BIGINT) AS positions_moved
FROM moved
ORDER BY year, month, rank_position, expense_area"""

EXPENSE_AREA_RANK_MOVEMENT_SQL = _AREA_RANKED_CTES + r""",
moved AS (SELECT *, CAST(lag_rank AS BIGINT) AS previous_rank FROM area_prev)""" + _MOVEMENT_SELECT

EXPENSE_AREA_RANK_MOVEMENT_CALENDAR_SQL = _AREA_RANKED_CTES + r""",
moved AS (
    SELECT *, CAST(CASE WHEN lag_index = year * 12 + month - 1 THEN lag_rank END AS BIGINT) AS previous_rank
    FROM area_prev
)""" + _MOVEMENT_SELECT

_TIME_HIERARCHY_SELECT = r"""
SELECT year, monthname(make_date(year, month, 1)) AS month_name, supplier_name, monthly_spend, cumulative_spend,
    CAST(rank() OVER (PARTITION BY year ORDER BY cumulative_spend DESC NULLS LAST) AS BIGINT) AS supplier_rank
FROM cumulative
ORDER BY year, supplier_rank, supplier_name"""

SUPPLIER_TIME_HIERARCHY_SQL = _LABELLED_CTES + r""",
cumulative AS (
    SELECT *, CAST(sum(monthly_spend) OVER (PARTITION BY supplier_name ORDER BY year, month
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_spend
    FROM supplier_months
)""" + _TIME_HIERARCHY_SELECT

SUPPLIER_TIME_HIERARCHY_YEARLY_RESET_SQL = _LABELLED_CTES + r""",
cumulative AS (
    SELECT *, CAST(sum(monthly_spend) OVER (PARTITION BY supplier_name, year ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_spend
    FROM supplier_months
)""" + _TIME_HIERARCHY_SELECT

EXPORT_TIME_HIERARCHY_CSV_SQL = SUPPLIER_TIME_HIERARCHY_SQL
