"""Datasets behind the spend dashboard and the ledger summaries.

All of them read the clean ledger and group on plain keys, so Spark
aggregates partially in every task before the shuffle; the one heavy
supplier costs one partial row per task, not a skewed partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import label, text_key
from ledgerhouse.functions.parsing import WITHHELD_TOKEN
from ledgerhouse.operators import cleaning
from ledgerhouse.operators.sizing import with_one_row
from ledgerhouse.plans.ledger import CLEAN_LEDGER_CTES, LEDGER_INPUT_COLUMNS, denylist_inputs, ledger_frame
from ledgerhouse.sources import tables
from ledgerhouse.sources.scratch import stored

MONEY_SUM = "decimal(38,2)"


def _spend():
    return F.sum("clean_amount").cast(MONEY_SUM)


def _rows():
    return F.count(F.lit(1))


def _year_month(df: DataFrame) -> DataFrame:
    """Dated lines with their year and month.

    Both come from one reference to the parsed date (see ``star.date_key``).
    """
    ym = df.withColumn("_ym", F.date_format("clean_date", "yyyyMM").cast("int")).where(F.col("_ym").isNotNull())
    return ym.withColumns({"year": (F.col("_ym") / 100).cast("int"), "month": (F.col("_ym") % 100).cast("int")}).drop("_ym")


def _by_member(ledger: DataFrame, source_col: str, label_col: str, keys=(), **measures) -> DataFrame:
    """Measures per dimension member (and ``keys``), with the member's label.

    A member is a text key; its label is the smallest spelling over all lines.
    Lines are added up by spelling first, so one pass over them gives both the
    measures and the labels.  Each measure is a pair: the aggregate over lines,
    and how such aggregates combine.
    """
    spelled = ledger.where(F.col(source_col).isNotNull()).groupBy(
        *keys, text_key(source_col).alias("_tk"), label(source_col).alias("_spelling")
    )
    totals = spelled.agg(*[lines.alias(name) for name, (lines, _) in measures.items()])
    labelled = totals.withColumn(label_col, F.min("_spelling").over(Window.partitionBy("_tk")))
    combined = labelled.groupBy(*keys, "_tk", label_col).agg(*[combine(name).alias(name) for name, (_, combine) in measures.items()])
    return combined.drop("_tk")


def _total(name):
    return F.sum(name).cast(MONEY_SUM)


def overview(ledger: DataFrame) -> DataFrame:
    return ledger.agg(
        _spend().alias("total_spend"),
        _rows().alias("payments"),
        F.count_distinct(F.when(F.col("clean_supplier").isNotNull(), text_key("clean_supplier"))).alias("suppliers"),
    )


def spend_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend, number of payments and number of suppliers."""
    return overview(ledger_frame(spark, data_dir))


def monthly_trend(ledger: DataFrame) -> DataFrame:
    return _year_month(ledger).groupBy("year", "month").agg(_spend().alias("spend"), _rows().alias("payments"))


def monthly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and payment count per calendar month."""
    return monthly_trend(ledger_frame(spark, data_dir))


def breakdown(ledger: DataFrame, source_col: str, label_col: str) -> DataFrame:
    """Spend, payments and share of the column's total spend per dimension member."""
    # One row per member, stored because the total is taken from it and joined back.
    per = stored(_by_member(ledger, source_col, label_col, spend=(_spend(), _total), payments=(_rows(), F.sum)))
    # The total over all members is the sum of the members' spends.
    total = per.agg(F.sum("spend").cast(MONEY_SUM).alias("_total"))
    t = F.col("_total")
    share = F.when((t != 0) & F.col("spend").isNotNull(), F.col("spend").cast("double") / t.cast("double"))
    return with_one_row(per, total).select(label_col, "spend", "payments", share.alias("share"))


def expense_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per expense type and its share of all typed spend."""
    return breakdown(ledger_frame(spark, data_dir), "clean_expense_type", "expense_type")


def expense_area_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per expense area and its share of all spend with an area."""
    return breakdown(ledger_frame(spark, data_dir), "clean_expense_area", "expense_area")


def entity_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and payments per publishing body (trimmed, case kept) and calendar month."""
    ledger = _year_month(ledger_frame(spark, data_dir)).where(F.col("entity").isNotNull())
    return ledger.groupBy(F.trim("entity").alias("entity"), "year", "month").agg(
        _spend().alias("spend"), _rows().alias("payments")
    )


def supplier_spend_by_entity_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, payments and suppliers per publishing body and expense type, partner bodies included.

    Lines are added up by body, type spelling and supplier in one pass; the rest works on those sums.
    """
    rows = tables.payment_rows(spark, data_dir, LEDGER_INPUT_COLUMNS).unionByName(
        tables.read_table(spark, data_dir, "partner_rows", LEDGER_INPUT_COLUMNS)
    )
    ledger = cleaning.clean_ledger(rows, *denylist_inputs(spark, data_dir)).where(F.col("clean_expense_type").isNotNull())
    sums = stored(
        ledger.groupBy(
            F.trim("entity").alias("entity"),
            text_key("clean_expense_type").alias("_tk"),
            label("clean_expense_type").alias("_spelling"),
            text_key("clean_supplier").alias("_supplier"),
        ).agg(_spend().alias("spend"), _rows().alias("payments"))
    )
    labels = sums.groupBy("_tk").agg(F.min("_spelling").alias("expense_type"))
    per = sums.where(F.col("entity").isNotNull()).groupBy("entity", "_tk").agg(
        _total("spend").alias("spend"), F.sum("payments").alias("payments"), F.count_distinct("_supplier").alias("suppliers")
    )
    whole = F.sum("spend").over(Window.partitionBy("entity"))  # one row per type of the body
    share = F.when(whole != 0, F.col("spend").cast("double") / whole.cast("double"))
    return per.withColumn("entity_share", share).join(labels, "_tk").select(
        "entity", "expense_type", "spend", "payments", "suppliers", "entity_share"
    )


def supplier_months(ledger: DataFrame) -> DataFrame:
    """Spend and payments per (year, month, supplier label) over dated lines."""
    dated = ledger.withColumn("_ym", F.date_format("clean_date", "yyyyMM").cast("int"))
    per = _by_member(dated, "clean_supplier", "supplier_name", ["_ym"], monthly_spend=(_spend(), _total), payments=(_rows(), F.sum))
    year, month = (F.col("_ym") / 100).cast("int"), (F.col("_ym") % 100).cast("int")
    return per.where("_ym IS NOT NULL").select(
        year.alias("year"), month.alias("month"), "supplier_name", "monthly_spend", "payments"
    )


def monthly_spend_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's spend and payment count per calendar month."""
    return supplier_months(ledger_frame(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per month, the spend of the ten largest suppliers and its share of all spend."""
    ledger = _year_month(ledger_frame(spark, data_dir)).where(F.col("clean_supplier").isNotNull())
    per = ledger.groupBy("year", "month", text_key("clean_supplier").alias("_tk")).agg(_spend().alias("s"))
    totals = per.groupBy("year", "month").agg(F.sum("s").cast(MONEY_SUM).alias("total_spend"))
    ranked = per.where(F.col("s").isNotNull()).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("year", "month").orderBy(F.col("s").desc()))
    )
    top = ranked.where(F.col("_rn") <= n).groupBy("year", "month").agg(F.sum("s").cast(MONEY_SUM).alias("ten_largest_spend"))
    out = totals.join(top, ["year", "month"], "left")
    share = F.when(
        F.col("total_spend").isNotNull() & (F.col("total_spend") != 0),
        F.coalesce(F.col("ten_largest_spend"), F.lit(0)).cast("double") / F.col("total_spend").cast("double"),
    )
    return out.select("year", "month", "total_spend", "ten_largest_spend", share.alias("ten_largest_share"))


def credit_notes_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers with refunds or credit notes: their count and total, and net spend."""
    ledger = ledger_frame(spark, data_dir)
    neg = F.col("clean_amount") < 0
    per = _by_member(
        ledger,
        "clean_supplier",
        "supplier_name",
        credit_notes=(F.count_if(neg), F.sum),
        credit_total=(F.sum(F.when(neg, F.col("clean_amount"))).cast(MONEY_SUM), _total),
        net_spend=(_spend(), _total),
    )
    return per.where(F.col("credit_notes") > 0).select("supplier_name", "credit_notes", "credit_total", "net_spend")


def supplier_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: first and last payment date, active months, payments and total spend."""
    ledger = ledger_frame(spark, data_dir).withColumn("_month", F.trunc("clean_date", "month"))
    months = _by_member(
        ledger,
        "clean_supplier",
        "supplier_name",
        ["_month"],
        first_payment=(F.min("clean_date"), F.min),
        last_payment=(F.max("clean_date"), F.max),
        payments=(_rows(), F.sum),
        total_spend=(_spend(), _total),
    )
    # Labels are unique, so they stand for their members from here on.
    return months.groupBy("supplier_name").agg(
        F.min("first_payment").alias("first_payment"),
        F.max("last_payment").alias("last_payment"),
        F.count("_month").alias("active_months"),
        F.sum("payments").alias("payments"),
        _total("total_spend").alias("total_spend"),
    ).select("supplier_name", "first_payment", "last_payment", "active_months", "payments", "total_spend")


def withheld_spend_by_month(spark: SparkSession, data_dir: str, token: str = WITHHELD_TOKEN) -> DataFrame:
    """Payments to individuals with withheld names, per calendar month."""
    ledger = _year_month(ledger_frame(spark, data_dir, token)).where(F.col("clean_supplier") == F.lit(token))
    return ledger.groupBy("year", "month").agg(_rows().alias("payments"), _spend().alias("spend"))


def spend_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and payments per year, per quarter and per month in one result."""
    ledger = _year_month(ledger_frame(spark, data_dir)).withColumn("quarter", F.quarter("clean_date"))
    rolled = ledger.rollup("year", "quarter", "month").agg(
        _spend().alias("spend"), _rows().alias("payments"), F.grouping_id().alias("_g")
    )
    grain = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter").when(F.col("_g") == 3, "year")
    return rolled.where(F.col("_g") < 7).select(
        grain.alias("grain"), "year", "quarter", "month", "spend", "payments"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LEDGER = CLEAN_LEDGER_CTES

SPEND_OVERVIEW_SQL = _LEDGER + r"""
SELECT CAST(sum(clean_amount) AS DECIMAL(38,2)) AS total_spend, count(*) AS payments,
    count(DISTINCT lower(rtrim(clean_supplier, ' '))) AS suppliers
FROM clean_ledger"""

MONTHLY_SPEND_TREND_SQL = _LEDGER + r"""
SELECT year(clean_date) AS year, month(clean_date) AS month,
    CAST(sum(clean_amount) AS DECIMAL(38,2)) AS spend, count(*) AS payments
FROM clean_ledger WHERE clean_date IS NOT NULL GROUP BY 1, 2"""

_BREAKDOWN = r"""
, keyed AS (
    SELECT lower(rtrim({col}, ' ')) AS tk, rtrim({col}, ' ') AS lb, clean_amount
    FROM clean_ledger WHERE {col} IS NOT NULL
),
total AS (SELECT CAST(sum(clean_amount) AS DECIMAL(38,2)) AS t FROM keyed)
SELECT min(lb) AS {label}, CAST(sum(clean_amount) AS DECIMAL(38,2)) AS spend, count(*) AS payments,
    CASE WHEN (SELECT t FROM total) <> 0 AND sum(clean_amount) IS NOT NULL
         THEN CAST(sum(clean_amount) AS DOUBLE) / CAST((SELECT t FROM total) AS DOUBLE) END AS share
FROM keyed GROUP BY tk"""

EXPENSE_TYPE_BREAKDOWN_SQL = _LEDGER + _BREAKDOWN.format(col="clean_expense_type", label="expense_type")
EXPENSE_AREA_BREAKDOWN_SQL = _LEDGER + _BREAKDOWN.format(col="clean_expense_area", label="expense_area")

ENTITY_MONTHLY_SPEND_SQL = _LEDGER + r"""
SELECT trim(entity, ' ') AS entity, year(clean_date) AS year, month(clean_date) AS month,
    CAST(sum(clean_amount) AS DECIMAL(38,2)) AS spend, count(*) AS payments
FROM clean_ledger WHERE entity IS NOT NULL AND clean_date IS NOT NULL GROUP BY 1, 2, 3"""

_SUPPLIER_KEYED = r""",
keyed AS (
    SELECT *, lower(rtrim(clean_supplier, ' ')) AS tk FROM clean_ledger WHERE clean_supplier IS NOT NULL
),
labels AS (SELECT tk, min(rtrim(clean_supplier, ' ')) AS supplier_name FROM keyed GROUP BY tk)"""

MONTHLY_SPEND_BY_SUPPLIER_SQL = _LEDGER + _SUPPLIER_KEYED + r"""
SELECT year(clean_date) AS year, month(clean_date) AS month, l.supplier_name,
    CAST(sum(clean_amount) AS DECIMAL(38,2)) AS monthly_spend, count(*) AS payments
FROM keyed k JOIN labels l USING (tk) WHERE clean_date IS NOT NULL GROUP BY 1, 2, 3"""

SUPPLIER_CONCENTRATION_SQL = _LEDGER + _SUPPLIER_KEYED + r""",
per AS (
    SELECT year(clean_date) AS year, month(clean_date) AS month, tk, sum(clean_amount) AS s
    FROM keyed WHERE clean_date IS NOT NULL GROUP BY 1, 2, 3
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY s DESC) AS rn FROM per WHERE s IS NOT NULL),
top AS (SELECT year, month, sum(s) AS top_s FROM ranked WHERE rn <= 10 GROUP BY 1, 2),
tot AS (SELECT year, month, sum(s) AS total_s FROM per GROUP BY 1, 2)
SELECT tot.year, tot.month, CAST(total_s AS DECIMAL(38,2)) AS total_spend, CAST(top_s AS DECIMAL(38,2)) AS ten_largest_spend,
    CASE WHEN total_s IS NOT NULL AND total_s <> 0 THEN CAST(coalesce(top_s, 0) AS DOUBLE) / CAST(total_s AS DOUBLE) END AS ten_largest_share
FROM tot LEFT JOIN top USING (year, month)"""

CREDIT_NOTES_BY_SUPPLIER_SQL = _LEDGER + _SUPPLIER_KEYED + r"""
SELECT l.supplier_name, count(*) FILTER (WHERE clean_amount < 0) AS credit_notes,
    CAST(sum(clean_amount) FILTER (WHERE clean_amount < 0) AS DECIMAL(38,2)) AS credit_total,
    CAST(sum(clean_amount) AS DECIMAL(38,2)) AS net_spend
FROM keyed k JOIN labels l USING (tk) GROUP BY l.supplier_name
HAVING count(*) FILTER (WHERE clean_amount < 0) > 0"""

SUPPLIER_ACTIVITY_SQL = _LEDGER + _SUPPLIER_KEYED + r"""
SELECT l.supplier_name, min(clean_date) AS first_payment, max(clean_date) AS last_payment,
    count(DISTINCT year(clean_date) * 100 + month(clean_date)) AS active_months,
    count(*) AS payments, CAST(sum(clean_amount) AS DECIMAL(38,2)) AS total_spend
FROM keyed k JOIN labels l USING (tk) GROUP BY l.supplier_name"""

WITHHELD_SPEND_BY_MONTH_SQL = _LEDGER + r"""
SELECT year(clean_date) AS year, month(clean_date) AS month, count(*) AS payments,
    CAST(sum(clean_amount) AS DECIMAL(38,2)) AS spend
FROM clean_ledger WHERE clean_date IS NOT NULL AND clean_supplier = 'WITHHELD' GROUP BY 1, 2"""

SPEND_TIME_ROLLUP_SQL = _LEDGER + r""",
dated AS (SELECT year(clean_date) AS y, quarter(clean_date) AS q, month(clean_date) AS m, clean_amount
          FROM clean_ledger WHERE clean_date IS NOT NULL)
SELECT 'year' AS grain, y AS year, CAST(NULL AS INTEGER) AS quarter, CAST(NULL AS INTEGER) AS month,
    CAST(sum(clean_amount) AS DECIMAL(38,2)) AS spend, count(*) AS payments FROM dated GROUP BY y
UNION ALL
SELECT 'quarter', y, q, NULL, CAST(sum(clean_amount) AS DECIMAL(38,2)), count(*) FROM dated GROUP BY y, q
UNION ALL
SELECT 'month', y, q, m, CAST(sum(clean_amount) AS DECIMAL(38,2)), count(*) FROM dated GROUP BY y, q, m"""


SUPPLIER_SPEND_BY_ENTITY_AND_TYPE_SQL = _LEDGER.replace(
    "FROM payment_rows", "FROM (SELECT * FROM payment_rows UNION ALL BY NAME SELECT * FROM partner_rows)"
) + r""",
of_type AS (SELECT *, trim(entity, ' ') AS e, lower(rtrim(clean_expense_type, ' ')) AS tk FROM clean_ledger WHERE clean_expense_type IS NOT NULL),
type_names AS (SELECT tk, min(rtrim(clean_expense_type, ' ')) AS expense_type FROM of_type GROUP BY tk),
per AS (
    SELECT e, tk, CAST(sum(clean_amount) AS DECIMAL(38,2)) AS spend, count(*) AS payments, count(DISTINCT lower(rtrim(clean_supplier, ' '))) AS suppliers
    FROM of_type WHERE e IS NOT NULL GROUP BY 1, 2
),
whole AS (SELECT e, sum(spend) AS total FROM per GROUP BY e)
SELECT e AS entity, expense_type, spend, payments, suppliers,
    CASE WHEN total <> 0 THEN CAST(spend AS DOUBLE) / CAST(total AS DOUBLE) END AS entity_share
FROM per JOIN type_names USING (tk) JOIN whole USING (e)"""
