"""The star schema: four dimensions and the payment fact.

Dimension members are the distinct text keys of a column (trailing spaces
removed, lower-cased); a member's label is the smallest trailing-trimmed
spelling in code-point order.

A surrogate key is a hash of the text key in the upper half of the positive
longs.  Assigning keys needs no global numbering pass (which would funnel
every member through one task), the fact load computes its keys from its own
columns without joining the dimensions, and a member keeps its key across
rebuilds and incremental loads.  Members whose hashes collide get numbers
from the lower half instead (``numbered_members``), so no two share a key.

``monthly_totals`` are the partial sums of the ledger: lines and spend by
month and spelling.  They are small, add up over any number of loads, and are
all that the dimensions and the spend reports need.
"""

from collections import namedtuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import label, text_key

_HALF = 1 << 62

Star = namedtuple("Star", ["fact", "dim_date", "dim_supplier", "dim_expense_type", "dim_expense_area"])

#: (table, ledger column, key column, label column) of the dimensions with names.
NAMED = [
    ("dim_supplier", "clean_supplier", "supplier_key", "supplier_name"),
    ("dim_expense_type", "clean_expense_type", "expense_type_key", "expense_type"),
    ("dim_expense_area", "clean_expense_area", "expense_area_key", "expense_area"),
]


def member_hash(key: Column) -> Column:
    return F.xxhash64(key)


def surrogate_key(key: Column, numbered: dict = None) -> Column:
    """A positive bigint for a text key; NULL for a NULL key.

    ``numbered`` has the text keys whose hashes collide, with their numbers.
    """
    hashed = F.when(key.isNotNull(), F.pmod(member_hash(key), F.lit(_HALF)) + F.lit(_HALF))
    if not numbered:
        return hashed
    pairs = [F.lit(x) for pair in numbered.items() for x in pair]
    return F.coalesce(F.element_at(F.create_map(*pairs), key), hashed).cast("bigint")


def text_is_key(key: Column, numbered: dict = None) -> Column:
    """The text key itself, for results that only live as long as a query."""
    return key


def date_key(d: Column) -> Column:
    """yyyyMMdd as an int.

    Written with a single reference to ``d``: when ``d`` is a parsing
    expression, Catalyst copies it into every reference (and into filters it
    pushes down), so each extra reference would parse the text again.
    """
    return F.date_format(d, "yyyyMMdd").cast("int")


def month_key(d: Column) -> Column:
    """yyyyMM as an int."""
    return F.date_format(d, "yyyyMM").cast("int")


def month_name(month: Column) -> Column:
    """Full English month name ('July') of a month number."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def _calendar(dates: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return dates.select(
        date_key(d).cast("int").alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per observed payment date; no calendar is filled in."""
    dates = clean.select(F.col("clean_date").alias("full_date"))
    return _calendar(dates.where(F.col("full_date").isNotNull()).distinct())


def member_labels(df: DataFrame, source_col: str, label_col: str) -> DataFrame:
    """(``_tk``, label) for every member: the smallest trailing-trimmed spelling
    of each text key.

    Spellings are de-duplicated with a hash aggregate first, so the string
    minimum (which Spark computes by sorting) only sees distinct spellings,
    never the payment lines themselves.
    """
    spellings = (
        df.where(F.col(source_col).isNotNull())
        .select(text_key(source_col).alias("_tk"), label(source_col).alias(label_col))
        .distinct()
    )
    return spellings.groupBy("_tk").agg(F.min(label_col).alias(label_col))


def _dimension(clean: DataFrame, table: str, key, numbered: dict) -> DataFrame:
    source_col, key_col, name_col = next(rest for t, *rest in NAMED if t == table)
    members = member_labels(clean, source_col, name_col)
    return members.select(key(F.col("_tk"), (numbered or {}).get(table)).alias(key_col), name_col)


def dim_supplier(clean: DataFrame, key=surrogate_key, numbered: dict = None) -> DataFrame:
    return _dimension(clean, "dim_supplier", key, numbered)


def dim_expense_type(clean: DataFrame, key=surrogate_key, numbered: dict = None) -> DataFrame:
    return _dimension(clean, "dim_expense_type", key, numbered)


def dim_expense_area(clean: DataFrame, key=surrogate_key, numbered: dict = None) -> DataFrame:
    return _dimension(clean, "dim_expense_area", key, numbered)


def fact_invoice(clean: DataFrame, key=surrogate_key, numbered: dict = None) -> DataFrame:
    """One fact row per clean ledger line, keys in place of names."""
    keys = {key_col: key(text_key(source), (numbered or {}).get(table)).alias(key_col) for table, source, key_col, _ in NAMED}
    return clean.select(
        "source_file",
        "transaction_number",
        keys["supplier_key"],
        date_key(F.col("clean_date")).cast("int").alias("date_key"),
        keys["expense_type_key"],
        keys["expense_area_key"],
        F.col("clean_amount").alias("amount"),
    ).withColumn("month_key", (F.col("date_key") / 100).cast("int"))


def build_star(clean: DataFrame, key=surrogate_key) -> Star:
    """The star schema over the clean ledger, as lazy plans."""
    return Star(fact_invoice(clean, key), dim_date(clean), dim_supplier(clean, key), dim_expense_type(clean, key), dim_expense_area(clean, key))


# ---------------------------------------------------------------- partial sums

TOTALS_SCHEMA = "kind string, name string, lines bigint, spend decimal(38,2), month_key int"


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Lines and spend by month and spelling (``name``) of each dimension (``kind``); dates are spelled as text.

    Totals of disjoint sets of lines can be put together in one table.  ``spend`` is NULL where no line has an amount.
    """
    spelled = [F.struct(F.lit(t).alias("kind"), label(source).alias("name")) for t, source, _, _ in NAMED]
    spelled.append(F.struct(F.lit("dim_date").alias("kind"), F.col("clean_date").cast("string").alias("name")))
    each = clean.select(month_key(F.col("clean_date")).alias("month_key"), "clean_amount", F.inline(F.array(*spelled))).where("name IS NOT NULL")
    sums = each.groupBy("kind", "name", "month_key").agg(F.count("*").alias("lines"), F.sum("clean_amount").cast("decimal(38,2)").alias("spend"))
    return sums.select("kind", "name", "lines", "spend", "month_key")


def _as_ledger(totals: DataFrame, table: str) -> DataFrame:
    source = "clean_date" if table == "dim_date" else next(s for t, s, _, _ in NAMED if t == table)
    return totals.where(F.col("kind") == table).select(F.col("name").cast("date" if table == "dim_date" else "string").alias(source))


def dimensions_of_totals(totals: DataFrame, key=surrogate_key, numbered: dict = None) -> dict:
    """The four dimensions, by table name, of the lines that were added up."""
    named = {table: _dimension(_as_ledger(totals, table), table, key, numbered) for table, _, _, _ in NAMED}
    return {"dim_date": dim_date(_as_ledger(totals, "dim_date"))} | named


def star_of_totals(totals: DataFrame) -> Star:
    """A star schema for spend reports.  Its fact has a row per total, which has the key of one dimension only."""
    keys = [F.when(F.col("kind") == table, text_key("name")).alias(key_col) for table, _, key_col, _ in NAMED]
    named = totals.where("kind <> 'dim_date'")
    fact = named.select(*keys, (F.col("month_key") * 100 + 1).alias("date_key"), F.col("spend").alias("amount"), "month_key")
    return Star(fact, **dimensions_of_totals(totals, text_is_key))


def numbered_members(totals: DataFrame, before: dict = None, held: DataFrame = None) -> dict:
    """For each dimension, the text keys that need a number because another member has their hash.

    ``before`` has the numbers given so far, which stay, and ``held`` the totals of lines that were keyed earlier.  Of the
    members that share a hash, one of those lines keeps it, else the first by text key, so no stored key changes its meaning.
    Two in a billion members collide once in some twenty builds, so the result is tiny.
    """
    numbered = {table: dict(known) for table, known in (before or {}).items()}
    of = lambda lines, new: lines.where("kind <> 'dim_date'").select("kind", text_key("name").alias("tk"), F.lit(new).alias("new"))
    each = of(totals, 1) if held is None else of(totals, 1).union(of(held, 0))
    members = each.groupBy("kind", "tk").agg(F.min("new").alias("new"))
    hashed = members.withColumn("h", surrogate_key(F.col("tk")))
    shared = hashed.groupBy("kind", "h").agg(F.count("*").alias("n"), F.sort_array(F.collect_list(F.struct("new", "tk"))).alias("keys")).where("n > 1")
    for row in shared.orderBy("kind", "h").collect():
        known = numbered.get(row["kind"], {})
        for tk in [k["tk"] for k in row["keys"] if k["tk"] not in known][1:]:
            numbered.setdefault(row["kind"], known)[tk] = max(known.values(), default=0) + 1
    return numbered


# (table, key column, name column or None) of every dimension.
DIMENSIONS = [
    ("dim_date", "date_key", None),
    ("dim_supplier", "supplier_key", "supplier_name"),
    ("dim_expense_type", "expense_type_key", "expense_type"),
    ("dim_expense_area", "expense_area_key", "expense_area"),
]


def constraint_checks(dims: dict) -> DataFrame:
    """NULL and repeated keys and names of each dimension, 14 rows.

    'duplicate_key' counts rows beyond the first per value; names are
    compared on their text key.
    """
    parts = []
    for table, key_col, name_col in DIMENSIONS:
        dim = dims[table]
        for column, value in [(key_col, F.col(key_col))] + ([(name_col, text_key(name_col))] if name_col else []):
            stats = dim.agg(
                F.count_if(F.col(column).isNull()).alias("null_key"),
                (F.count(value) - F.count_distinct(value)).alias("duplicate_key"),
            )
            parts.append(
                stats.select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.explode(
                        F.array(
                            F.struct(F.lit("null_key").alias("check_name"), F.col("null_key").alias("violations")),
                            F.struct(F.lit("duplicate_key").alias("check_name"), F.col("duplicate_key").alias("violations")),
                        )
                    ).alias("c"),
                ).select("table_name", "column_name", "c.check_name", F.col("c.violations").cast("bigint").alias("violations"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
