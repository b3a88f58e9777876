"""Column lists, declared widths and the schemas of the landed tables."""

from pyspark.sql import types as T

# The 14 staging columns of a monthly payment file, in staging order.
STAGING_COLUMNS = [
    "department",
    "entity",
    "date_of_payment",
    "expense_type",
    "expense_area",
    "supplier",
    "transaction_number",
    "amount",
    "description",
    "supplier_post_code",
    "supplier_type",
    "contract_number",
    "project_code",
    "expenditure_type",
]

# The short file layout lacks the last two staging columns.
SHORT_LAYOUT_COLUMNS = STAGING_COLUMNS[:12]

# Landed payment lines: the staging columns, the file they came from and
# when that file landed.
PAYMENT_ROW_COLUMNS = STAGING_COLUMNS + ["source_file", "landed_at"]

PAYMENT_ROWS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STAGING_COLUMNS + ["source_file"]]
    + [T.StructField("landed_at", T.TimestampType())]
)

# A line is blank when all of these are NULL.
BLANK_TEST_COLUMNS = ["department", "entity", "expense_type", "supplier", "amount"]

# The nine leading columns of the all-NULL row count.
NINE_COLUMNS = STAGING_COLUMNS[:9]

# Declared text widths of the staging table, in characters (description is unlimited).
STAGING_WIDTHS = [
    ("department", 200),
    ("entity", 200),
    ("date_of_payment", 50),
    ("expense_type", 200),
    ("expense_area", 300),
    ("supplier", 400),
    ("transaction_number", 100),
    ("amount", 50),
    ("supplier_post_code", 50),
    ("supplier_type", 50),
    ("contract_number", 100),
    ("project_code", 100),
    ("expenditure_type", 200),
    ("source_file", 100),
]

# Columns of the clean ledger, in order.
CLEAN_LEDGER_COLUMNS = [
    "source_file",
    "transaction_number",
    "department",
    "entity",
    "date_of_payment",
    "amount",
    "supplier",
    "clean_date",
    "clean_amount",
    "clean_supplier",
    "clean_expense_type",
    "clean_expense_area",
]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)
