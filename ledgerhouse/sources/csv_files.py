"""Monthly payment files as they are published: CSV with a header line.

Publishers use several header layouts: different column orders, spaced or
snake_case names, and a short layout without the last two columns.  Reading
files of different layouts in one call would align columns by position and
shift values, so files are grouped by layout and each group is read on its
own; columns are then aligned to the staging columns by name.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.schemas import SHORT_LAYOUT_COLUMNS, STAGING_COLUMNS
from ledgerhouse.sources.sinks import read_csv


def normalise_header_name(name: str) -> str:
    """Header name to staging name: trimmed, lower-cased, spaces read as underscores."""
    return name.removeprefix("\ufeff").strip().lower().replace(" ", "_")


def header_layout(names) -> str:
    """'full', 'short', 'reordered' or 'unknown' for a list of normalised names."""
    names = list(names)
    if names == STAGING_COLUMNS:
        return "full"
    if names == SHORT_LAYOUT_COLUMNS:
        return "short"
    if len(names) == len(STAGING_COLUMNS) and sorted(names) == sorted(STAGING_COLUMNS):
        return "reordered"
    return "unknown"


def conform_to_staging(df: DataFrame) -> DataFrame:
    """Rename columns to staging names and project onto the 14 staging columns.

    Columns a layout lacks become NULL text; extra columns are dropped.
    """
    renamed = df.toDF(*[normalise_header_name(c) for c in df.columns])
    present = set(renamed.columns)
    return renamed.select(
        *[F.col(c).cast("string").alias(c) if c in present else F.lit(None).cast("string").alias(c) for c in STAGING_COLUMNS],
        *([F.col("source_file")] if "source_file" in present else []),
    )


def read_layout_group(spark: SparkSession, paths, encoding: str = "UTF-8") -> DataFrame:
    """Read files that share one header layout, every column as text.

    Each line is tagged with the file it came from: the ``source_file``
    partition folder when the files are laid out that way, else the file's
    own name.
    """
    spark_name = {"utf-8-sig": "UTF-8", "windows-1252": "ISO-8859-1"}.get(encoding.lower(), encoding)
    lines = conform_to_staging(read_csv(spark, list(paths), encoding=spark_name, file_name_col="source_file"))
    if encoding.lower() != "windows-1252":
        return lines
    # Spark has no reader for windows-1252, which differs from ISO-8859-1 in these characters only.
    codes = {chr(i): bytes([i]).decode("cp1252", "ignore") for i in range(0x80, 0xA0)}
    codes = {a: b for a, b in codes.items() if b}
    return lines.select(*[F.translate(c, "".join(codes), "".join(codes.values())).alias(c) if c in STAGING_COLUMNS else c for c in lines.columns])


def read_monthly_files(spark: SparkSession, groups) -> DataFrame:
    """Read every layout group and stack them by name.

    ``groups`` is an iterable of ``(paths, encoding)``, one per header layout
    (and encoding); see ``read_layout_group``.
    """
    frames = [read_layout_group(spark, paths, encoding) for paths, encoding in groups]
    return reduce(lambda a, b: a.unionByName(b), frames)
