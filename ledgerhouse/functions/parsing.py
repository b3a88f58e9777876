"""Typing of the raw text columns: payment dates, amounts and masked names.

All conversions are total: text that is not a valid value gives NULL and the
row stays, so results do not depend on ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhouse.functions.keys import _col, text_key, trimmed_key
from ledgerhouse.schemas import BLANK_TEST_COLUMNS

# The supplier text that stands for an individual whose name is withheld, lower-cased.
WITHHELD_MARKER = "personal expense, name withheld"
# Default token written in place of the marker.
WITHHELD_TOKEN = "WITHHELD"

# Day first, one or two digits for day and month, four for the year.
_DATE_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
# A plain signed number, optionally padded with spaces: no exponent, no grouping.
_AMOUNT_SHAPE = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"


def parse_payment_date(c) -> Column:
    """Day-month-year text to a date.

    Spaces around the text are ignored and ``/`` or ``.`` separators read as
    ``-``.  Anything but a real calendar date written day first with a
    four-digit year gives NULL.
    """
    s = F.translate(F.trim(_col(c)), "/.", "--")
    return F.when(s.rlike(_DATE_SHAPE), F.try_to_date(s, "d-M-yyyy"))


def parse_amount(c) -> Column:
    """Amount text to signed pounds as ``decimal(18,2)``.

    Pound signs, commas and double quotes are deleted; what is left must be
    a plain number.  Rounds half away from zero to pence; values of 10^16 or
    more in size do not fit and give NULL.
    """
    s = F.translate(_col(c), '£,"', "")
    return F.when(s.rlike(_AMOUNT_SHAPE), F.trim(s).try_cast("decimal(18,2)"))


def mask_withheld(c, token: str = WITHHELD_TOKEN) -> Column:
    """Replace the withheld-name marker; trailing spaces and case are ignored.

    A leading space prevents the match, as in the final masking pass.
    """
    return F.when(text_key(c) == F.lit(WITHHELD_MARKER), F.lit(token)).otherwise(_col(c))


def mask_withheld_trimmed(c, token: str = WITHHELD_TOKEN) -> Column:
    """Replace the withheld-name marker, ignoring spaces at both ends."""
    return F.when(trimmed_key(c) == F.lit(WITHHELD_MARKER), F.lit(token)).otherwise(_col(c))


def is_blank_line(columns=BLANK_TEST_COLUMNS) -> Column:
    """True when every one of ``columns`` is NULL (empty text is not NULL)."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNull()
    return cond
