"""Column expressions shared by every job."""

from ledgerhouse.functions.keys import label, squashed_key, text_key, trimmed_key, post_code_key
from ledgerhouse.functions.parsing import (
    WITHHELD_MARKER,
    WITHHELD_TOKEN,
    is_blank_line,
    mask_withheld,
    mask_withheld_trimmed,
    parse_amount,
    parse_payment_date,
)

__all__ = [
    "label",
    "squashed_key",
    "text_key",
    "trimmed_key",
    "post_code_key",
    "WITHHELD_MARKER",
    "WITHHELD_TOKEN",
    "is_blank_line",
    "mask_withheld",
    "mask_withheld_trimmed",
    "parse_amount",
    "parse_payment_date",
]
