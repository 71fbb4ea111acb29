"""Validation of transmitter ids (MMSI) and hull numbers (IMO), and normalisation of manually entered names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, translate, trim

# AIS message types that carry vessel position reports.
POSITION_TYPES = (1, 2, 3, 18, 19, 27)

# SQL to compute and validate the check digit of a positive ``imo_number``. The check digit is null beyond seven
# digits. Each quotient ends in the digit to be weighted; higher digits only add multiples of ten.
_WEIGHTED_DIGITS = " + ".join(
    f"{weight} * (imo_number DIV {10 ** (weight - 1)})" for weight in range(7, 1, -1)
)
IMO_CHECK_DIGIT = (
    f"IF(imo_number <= 9999999, CAST(({_WEIGHTED_DIGITS}) % 10 AS INT), NULL)"
)
IMO_IS_VALID = f"({IMO_CHECK_DIGIT} <=> imo_number % 10)"


def is_position_report() -> Column:
    """Return whether the record is a vessel position report."""
    return col("message_id").isin(*POSITION_TYPES)


def has_valid_mmsi() -> Column:
    """Return whether the record's MMSI has nine digits; null if it is missing."""
    return col("mmsi").between(100_000_000, 999_999_999)


def ascii_upper(text: Column) -> Column:
    """Convert a-z to uppercase, leaving all other characters, including accented letters, unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def comparable_text(text: Column) -> Column:
    """Normalise a name or call sign for comparison by trimming spaces and uppercasing ASCII letters."""
    return ascii_upper(trim(text))
