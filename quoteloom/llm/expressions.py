"""Column expressions for words and case. They run in the JVM."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

from quoteloom.functions.columns import ColumnOrName, as_column

# What separates words: the space, and the controls from tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

WORD = f"[^{WHITESPACE}]+"


def word_count(text: ColumnOrName) -> Column:
    """The number of runs of characters other than white space; 0 for a null text."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    text = as_column(text)
    # lower() is many times faster than translate(), and does the same to ASCII.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
