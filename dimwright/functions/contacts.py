"""Normalization of email addresses and phone numbers for matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    translate,
    trim,
    when,
)


def normalize_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null unless it contains exactly one '@'."""
    # lower is much faster than translate, but would also change non-ASCII letters.
    is_ascii = octet_length(email) == length(email)
    translated = translate(email, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii, lower(email)).otherwise(translated)
    return when(rlike(email, lit(r"^[^@]*@[^@]*\z")), trim(lowercased))


def normalize_phone(phone: Column | str) -> Column:
    """Return only the ASCII digits of a phone number, or null if it has none."""
    return nullif(regexp_replace(phone, "[^0-9]+", ""), lit(""))
