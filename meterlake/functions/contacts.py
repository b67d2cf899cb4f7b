"""Validation and normalization of email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, right, when

# Valid email format, and phone number lengths without and with the country code.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
PHONE_LENGTH = 10
PREFIXED_PHONE_LENGTH = 12


def is_valid_email(email: Column) -> Column:
    """Check whether the entire untrimmed string matches the ASCII email pattern."""
    return email.rlike(rf"\A{EMAIL_PATTERN}\z")


def strip_phone_prefix(phone: Column) -> Column:
    """Cast a phone number to string and strip the two-character country code from 12-character values."""
    phone_str = phone.cast("string")
    national_number = right(phone_str, lit(PHONE_LENGTH))
    return when(length(phone_str) == PREFIXED_PHONE_LENGTH, national_number).otherwise(
        phone_str
    )


def is_valid_phone(phone: Column) -> Column:
    """Check whether a phone number has a valid length, with or without a country code."""
    return length(phone.cast("string")).isin(PHONE_LENGTH, PREFIXED_PHONE_LENGTH)
