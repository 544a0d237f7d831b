"""Helpers to normalise identifiers and format values for display and for key-value stores."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    floor,
    format_number,
    format_string,
    lit,
    regexp_replace,
    reverse,
    rpad,
    substring,
    trim,
    try_aes_decrypt,
    unhex,
    when,
)

from tallyhouse.functions.clock import HOUR, MINUTE
from tallyhouse.functions.columns import MONEY, Expression, as_column

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_AES_BLOCK_HEX_DIGITS = 32


def parse_id(text: Expression) -> Column:
    """Parse an id in canonical decimal form; strings such as ``'07'`` and ``' 7'`` give null."""
    text = as_column(text)
    digits = when(text.rlike(r"\A(0|[1-9][0-9]*)\z"), text)
    return digits.try_cast("bigint")


def normalise_phone(phone: Expression, country_prefix: str) -> Column:
    """Trim a phone number, strip its country prefix and prepend 0 if 10 characters remain."""
    national = regexp_replace(
        trim(as_column(phone)), f"^{re.escape(country_prefix)}", ""
    )
    return when(F.length(national) == 10, concat(lit("0"), national)).otherwise(
        national
    )


def reversed_row_key(identifier: Expression, width: int = 16) -> Column:
    """Build a fixed-width row key by reversing an id, to avoid hotspots from sequential ids."""
    return rpad(reverse(as_column(identifier).cast("string")), width, "0")


def secret(spark: SparkSession, text: str) -> Column:
    """Wrap ``text`` in a scalar subquery; a literal would leak into query plans and event logs."""
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset([text], encoder).toDF(), spark
    ).scalar()


def decrypt_prefix(
    hex_ciphertext: Expression, key: Column | str, length: int
) -> Column:
    """Decrypt hex-encoded AES-ECB ciphertext and return its prefix; null if decryption fails.

    The rest of the plaintext is never exposed outside this expression.
    """
    text = as_column(hex_ciphertext)
    is_well_formed = (F.length(text) % _AES_BLOCK_HEX_DIGITS == 0) & text.rlike(
        r"\A\p{XDigit}+\z"
    )
    plaintext = try_aes_decrypt(unhex(text), lit(key), lit("ECB"), lit("PKCS"))
    return when(is_well_formed, substring(plaintext, 1, length).cast("string"))


def hundredths_to_decimal(hundredths: Expression) -> Column:
    """Convert integer hundredths, such as cents, to an exact decimal."""
    return (as_column(hundredths).cast("decimal(20,0)") / 100).cast(MONEY)


def rounded_quotient(numerator: Expression, denominator: Expression) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero.

    Integer arithmetic keeps the rounding of ties exact. The result is null for a denominator of 0.
    """
    dividend = as_column(numerator).cast(_INTEGER_DECIMAL_TYPE)
    divisor = as_column(denominator).cast(_INTEGER_DECIMAL_TYPE)
    rounded = call_function(
        "div", F.abs(dividend) * 2 + divisor, when(divisor > 0, divisor * 2)
    )
    return when(dividend < 0, -rounded).otherwise(rounded)


def format_money(minor_units: Expression) -> Column:
    """Format an amount in minor currency units as a string such as ``'1,234.50'``."""
    return format_number(hundredths_to_decimal(minor_units), 2)


def format_percent(numerator: Expression, denominator: Expression) -> Column:
    """Format the ratio of two counts as a percentage such as ``'12.50%'``."""
    percent = hundredths_to_decimal(
        rounded_quotient(as_column(numerator) * 10_000, denominator)
    )
    return concat(percent.cast("string"), lit("%"))


def format_duration(duration_secs: Expression) -> Column:
    """Format integer seconds as ``'27h:2m:03s'``, ``'2m:03s'`` or ``'3s'``; empty unless positive."""
    secs = as_column(duration_secs)
    hours = floor(secs / HOUR)
    minutes = floor(secs % HOUR / MINUTE)
    seconds = secs % MINUTE
    return (
        when(secs >= HOUR, format_string("%dh:%dm:%02ds", hours, minutes, seconds))
        .when(secs >= MINUTE, format_string("%dm:%02ds", minutes, seconds))
        .when(secs > 0, format_string("%ds", seconds))
        .otherwise("")
    )


def format_position(epoch: Expression, lat: Expression, lng: Expression) -> Column:
    """Format time and position as ``'1735059732_-1.776400_15.609500'``; empty if all are null."""
    degrees = [
        as_column(coord).try_cast("decimal(18,6)").cast("string")
        for coord in (lat, lng)
    ]
    return concat_ws("_", as_column(epoch).cast("string"), *degrees)
