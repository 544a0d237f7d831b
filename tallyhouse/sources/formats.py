"""Text formats for warehouse ingestion and export."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json, translate
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources.table import Table

CORRUPT_RECORD_COLUMN = "_malformed_line"

_LOSSLESS_TEXT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "lineSep": "\n",
}
_LOSSLESS_CSV_OPTIONS = {
    **_LOSSLESS_TEXT_OPTIONS,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Gzip files are not splittable, so cap the records per file to keep reads parallel.
_GZIP_TEXT_OPTIONS = {
    "lineSep": "\n",
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}

JSON_LINES_OPTIONS = {
    **_LOSSLESS_TEXT_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
"""One JSON object per line. Malformed lines are kept in ``CORRUPT_RECORD_COLUMN``."""

QUOTED_CSV_OPTIONS = {
    **_LOSSLESS_CSV_OPTIONS,
    "header": "true",
    "quoteAll": "true",
    "multiLine": "true",
}
"""CSV with a header. Preserves commas, quotes and line breaks; empty strings are read as null."""

DELIMITER = "\x01"
DELIMITED_WRITE_OPTIONS = {**_LOSSLESS_CSV_OPTIONS, "sep": DELIMITER}
"""One U+0001-delimited line per row. Null is an empty field; an empty string is ``""``."""

DELIMITED_READ_OPTIONS = {**DELIMITED_WRITE_OPTIONS, "nullValue": DELIMITER}
"""Reads ``DELIMITED_WRITE_OPTIONS`` output, using a null marker that no string can collide with."""


def to_json_line(df: DataFrame) -> Column:
    """Return a column that serializes each row of ``df`` as a single line of JSON."""
    return to_json(struct(*df.columns), _LOSSLESS_TEXT_OPTIONS)


def with_corrupt_record_column(schema: StructType) -> StructType:
    """Return ``schema`` with an extra column for malformed JSON lines."""
    return StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])


def replace_delimiters(df: DataFrame) -> DataFrame:
    """Replace each field delimiter or line separator in string columns with a space."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: translate(name, f"{DELIMITER}\r\n", "   ") for name in string_cols}
    )


def make_csv_table(spark: SparkSession, path: str) -> Table:
    """Return a table of quoted CSV files, each with its own header so tasks can run in parallel."""
    return Table(spark, path, partition_by=(), format="csv", options=QUOTED_CSV_OPTIONS)


def as_text_table(table: Table) -> Table:
    """Return a view of a line-oriented table with its unparsed lines in a ``value`` column.

    New files are gzip-compressed. Existing uncompressed files remain readable.
    """
    return replace(table, format="text", options=_GZIP_TEXT_OPTIONS)
