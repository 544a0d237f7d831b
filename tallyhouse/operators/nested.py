"""Parsing and flattening for JSON payloads, event envelopes and document-store exports."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    concat,
    from_json,
    get,
    inline,
    least,
    lit,
    map_keys,
    struct,
    transform,
    try_to_binary,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.functions.columns import Expression, as_column

# JSON key chosen not to collide with any key in a payload.
_SENTINEL_KEY = "frame_7c41e09b5d"


def _parse_if_valid(json_col: Expression, data_type: str) -> Column:
    """Return the parsed value in a single-element array, or an empty array for invalid JSON.

    Spark's parser returns partial results for truncated input and ignores trailing content. To
    detect both, the input is embedded as the first value of a two-key wrapper object, which
    parses to exactly those two keys only if the input is a single complete JSON value.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"value":'),
        as_column(json_col),
        lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    parsed = from_json(
        wrapped_json,
        f"{_SENTINEL_KEY} map<string, {data_type}>, error string",
        {
            "columnNameOfCorruptRecord": "error",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )

    def is_valid(json: Column) -> Column:
        return json["error"].isNull() & (
            map_keys(json[_SENTINEL_KEY]) == lit(["value", _SENTINEL_KEY])
        )

    return transform(
        F.filter(array(parsed), is_valid), lambda json: json[_SENTINEL_KEY]["value"]
    )


def from_json_strict(json_col: Expression, data_type: str) -> Column:
    """Parse ``json_col`` as ``data_type``, returning null if any part of it is malformed."""
    return get(_parse_if_valid(json_col, data_type), 0)


def parse_json(df: DataFrame, json_col: str, fields_ddl: str) -> DataFrame:
    """Parse ``json_col`` into the columns in ``fields_ddl``, dropping rows with invalid JSON.

    Filters cannot be pushed down through the generator, so each value is parsed exactly once.
    """
    return df.select("*", inline(_parse_if_valid(json_col, f"struct<{fields_ddl}>")))


def zip_shortest(left: str, right: str) -> Column:
    """Zip two array columns, truncating to the length of the shorter one."""
    return F.slice(
        arrays_zip(left, right), 1, least(array_size(left), array_size(right))
    )


def flatten_events(uploads: DataFrame, event_names: Collection[str] = ()) -> DataFrame:
    """Explode ``event_list`` to one row per event and expand ``common`` into top-level columns.

    If ``event_names`` is non-empty, only those events are kept.
    """
    passthrough_cols = [
        name for name in uploads.columns if name not in ("common", "event_list")
    ]
    # Expand the struct in a separate select. Spark 4.1 can lose a column when it has to push
    # struct field extraction below a generator itself.
    expanded = uploads.select(*passthrough_cols, "common.*", "event_list")
    events = expanded.select("*", inline("event_list")).drop("event_list")
    return (
        events.filter(col("event_name").isin(*event_names)) if event_names else events
    )


def unwrap_documents(documents: DataFrame) -> DataFrame:
    """Recursively convert ``{$oid}`` wrappers to strings and ``{$binary}`` wrappers to bytes."""
    return documents.select(
        *(
            _unwrap(documents[f.name], f.dataType).alias(f.name)
            for f in documents.schema
        )
    )


def _unwrap(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(value, lambda element: _unwrap(element, data_type.elementType))
    if not isinstance(data_type, StructType):
        return value
    if "$oid" in data_type.names:
        return value["$oid"]
    if "$binary" in data_type.names:
        return try_to_binary(value["$binary"], lit("base64"))
    fields = [
        _unwrap(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))
