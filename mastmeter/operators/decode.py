"""Decode raw broker values into typed usage messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructField, StructType

from mastmeter.operators.joins import (
    SALTING_THRESHOLD,
    SkewThreshold,
    find_hot_keys,
    sample_for_skew,
)
from mastmeter.schemas import MESSAGE_SCHEMA, STRING

_CORRUPT_RECORD_COLUMN = "_faulty_text"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _parse_json(value: Column, fields: list[StructField]) -> Column:
    text = try_validate_utf8(value.cast("string"))
    return from_json(
        text,
        StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, STRING)]),
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def is_json_object(value: Column) -> Column:
    """Check whether a raw value is a well-formed UTF-8 JSON object, regardless of its schema."""
    return _is_well_formed(_parse_json(value, []))


def decode(records: DataFrame) -> DataFrame:
    """Add the five message fields and a `readable` flag to every record. Malformed records are kept and never raise.

    A value is readable if it is a JSON object whose `timestamp` and `bytes` are missing, null or 64-bit integers.
    Otherwise all five fields are null, because a partially parsed message is unreliable.
    """
    # Wrapping the parse in explode() stops the optimizer from inlining it into every filter on a message field.
    parsed = records.withColumn(
        "_message", explode(array(_parse_json(col("value"), MESSAGE_SCHEMA.fields)))
    )
    message = col("_message")
    is_readable = _is_well_formed(message)
    fields = [
        when(is_readable, message[name]).alias(name) for name in MESSAGE_SCHEMA.names
    ]
    return parsed.select(*records.columns, *fields, is_readable.alias("readable"))


def hot_senders(records: DataFrame, bar: SkewThreshold = SALTING_THRESHOLD) -> set[int]:
    """Return the hashes of the hot sender ids in a batch (see `find_hot_keys`), decoding only a sample."""
    return find_hot_keys(decode(sample_for_skew(records)), "id", bar)
