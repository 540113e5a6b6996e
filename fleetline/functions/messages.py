"""Message payload expressions: text, JSON decoding and encoding, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetline import schemas
from fleetline.functions.time import storage_time, timestamp_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value="value") -> Column:
    """Message bytes read as UTF-8 text, unchanged; null bytes give null."""
    return _col(value).cast("string")


_END = "_end"
_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}


def _one_of_two(text: Column) -> tuple[Column, Column]:
    """An array that holds ``text`` and, last, the text's own hash; and that hash.

    The parser ignores what follows a complete value. No text can hold its own hash,
    so other items or brackets in the text show: the array then isn't these two items.
    """
    mark = F.xxhash64(text)
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), mark.cast("string"), F.lit("}]")), mark


def decode_json(text, schema: T.StructType) -> Column:
    """Parse JSON text against a fixed schema of strings and numbers, keeping bad input as nulls.

    Strings may use single or double quotes. A field of the wrong type is null
    while the others survive: a number isn't a string, and neither ``"1.5"`` nor
    ``"NaN"`` is a number. Text that is not exactly one JSON object (empty, junk,
    truncated, ``null``, an object with something after it) gives a struct of nulls.
    """
    # The parser turns numbers into text; a variant remembers the type that a string was read from.
    fields = [T.StructField(f.name, T.VariantType() if _is_text(f) else f.dataType) for f in schema.fields]
    items = T.ArrayType(T.StructType([*fields, T.StructField(_END, T.LongType())]))
    both, mark = _one_of_two(_col(text))
    parsed = F.from_json(both, items, _JSON)
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[_END] == mark)
    record = F.get(parsed, F.lit(0))

    def typed(f: T.StructField) -> Column:
        value = record[f.name]
        if _is_text(f):
            return F.when(whole & (F.schema_of_variant(value) == "STRING"), value.cast("string"))
        return F.when(whole, value)

    return F.struct(*[typed(f).alias(f.name) for f in schema.fields])


def json_fields(text) -> Column:
    """Name and type of each top-level field of the JSON object that ``text`` is; null for other text.

    Types are ``string``, ``number``, ``boolean``, ``null``, ``object`` and ``array``. Of a
    name that occurs twice in the object, the first value counts.
    """
    both, mark = _one_of_two(_col(text))
    parsed = F.from_json(both, T.ArrayType(T.MapType(T.StringType(), T.VariantType())), _JSON)

    def simple(kind: Column) -> Column:
        return (
            F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
        )

    def fields(items: Column) -> Column:
        whole = (F.size(items) == 2) & (F.get(items, F.lit(1))[_END].try_cast("long") == mark)
        record = F.get(items, F.lit(0))
        names = F.map_keys(record)
        first = F.filter(F.map_entries(record), lambda e, i: F.array_position(names, e["key"]) == i + 1)
        kinds = F.transform(first, lambda e: F.struct(e["key"].alias("field"), F.schema_of_variant(e["value"]).alias("kind")))
        return F.when(whole, F.transform(kinds, lambda k: F.struct(k["field"].alias("field"), simple(k["kind"]).alias("type"))))

    # Spark computes what a lambda refers to anew for each item; its argument is computed once.
    return F.get(F.transform(F.array(parsed), fields), F.lit(0))


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def decode_reading(value="value") -> Column:
    """Truck reading struct decoded from message bytes (all fields null when undecodable)."""
    return decode_json(payload_text(value), schemas.TRUCK_READING)


def key_to_id(key="key") -> Column:
    """Message key (decimal text as bytes) read as a bigint; null when absent or not a number."""
    text = F.trim(_col(key).cast("string"))
    return F.when(text.rlike(r"^[+-]?[0-9]{1,19}$"), text.try_cast("bigint"))


def storage_measure(c) -> Column:
    """A decoded double narrowed to the nearest 32-bit float."""
    return _col(c).cast("float")


def encode_json(*columns) -> Column:
    """UTF-8 JSON bytes of one object holding the given columns; null fields are left out."""
    return F.to_json(F.struct(*[_col(c) for c in columns])).cast("binary")


def reading_json(ts_ntz, distance, speed, fuel) -> Column:
    """JSON message bytes of a stored truck reading.

    The timestamp becomes ``YYYY-MM-DD HH:MM:SS.ffffff`` text (no fraction when it
    is zero); measures are written as numbers and null measures are left out.
    """
    return encode_json(
        timestamp_text(ts_ntz).alias("timestamp"),
        _col(distance).alias("distance_covered"),
        _col(speed).alias("engine_speed"),
        _col(fuel).alias("fuel_consumed"),
    )


__all__ = [
    "payload_text",
    "decode_json",
    "json_fields",
    "decode_reading",
    "key_to_id",
    "storage_measure",
    "storage_time",
    "encode_json",
    "reading_json",
]
