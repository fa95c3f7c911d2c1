"""JSON and byte-payload expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_record"
_SYNTAX_ONLY = T.StructType([T.StructField(_CORRUPT, T.StringType())])


def utf8_text(c: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(c.cast("string"))


# Text that is empty or only whitespace.
BLANK = r"^\s*$"


def payload_text(value: Column) -> Column:
    """A message value as text, or null when it is null or only whitespace."""
    return non_blank(utf8_text(value))


def non_blank(text: Column) -> Column:
    """The text, or null when it is null or only whitespace."""
    return F.when(~text.rlike(BLANK), text)


def _untyped(kind: T.DataType) -> T.DataType:
    """The same nesting, with every value kept as it was sent."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped(f.dataType)) for f in kind.fields])
    return T.VariantType()


def _typed(value: Column, kind: T.DataType) -> Column:
    """A value as ``kind``, or null if it was sent as another JSON type."""
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    sent = F.schema_of_variant(value)
    if isinstance(kind, T.StringType):
        fits = sent == "STRING"
    elif isinstance(kind, T.IntegerType):
        fits = sent == "BIGINT"
    elif isinstance(kind, T.DoubleType):
        fits = sent.isin("BIGINT", "DOUBLE") | sent.startswith("DECIMAL")
    else:
        raise TypeError(f"no JSON type is set for {kind.simpleString()}")
    return F.when(fits, F.try_variant_get(value, "$", kind.simpleString()))


def _whole_object(text: Column, fields: T.StructType, *more: T.StructField) -> Column:
    """The text parsed as the only field, ``v``, of an outer object.

    Spark's parser otherwise stops after the first value and accepts whatever follows it.
    """
    whole = F.concat(F.lit('{"v":'), text, F.lit("}"))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true"}
    return F.from_json(whole, T.StructType([T.StructField("v", fields), *more]), options)


def _each_as_sent(text: Column, schema: T.StructType) -> Column:
    """Every field as it was sent, then as its type if it fits."""
    # Bound to the name of a lambda, the text is parsed once for all fields.
    return F.get(F.transform(F.array(_whole_object(text, _untyped(schema))["v"]), lambda p: _typed(p, schema)), F.lit(0))


def decode_json(text: Column, schema: T.StructType) -> Column:
    """Decode against a fixed schema of texts, doubles and integers.

    A field that is absent, or was sent as another JSON type, is null while the
    other fields survive: text never passes for a number, nor a number for
    text, and 55.0 is no integer. ``NaN`` and ``Infinity`` tokens are numbers;
    extra fields are ignored. Text that is not one whole JSON object decodes to
    null, whose fields all read as null.

    Spark's parser reads flat numbers strictly, but for the texts "NaN" and
    "Infinity". So an object that it reads without complaint, and without such
    a number, is taken as it is. Only others have each number's type checked.
    """
    flat_numbers = [f for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.IntegerType))]
    if not flat_numbers:
        return _each_as_sent(text, schema)
    direct = T.StructType([f if f in flat_numbers else T.StructField(f.name, _untyped(f.dataType)) for f in schema.fields])

    def taken(value: Column, field: T.StructField) -> Column:
        if field not in flat_numbers:
            return _typed(value, field.dataType)
        # -0.0 is 0.0.
        return value + F.lit(0.0) if isinstance(field.dataType, T.DoubleType) else value

    def checked(parsed: Column) -> Column:
        doubtful = parsed[_CORRUPT].isNotNull() | parsed["v"].isNull()
        for f in flat_numbers:
            if isinstance(f.dataType, T.DoubleType):
                doubtful |= F.coalesce(F.abs(parsed["v"][f.name]) >= F.lit(float("inf")), F.lit(False))
        return F.when(doubtful, _each_as_sent(text, schema)).otherwise(F.struct(*[taken(parsed["v"][f.name], f).alias(f.name) for f in schema.fields]))

    return F.get(F.transform(F.array(_whole_object(text, direct, *_SYNTAX_ONLY.fields)), checked), F.lit(0))


def encode_json(fields: Column, numbers: list[str]) -> Column:
    """A struct as JSON text, NaN and infinities of the fields ``numbers`` as tokens that read back as numbers.

    Spark writes them in quotes. A quote inside a text is escaped, so the
    pattern can only match a field itself.
    """
    return F.regexp_replace(F.to_json(fields), rf'"({"|".join(numbers)})":"(NaN|-?Infinity)"', '"$1":$2')


def is_json_object(text: Column) -> Column:
    """True when the text is one syntactically valid JSON object.

    The text is parsed against a schema with no data fields, so wrongly typed
    fields cannot flag it; only malformed or truncated text sets the corrupt
    record column. It is parsed as the only element of an array, so that text
    or a second object behind it counts as malformed. Non-object JSON (``null``, arrays, scalars) fails the
    leading-brace test.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        T.ArrayType(_SYNTAX_ONLY),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true"},
    )
    one = F.coalesce((F.size(parsed) == 1) & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))
    return text.rlike(r"^\s*\{") & one & F.get(parsed, F.lit(0))[_CORRUPT].isNull()
