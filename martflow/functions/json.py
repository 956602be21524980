"""JSON helpers built on Spark's variant type.

Messages are parsed once into a variant; fields are then read with ``try_variant_get``. Reading an
object as ``map<string,string>`` keeps strings as they are, numbers as text of the same decimal value
(no float rounding), booleans as ``true``/``false``, nested values as JSON text and JSON null as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_MAP = "map<string,string>"


# An array is put around a message, with one more element, so that text behind its first value shows up.
LAST_SECTION = "_last"
# a number outside of strings, after all that may come before it
NUMBER = r'\G((?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)(-?\d[\d.eE+-]*)'
# numbers whose text a variant doesn't keep: with a fraction or an exponent; those with too many digits even change
# (it may match more than numbers; looking for "-" and white space alone takes longer)
WRITTEN_FREELY = r'[:\[,][^"\w]*+\d++(?:[.eE]|(?<=\d{38}))'
TOO_LONG = r"\d[\d.]{37}"


def parse(value: Column | str) -> Column:
    """Variant of a message: an array of the message's value and 0. Null when the text is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), F.col(value) if isinstance(value, str) else value, F.lit(",0]")))


def holds_one_value(parsed: Column) -> Column:
    """Whether a parsed message is a single JSON value."""
    return (F.try_variant_get(parsed, "$[1]", "int") == 0) & F.try_variant_get(parsed, "$[2]", "variant").isNull()


def with_parsed(df: DataFrame, value: str, out: str, parser=None) -> DataFrame:
    """Add ``out``, the parsed form of column ``value`` (a variant unless ``parser`` says otherwise),
    computed exactly once per row. It takes the place of a column of that name.

    The parse is wrapped in a one-row generator. Predicates written on fields of the result
    cannot be pushed below a generator, so the optimizer never copies the (costly) parse into each
    pushed-down condition; fields read above it are plain lookups.
    """
    parsed = (parser or parse)(F.col(value))
    packed = F.array(F.struct(*[F.col(c) for c in df.columns if c != out], parsed.alias(out)))
    return df.select(F.inline(packed))


def sections(value: Column, names: list[str]) -> Column:
    """The named top-level sections of a JSON object text, each as a variant, as the first element of an array.

    Only these sections are materialized; the rest of the text is scanned but not built, which is
    much cheaper than parsing whole messages when jobs read a few sections of large records. ``one_record``
    gives the sections of a text that is a single object.
    """
    schema = ", ".join(f"`{n}`: variant" for n in names)
    wrapped = F.concat(F.lit("["), value, F.lit(f',{{"{LAST_SECTION}":1}}]'))
    return F.from_json(wrapped, f"array<struct<{schema}, {LAST_SECTION}: int>>", {"allowSingleQuotes": "false"})


def one_record(found: Column) -> Column:
    """The sections found in a text, null unless it is one valid JSON object."""
    return F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[LAST_SECTION] == 1), F.get(found, F.lit(0)))


def number_texts(value: Column, fields: dict[str, str], which: str) -> Column:
    """The text maps (or arrays of them) of an object's ``fields``, with numbers as they are written.

    Null unless the text has numbers that match ``which``, so few messages are parsed twice.
    """
    quoted = F.regexp_replace(value, NUMBER, '$1"$2"')
    return F.from_json(F.when(value.rlike(which), quoted), ", ".join(f"`{name}` {kind}" for name, kind in fields.items()))


def as_written(values: Column, texts: Column) -> Column:
    """A text map with the numbers among its ``values`` as they are in ``texts``, where that is known."""
    def chosen(key: Column, value: Column) -> Column:
        return F.when(value.rlike(r"^-?\d"), F.coalesce(texts[key], value)).otherwise(value)

    return F.when(texts.isNull(), values).otherwise(F.transform_values(values, chosen))


def is_object_text(value: Column | str) -> Column:
    """True when the text starts with '{' and ends with '}', JSON whitespace apart.

    Combined with a successful parse this means the top-level value is a JSON object, without
    walking the parsed value.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = F.btrim(value, F.lit(" \t\n\r"))  # slow, and most texts need no trimming
    return F.when(value.startswith("{") & value.endswith("}"), True).otherwise(text.startswith("{") & text.endswith("}"))


def object_map(v: Column, path: str) -> Column:
    """The object at ``path`` as a text map; null when absent, JSON null or not an object."""
    return F.try_variant_get(v, path, TEXT_MAP)


def object_array(v: Column, path: str) -> Column:
    """The array at ``path`` as an array of text maps; non-object elements become null maps."""
    return F.try_variant_get(v, path, f"array<{TEXT_MAP}>")


def json_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` for JSON
    null), or null when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def text_field(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer_field(v: Column, path: str) -> Column:
    """The value at ``path`` as bigint when it is a JSON integer or a text of digits, else null."""
    kind = json_type(v, path)
    as_text = F.try_variant_get(v, path, "string")
    return F.when(kind == "BIGINT", F.try_variant_get(v, path, "bigint")).when(
        (kind == "STRING") & as_text.rlike(r"^[0-9]+$"), as_text.try_cast("bigint")
    )


def is_object(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object."""
    return object_map(v, path).isNotNull()
