"""JSON codec expressions for topic messages and lake lines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from larder.schemas import RECIPE_FIELDS, RECIPE_SCHEMA

# Put at the start of JSON strings to tell them from other values after parsing. A Unicode
# noncharacter, which texts meant for exchange never hold.
MARK = "\ufdd0"
_QUOTED = r"""(["'])((?:(?!\1)[^\\]|\\[\s\S])*+\1)"""
_FRACTION = r"-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)"
# What lies between two such numbers: punctuation, words, whole numbers and complete strings.
_BEFORE_FRACTION = (r"""\G((?:[^"'0-9-]++|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"|'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'"""
                    r"""|-?[0-9]++(?![.eE]))*+)""")


def decode_value(value="value") -> Column:
    """Message bytes as UTF-8 text; every invalid byte sequence becomes U+FFFD.

    Never fails a row, unlike ``decode()``, and keeps the text otherwise unchanged.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def parse_json(text, schema: StructType = RECIPE_SCHEMA) -> Column:
    """Permissive parse of the first JSON object in ``text`` against a fixed schema.

    Unknown keys are dropped, single-quoted names and strings are accepted, a repeated key
    keeps its last value, text after the object is ignored, and a value of the wrong type
    is null (other values of string fields become their compact JSON text).
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, schema)


def mark_strings(text: Column) -> Column:
    """JSON text with ``MARK`` at the start of every string, names included."""
    return F.regexp_replace(text, F.lit(_QUOTED), F.lit(f"$1{MARK}$2"))


def unmark(value: Column) -> Column:
    return F.replace(value, F.lit(MARK), F.lit(""))


def keep_fractions(text: Column) -> Column:
    """JSON text whose numbers with a fraction or exponent are marked strings.

    Parsing would print such a number anew (1e3 as 1000.0); ``fraction_text`` gives it back as written.
    """
    marked = F.regexp_replace(text, F.lit(f"{_BEFORE_FRACTION}({_FRACTION})"), F.lit(f'$1"{MARK}$2"'))
    return F.when(F.rlike(text, F.lit(r"[:\[,]\s*-?[0-9]+[.eE]")), marked).otherwise(text)


def fraction_text(value: Column) -> Column:
    """A parsed string field with the numbers that ``keep_fractions`` marked as they were."""
    plain = F.regexp_replace(value, F.lit(f'"?{MARK}([-+.0-9eE]++)"?'), F.lit("$1"))
    return F.when(F.contains(value, F.lit(MARK)), plain).otherwise(value)


def json_elements(body: Column, key: str) -> Column:
    """JSON texts of the elements of array ``key`` in a JSON object.

    Null if the array is absent or null, or if the whole of ``body`` is not one strictly valid object.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    envelope = StructType([StructField("body", StructType([StructField(MARK + key, ArrayType(StringType()))]))])
    # Text after the object breaks at least one of the two wrappers.
    found = F.from_json(F.concat(F.lit('{"body":'), mark_strings(body), F.lit("}")), envelope, strict)["body"][MARK + key]
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(StringType()), strict)) == 1

    def as_json(element: Column) -> Column:
        quoted = F.to_json(F.array(unmark(element)))
        text = F.when(element.startswith(MARK), F.substring(quoted, F.lit(2), F.length(quoted) - 2)).otherwise(unmark(element))
        return F.coalesce(text, F.lit("null"))

    return F.transform(F.when(alone, found), as_json)


def _scalar_type(value: Column) -> Column:
    return (F.when(value.isNull(), "null").when(value.startswith(MARK), "string").when(value.startswith("{"), "object")
            .when(value.startswith("["), "array").when(value.isin("true", "false"), "boolean")
            .when(F.rlike(value, F.lit("^-?[0-9]+$")), "integer").otherwise("number"))


def json_field_types(text: Column) -> Column:
    """(field, json_type) of each name in a leading JSON object, its last value counting; null without an object.

    An array's type lists those of its elements: ``array<object,string>``.
    """
    entries = F.map_entries(F.from_json(mark_strings(text), "map<string, string>"))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))

    def json_type(value: Column) -> Column:
        inner = F.array_sort(F.array_distinct(F.transform(F.from_json(value, "array<string>"), _scalar_type)))
        return F.when(value.startswith("["), F.concat(F.lit("array<"), F.array_join(inner, ","), F.lit(">"))).otherwise(_scalar_type(value))

    return F.transform(last, lambda e: F.struct(unmark(e["key"]).alias("field"), json_type(e["value"]).alias("json_type")))


def ingredient_names(text: Column) -> Column:
    """Names in a message's ingredient list, in order: strings, and the ``name`` of objects.

    They come from ``ingredients``, or from ``extendedIngredients`` if that has none; null if neither has any.
    """
    lists = [StructField(MARK + name, ArrayType(StringType())) for name in ("ingredients", "extendedIngredients")]
    parsed = F.from_json(mark_strings(text), StructType(lists))

    def names(elements: Column) -> Column:
        own = F.transform(elements, lambda e: F.when(e.startswith(MARK), e).when(
            e.startswith("{"), F.from_json(e, StructType([StructField(MARK + "name", StringType())]))[MARK + "name"]))
        found = F.transform(F.filter(own, lambda name: name.startswith(MARK)), unmark)
        return F.when(F.size(found) > 0, found)

    return F.coalesce(*[names(parsed[field.name]) for field in lists])


def doc_key(partition="partition", offset="offset") -> Column:
    """Document key from a message position: partition, ':', offset, padded to 5 and 12 digits.

    Zero padding makes string order the numeric order of (partition, offset); longer numbers
    are kept whole, so every position has a key of its own.
    """
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset

    def padded(number: Column, digits: int) -> Column:
        text = number.cast("string")
        return F.lpad(text, F.greatest(F.length(text), F.lit(digits)), F.lit("0"))

    return F.concat(padded(p, 5), F.lit(":"), padded(o, 12))


def encode_json(fields=RECIPE_FIELDS, keep_nulls: bool = True) -> Column:
    """Serialise columns as one JSON object.

    ``keep_nulls`` writes null fields as null (the topic form); otherwise they are
    omitted (the lake form). Null list elements are always written as null.
    """
    opts = {"ignoreNullFields": "false" if keep_nulls else "true"}
    return F.to_json(F.struct(*[F.col(f) for f in fields]), opts)
