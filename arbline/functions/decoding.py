"""Strict decoding of JSON-line text into typed columns.

Spark's JSON reader is lenient in ways the archive cannot afford: it accepts a
valid object followed by junk, bare ``NaN`` tokens and single quotes. Here a
line counts as a JSON object only if it parses as exactly one object with
nothing after it. Numbers are first read as raw text, so a price may be either
``2480.5`` or ``"2480.5"`` and still decode to the same double. Where the JSON type
matters, as for names, the value is read as a variant, which keeps it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser options: reject what strict JSON rejects.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent. No spaces, no NaN or Infinity, no type suffix.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A quoted integer: digits alone.
DIGITS = r"^[0-9]+\z"
# The object must close the line: trailing text after the brace is junk.
CLOSES_WITH_BRACE = r"\}[ \t\r\n]*\z"

# Stands after the line when it is parsed: a line that closes the surrounding
# array early would otherwise hide what follows its object.
END_MARK = "_end"

LEVEL_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
]))
# Book sides are parsed straight into levels of raw texts. The parser makes a
# side NULL when any element is not an object (or null), which is the rule.
_LEVELS_TEXT = T.ArrayType(T.StructType([T.StructField("price", T.StringType()),
                                         T.StructField("qty", T.StringType())]))


def object_fields(line: Column, text_fields: Iterable[str] = (), level_fields: Iterable[str] = (),
                  typed_fields: Iterable[str] = ()) -> Column:
    """Parse ``line`` as one JSON object; a struct of its fields, or NULL.

    ``text_fields`` come back as the JSON text of their value (strings
    unquoted, numbers as written by the parser). ``level_fields`` come back as
    arrays of ``(price, qty)`` raw texts, or NULL when the value is not a list
    of objects. ``typed_fields`` come back as variants (see ``json_text`` and
    ``json_long``).
    The line is wrapped in brackets so a second value or stray text after the
    object makes the parse fail instead of being ignored.
    """
    wrapped = _wrapped_parse(line, text_fields, level_fields, typed_fields)
    return F.when(_is_single_object(wrapped, line), F.get(wrapped, 0))


def parse_objects(df: DataFrame, text_fields: Iterable[str], level_fields: Iterable[str] = (),
                  typed_fields: Iterable[str] = (), keep: Iterable[str] = ("dt",)) -> DataFrame:
    """Rows of ``df`` whose ``line`` is one JSON object, as column ``j`` (the
    struct that ``object_fields`` gives) plus the ``keep`` columns.

    The parse runs inside a one-row generator: a filter on its result cannot
    be pushed beneath it, so each line is parsed exactly once instead of once
    for the filter and again for the projection.
    """
    keep = list(keep)
    line = F.col("line")
    parsed = df.select(F.inline(F.array(F.struct(
        _wrapped_parse(line, text_fields, level_fields, typed_fields).alias("_w"),
        line.rlike(CLOSES_WITH_BRACE).alias("_closed"),
        *[F.col(k) for k in keep]))))
    w = F.col("_w")
    return parsed.where(_object_and_mark(w) & F.col("_closed")) \
        .select(F.get(w, 0).alias("j"), *keep)


def _wrapped_parse(line: Column, text_fields: Iterable[str], level_fields: Iterable[str],
                   typed_fields: Iterable[str]) -> Column:
    fields = [T.StructField(name, T.StringType()) for name in text_fields]
    fields += [T.StructField(name, _LEVELS_TEXT) for name in level_fields]
    fields += [T.StructField(name, T.VariantType()) for name in typed_fields]
    fields.append(T.StructField(END_MARK, T.StringType()))
    schema = T.ArrayType(T.StructType(fields))
    return F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{END_MARK}":"1"}}]')), schema, STRICT_JSON)


def _object_and_mark(wrapped: Column) -> Column:
    """The line's object and the end mark, and nothing else, were read."""
    return (F.size(wrapped) == 2) & F.get(wrapped, 0).isNotNull() & (F.get(wrapped, 1)[END_MARK] == "1")


def _is_single_object(wrapped: Column, line: Column) -> Column:
    return _object_and_mark(wrapped) & line.rlike(CLOSES_WITH_BRACE)


def strict_double(text: Column) -> Column:
    """A finite double from plain decimal text; anything else is NULL."""
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(T.DoubleType()))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def json_text(value: Column) -> Column:
    """The text of a JSON string; a value of any other type is NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def json_long(value: Column) -> Column:
    """A long from a JSON integer or a string of digits that fits in 64 bits; anything else is NULL."""
    digits = json_text(value)
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")) \
        .when(digits.rlike(DIGITS), digits.try_cast(T.LongType()))


def book_side(levels: Column) -> Column:
    """Typed price levels from a side parsed as raw ``(price, qty)`` texts,
    in stored order. A NULL level stays NULL; a NULL side stays NULL and an
    empty one stays empty."""
    return F.transform(levels, lambda lv: F.when(lv.isNotNull(), F.struct(
        strict_double(lv["price"]).alias("price"), strict_double(lv["qty"]).alias("qty"))))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact on all longs."""
    below = F.when(value % F.lit(divisor) < 0, 1).otherwise(0)
    return F.call_function("div", value, F.lit(divisor)) - below


def touched_bins(value: Column, tolerance: int) -> Column:
    """The bins of width ``2 * tolerance`` that lie within the tolerance of a
    long: its own and the nearer neighbour. Nothing is added to the value, so
    the smallest and largest long have bins too."""
    width = 2 * tolerance
    own = floor_div(value, width)
    upper = F.pmod(value, F.lit(width)) >= tolerance
    return F.array(own, F.when(upper, own + 1).otherwise(own - 1))


def compute_once(df: DataFrame, keep: Iterable[str], exprs: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that later filters cannot copy them.

    Catalyst pushes a filter beneath the projection that defines the columns
    it tests, substituting the defining expression; for array folds or JSON
    parsing that means evaluating them twice. Computing them inside a one-row
    generator keeps a single evaluation per row.
    """
    keep = list(keep)
    return df.select(F.inline(F.array(F.struct(
        *[F.col(k) for k in keep], *[e.alias(n) for n, e in exprs.items()]))))
