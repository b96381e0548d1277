"""Decode JSON-lines records under a fixed schema while rescuing what does not fit.

Each line is parsed into a ``map<string, variant>``, whose values keep their
exact JSON type (the type test for declared fields). Where a value must be kept
as text that a variant writes differently (``12.50``, ``1e3``, an object's
order of fields), :func:`json_texts` cuts it out of the line. Undeclared
fields, and declared fields whose value had the wrong type, are kept with
their raw values as a JSON object in ``_rescued_data`` instead of being
dropped.

Rules for declared fields:

* string: a JSON string as is; any other non-null value as its JSON text;
* double: any JSON number;
* int: a JSON integer (no fraction or exponent) within 32 bits;
* boolean: ``true`` or ``false``;
* timestamp: an ISO-8601 string (see :data:`ISO_INSTANT_PATTERN`), UTC when
  it has no zone.

Anything else, JSON ``null`` and absence give NULL. A line that is not a
single JSON object yields NULL fields and the whole line as ``_rescued_data``.

Most lines are plain: an object whose values have the declared types. A
pattern tells them from others (:func:`plain_line_pattern`), and a map of texts is
all that reading them takes. Only the rest is parsed into variants.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.values import iso_instant

# Variant type names of JSON numbers (decimals are DECIMAL(p,s)).
_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOATING_TYPES = ("FLOAT", "DOUBLE")

# Internal columns used while decoding.
_END = "_end_of_line"
_PLAIN_TEXTS = "_plain_texts"
_PLAIN = "_plain"
_PLAIN_KEYS = "_plain_keys"
_OTHER = "_other"
# Published alongside the decoded fields for audits of the feeds.
JSON_OBJECT_FLAG = "_is_json_object"
RESCUED_KEYS = "_rescued_keys"


# Stands before a number that was quoted to keep its digits; no text holds it.
_WAS_NUMBER = "\uffff"
_STRING_OR_NUMBER = r'''("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'''


def json_texts(line: Column) -> Column:
    """The top-level fields of a JSON object as a map of texts: strings as they
    are, any other value as its JSON text, every number with the digits it was
    sent with. NULL if the line is not an object."""
    marked = F.regexp_replace(line, _STRING_OR_NUMBER, "$1\u0001$2\u0002")
    for mark, quote in (("\u0001\u0002", ""), ("\u0001", f'"{_WAS_NUMBER}'), ("\u0002", '"')):
        marked = F.replace(marked, F.lit(mark), F.lit(quote))
    texts = F.from_json(marked, "map<string,string>")
    nested, alone = f'"{_WAS_NUMBER}([^"]*)"', f"^{_WAS_NUMBER}"
    return F.transform_values(texts, lambda _, v: F.regexp_replace(F.regexp_replace(v, nested, "$1"), alone, ""))


def typed_value(v: Column, kind: str, text: Column) -> Column:
    """Read one variant value as a declared type, or NULL if it does not fit.

    ``text`` is the value's JSON text, for strings that were sent as something else.
    """
    t = F.schema_of_variant(v)
    if kind == "string":
        return F.when(t == "STRING", F.variant_get(v, "$", "string")).when(t != "VOID", text)
    if kind == "double":
        return F.when(_is_number(t), F.try_variant_get(v, "$", "double"))
    if kind == "int":
        return F.when(t.isin(*_INTEGRAL_TYPES), F.try_variant_get(v, "$", "int"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))
    if kind == "timestamp":
        return F.when(t == "STRING", iso_instant(F.variant_get(v, "$", "string")))
    raise ValueError(f"unsupported declared type {kind!r}")


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGRAL_TYPES, *_FLOATING_TYPES) | t.startswith("DECIMAL")


def json_values(line: Column, value_type: str = "variant") -> Column:
    """The line parsed as the elements of an array that ends with a marker.

    A line that closes the array itself hides the marker, so that text after
    an object is noticed. One parse tells both whether the line is one object
    and what it holds.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"{_END}":null}}]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(wrapped, f"array<map<string,{value_type}>>", strict)


def single_object(values: Column) -> Column:
    """The object of a :func:`json_values` result, or NULL if it was not one."""
    marked = (F.size(values) == 2) & F.map_contains_key(F.try_element_at(values, F.lit(2)), _END)
    return F.when(marked, F.try_element_at(values, F.lit(1)))


def json_object_map(line: Column, value_type: str = "variant") -> Column:
    """The line as a map of its top-level fields, or NULL unless the whole line
    is exactly one JSON object (white space around it allowed)."""
    return single_object(json_values(line, value_type))


def _json_key(k: Column) -> Column:
    escaped = F.replace(F.replace(k, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


# JSON values whose text needs no further look: strings without escapes, numbers that are
# neither negative nor long.
_PLAIN_STRING = r'"[^"\\\x00-\x1f\x7f]*+"'
_PLAIN_VALUES = {
    "string": f"(?:{_PLAIN_STRING}|null)",
    "timestamp": f"(?:{_PLAIN_STRING}|null)",
    "double": r"(?:(?:0|[1-9][0-9]{0,8}+)(?:\.[0-9]{1,6}+)?+|null)",
    "int": r"(?:0|[1-9][0-9]{0,8}+|null)",
    "boolean": "(?:true|false|null)",
}


def plain_line_pattern(fields: tuple[tuple[str, str], ...]) -> str:
    """Matches lines that are one JSON object: declared fields have plain values of
    their type or null, all others plain strings or objects of such. A brace at the
    start of a text thus tells an object from a string."""
    names = "|".join(re.escape(name) for name, _ in fields)
    members = [f'"{re.escape(name)}": ?{_PLAIN_VALUES[kind]}' for name, kind in fields]
    # A variant takes no object that repeats a key, so none that might is plain.
    entry = rf"(?<key>{_PLAIN_STRING})(?![^\n]*\k<key>:): ?{_PLAIN_STRING}"
    inner = rf'\{{(?:{entry}(?:, ?(?=")|(?=\}})))++\}}'
    members.append(rf'(?!"(?:{names})"){_PLAIN_STRING}: ?(?:(?!"\{{){_PLAIN_STRING}|{inner})')
    return rf"""\A\{{(?:(?:{'|'.join(members)})(?:, ?(?=")|(?=\}}\z)))++\}}\z"""


def plain_value(text: Column, kind: str) -> Column:
    """Read the text of a plain value as its declared type."""
    if kind == "string":
        return text
    return iso_instant(text) if kind == "timestamp" else text.try_cast(kind)


def decode_json_lines(
    df: DataFrame, fields: tuple[tuple[str, str], ...], line: str = "raw_line"
) -> DataFrame:
    """Add the declared ``fields`` and ``_rescued_data`` decoded from ``line``.

    Also adds :data:`JSON_OBJECT_FLAG` (the line is one JSON object) and
    :data:`RESCUED_KEYS` (the keys held in ``_rescued_data``, NULL for lines
    that are not objects), which audits of the feeds use.

    Values in ``_rescued_data`` keep their JSON type: strings stay quoted,
    numbers, booleans, arrays and objects are written as JSON text.
    """
    names = [name for name, _ in fields]
    for name in names:
        if name in df.columns:
            raise ValueError(f"input already has a column named {name!r}")

    # Each step's results come out of a one-row generator, which filters on decoded
    # fields cannot be pushed below; otherwise the optimizer would inline the parse
    # into every predicate that uses a field.
    def step(rows: DataFrame, **results: Column) -> DataFrame:
        return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in results.items()]))))

    plain_line = F.when(F.col(line).rlike(plain_line_pattern(fields)), F.col(line))
    with_texts = step(df, **{_PLAIN_TEXTS: F.from_json(plain_line, "map<string,string>")})
    plain_text = {name: F.try_element_at(F.col(_PLAIN_TEXTS), F.lit(name)) for name in names}
    with_plain = step(with_texts, **{_PLAIN: F.struct(*[plain_value(plain_text[n], kind).alias(n) for n, kind in fields])})

    # A plain line that holds an impossible time is read like any other line.
    fits = F.col(_PLAIN_TEXTS).isNotNull()
    for name, kind in fields:
        if kind == "timestamp":
            fits &= plain_text[name].isNull() | F.col(f"{_PLAIN}.{name}").isNotNull()
    other = F.when(~fits & F.col(line).isNotNull(), other_record(F.col(line), fields))
    with_other = step(with_plain, **{_OTHER: other})

    is_other = F.col(_OTHER).isNotNull()
    declared = F.array(*[F.lit(name) for name in names])
    plain_keys = F.when(~is_other, F.array_except(F.map_keys(F.col(_PLAIN_TEXTS)), declared))
    with_keys = step(with_other, **{_PLAIN_KEYS: plain_keys})

    def quoted(key: Column) -> Column:
        text = F.try_element_at(F.col(_PLAIN_TEXTS), key)
        return F.when(text.startswith("{"), text).otherwise(F.concat(F.lit('"'), text, F.lit('"')))

    def result(name: str, plain: Column) -> Column:
        return F.when(is_other, F.col(f"{_OTHER}.{name}")).otherwise(plain).alias(name)

    return with_keys.select(
        *df.columns,
        *[result(name, F.col(f"{_PLAIN}.{name}")) for name in names],
        result("_rescued_data", _json_object(F.col(_PLAIN_KEYS), quoted)),
        result(JSON_OBJECT_FLAG, F.col(_PLAIN_TEXTS).isNotNull()),
        result(RESCUED_KEYS, F.col(_PLAIN_KEYS)),
    )


def _json_object(keys: Column, text: Callable[[Column], Column]) -> Column:
    """The JSON object of some keys and their values' texts; NULL if there are none."""
    entries = F.transform(keys, lambda k: F.concat(_json_key(k), F.lit(":"), text(k)))
    return F.when(F.size(keys) > 0, F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def other_record(line: Column, fields: tuple[tuple[str, str], ...]) -> Column:
    """What :func:`decode_json_lines` adds for a line that is not plain, as one struct.

    Few lines need this. As one expression it costs the plain ones nothing, where
    columns for its steps would be copied with every row.
    """

    def read(json: Column) -> Column:
        def field(key: Column) -> Column:
            return F.try_element_at(json, key)

        def plain(key: Column) -> Column:
            """The variant writes this value exactly as it was sent."""
            return F.schema_of_variant(field(key)).isin("STRING", "BOOLEAN", "VOID", *_INTEGRAL_TYPES)

        # Texts are cut out of the line only if a value needs them: one that is not
        # written plainly and is not simply a number in a field of numbers.
        doubles = F.array(*[F.lit(name) for name, kind in fields if kind == "double"]).cast("array<string>")

        def needs_text(key: Column) -> Column:
            number = _is_number(F.schema_of_variant(field(key)))
            return ~plain(key) & ~(F.array_contains(doubles, key) & number)

        def typed(texts: Column) -> Column:
            def text_of(key: Column) -> Column:
                return F.when(plain(key), F.to_json(field(key))).otherwise(F.try_element_at(texts, key))

            def rescued(values: Column) -> Column:
                # Declared fields whose non-null JSON value could not be read as declared.
                sent = lambda name: field(F.lit(name)).isNotNull() & ~F.is_variant_null(field(F.lit(name)))
                ill_typed = F.array_compact(
                    F.array(*[F.when(sent(name) & values[name].isNull(), F.lit(name)) for name, _ in fields])
                )
                declared = F.array(*[F.lit(name) for name, _ in fields])
                # Keys in line order, minus declared fields that were read fine.
                keys = F.array_except(F.map_keys(json), F.array_except(declared, ill_typed))
                return _with(
                    keys,
                    lambda keys: F.struct(
                        *[values[name].alias(name) for name, _ in fields],
                        F.when(json.isNull(), line).otherwise(_json_object(keys, text_of)).alias("_rescued_data"),
                        json.isNotNull().alias(JSON_OBJECT_FLAG),
                        keys.alias(RESCUED_KEYS),
                    ),
                )

            values = [typed_value(field(F.lit(n)), kind, text_of(F.lit(n))).alias(n) for n, kind in fields]
            return _with(F.struct(*values), rescued)

        return _with(F.when(F.exists(F.map_keys(json), needs_text), json_texts(line)), typed)

    return _with(json_values(line), lambda values: _with(single_object(values), read))


def is_blank_line(line: Column) -> Column:
    """True for an empty line or one of white space only."""
    return line.rlike(r"^\s*$")
