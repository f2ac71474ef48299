"""Strict parsers for raw source text. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroledger.functions.numbers import is_finite

# Spark's built-in parsers also accept values such as '1d', '0x1p3' or year zero, so validate the format first.
DAY_MONTH_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
ISO_DATE_PREFIX = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DECIMAL_NUMBER = (
    r"^ *+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_dates(text: Column) -> Column:
    """Parse a hyphen-separated day-month-year date, with or without zero padding."""
    return F.when(
        text.rlike(DAY_MONTH_YEAR),
        F.concat_ws("-", F.reverse(F.split(text, "-"))).try_cast("date"),
    )


def parse_iso_dates(text: Column) -> Column:
    """Parse the ISO date at the start of a string."""
    return F.when(
        text.rlike(ISO_DATE_PREFIX), F.substring(text, 1, 10).try_cast("date")
    )


def parse_values(text: Column) -> Column:
    """Parse a finite number with a decimal comma or point. Thousands separators are not supported."""
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & is_finite(number), number)


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap the text in a JSON envelope that ends with its checksum.

    Spark's JSON readers stop after the first value and ignore trailing content. Inside the envelope,
    they reach the checksum field (`seal`) only if the text is complete JSON with nothing after it.
    """
    return F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"seal":'),
        F.crc32(text).cast("string"),
        F.lit("}"),
    )


def bind(value: Column, func) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse the text as `schema`; null unless it is exactly one JSON value that fully conforms."""
    envelope_schema = f"values array<{schema}>, seal bigint, damaged string"

    def unwrap(envelope: Column) -> Column:
        is_valid = envelope["damaged"].isNull() & (envelope["seal"] == F.crc32(text))
        return F.when(
            is_valid & (F.array_size(envelope["values"]) == 1),
            F.get(envelope["values"], 0),
        )

    return bind(
        F.from_json(_wrap_with_checksum(text), envelope_schema, STRICT_JSON_OPTIONS),
        unwrap,
    )


def parse_nested_json_array(
    text: Column, outer: str, inner: str, item_schema: str
) -> Column:
    """Parse the array at `outer`.`inner` in a JSON document. Non-object elements become null.

    A JSON null yields an empty array. A missing key, a non-array value or malformed JSON yields null. Only the
    few documents that do not match the declared schema are parsed more than once.
    """
    parsed = parse_json_document(
        text, f"struct<{outer}: struct<{inner}: array<{item_schema}>>>"
    )[outer][inner]

    # The fallback reads elements as strings, so double a string's leading brace to distinguish it from an object.
    escaped = F.regexp_replace(text, r'([\[,]\s*+")\{', "$1{{")
    items = parse_json_document(
        escaped, f"struct<{outer}: struct<{inner}: array<string>>>"
    )[outer][inner]
    fallback = F.transform(
        items,
        lambda item: F.when(
            item.startswith("{"), F.from_json(item, item_schema, STRICT_JSON_OPTIONS)
        ),
    )

    entries = F.map_entries(
        parse_json_document(text, f"struct<{outer}: map<string, string>>")[outer]
    )
    is_null = F.exists(
        entries, lambda entry: (entry["key"] == inner) & entry["value"].isNull()
    )
    return F.coalesce(parsed, fallback, F.when(is_null, F.array()))


def quote_numbers(text: Column, *keys: str) -> Column:
    """Quote the JSON numbers under `keys` so they are read verbatim as strings, without rounding."""
    return F.regexp_replace(
        text,
        rf'("(?:{"|".join(keys)})"\s*+:\s*+)({JSON_NUMBER})(?=\s*+[,}}])',
        '$1"$2"',
    )


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst otherwise pushes a filter below the projection and evaluates the expression a second time.
    """
    return F.explode(F.array(expr))
