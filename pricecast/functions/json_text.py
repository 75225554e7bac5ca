"""Strict JSON parsing for settings and raw lines from landing files.

By default, Spark accepts single quotes and ignores anything after the first value, so a
malformed setting or two concatenated lines would parse as valid. Spark's parser treats JSON
nested more than 1,000 levels deep as malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# This control character never appears unescaped in valid JSON, so it is a safe element delimiter.
_END_MARKER = "\x01"


def parse_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, returning null otherwise.

    The text is parsed twice, once wrapped in braces and once in brackets. Trailing content can
    close one of the two wrappers but never both.
    """
    object_json = F.concat(F.lit('{"value":'), text, F.lit("}"))
    array_json = F.concat(F.lit("["), text, F.lit("]"))
    candidate = F.when(F.json_array_length(array_json) == 1, object_json)
    parsed = F.from_json(
        candidate, f"value {data_type}, {_CORRUPT_RECORD_COLUMN} string", _STRICT
    )
    valid_records = F.filter(
        F.array(parsed), lambda record: record[_CORRUPT_RECORD_COLUMN].isNull()
    )
    return F.get(valid_records, 0)["value"]


def json_array_items(text: Column) -> Column:
    """Return the elements of a JSON array as strings, or null if ``text`` is not a valid array.

    Strings are decoded and nulls are preserved. Other elements keep their raw text, so an unquoted
    symbol such as ``1.10`` does not become ``1.1``.
    """
    decoded = parse_json(text, "array<string>")

    def get_element_text(value: Column, raw_text: Column) -> Column:
        raw_text = F.btrim(raw_text, F.lit(" \t\r\n"))
        return F.when(
            value.isNotNull() & ~raw_text.startswith('"'), raw_text
        ).otherwise(value)

    return F.zip_with(decoded, _split_raw_elements(text), get_element_text)


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in JSON text so that Spark reads them without converting to a double.

    Malformed JSON stays malformed, since only valid numbers in value positions are quoted.
    """
    next_number_pattern = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})(?=\s*+[,\]}}])'
    return F.regexp_replace(text, next_number_pattern, '$1"$2"')


def _split_raw_elements(array_json: Column) -> Column:
    """Split a valid JSON array on top-level commas, ignoring those in strings or nested values."""
    tokens = F.regexp_extract_all(
        array_json, F.lit(rf'[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}]++)++'), 0
    )

    def consume_token(state: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        depth = F.least(state.depth, state.depth + depth_delta)
        delimited = F.regexp_replace(
            token, rf'\G((?:{_STRING}|[^",]++)*+),', f"$1{_END_MARKER}"
        )
        text = F.concat(
            state.text,
            F.when(depth == 1, delimited).when(depth > 1, token).otherwise(""),
        )
        return F.struct((state.depth + depth_delta).alias("depth"), text.alias("text"))

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.split(F.aggregate(tokens, initial_state, consume_token).text, _END_MARKER)
