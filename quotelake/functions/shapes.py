"""Infer the schema of a JSON object: its top-level keys and the JSON type of each value.

Nearly all messages match the field order and types of the quote schema, so a regex fast path handles
them in the JVM. The rest fall back to a Python UDF, because each of Spark's parsers loses a required
type distinction: ``1`` vs. ``"1"``, or ``1`` vs. ``1.0``.
"""

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import DOUBLE, LONG, QUOTE_SCHEMA, STRING
from quotelake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}

# Maps each Spark type to its JSON type and a regex for its usual serialized form.
_EXPECTED_VALUE_PATTERNS = {
    STRING: ("string", r'"[^"\\\x00-\x1f]*+"'),
    LONG: ("integer", r"-?(?:0|[1-9]\d*+)"),
    DOUBLE: ("float", r"-?(?:0|[1-9]\d*+)\.\d++"),
}
_EXPECTED_SCHEMA_JSON = json.dumps(
    {field.name: _EXPECTED_VALUE_PATTERNS[field.dataType][0] for field in QUOTE_SCHEMA}
)
_EXPECTED_FIELDS_PATTERN = ", ?".join(
    f'"{field.name}": ?{_EXPECTED_VALUE_PATTERNS[field.dataType][1]}'
    for field in QUOTE_SCHEMA
)


def infer_json_schema(col_name: str) -> Column:
    """Return the schema as a string for cheap grouping, or null unless the value is a single JSON object."""

    @F.pandas_udf("string")
    def infer_schema_udf(texts: pd.Series) -> pd.Series:
        # Only the types matter, so skip converting integers, which may be arbitrarily long.
        decoder = json.JSONDecoder(parse_int=len)
        return texts.map(lambda text: _infer_schema(text, decoder), na_action="ignore")

    matches_expected = F.col(col_name).rlike(rf"\A\{{{_EXPECTED_FIELDS_PATTERN}\}}\z")
    return F.when(matches_expected, _EXPECTED_SCHEMA_JSON).otherwise(
        infer_schema_udf(F.when(~matches_expected, F.col(col_name)))
    )


def explode_schema_fields(schema_col: str) -> Column:
    """Explode an inferred schema into one (``field_name``, ``json_type``) row per key."""
    return F.explode(F.from_json(schema_col, "map<string, string>")).alias(
        "field_name", "json_type"
    )


def _infer_schema(text: str, decoder: json.JSONDecoder) -> str | None:
    try:
        parsed = decoder.decode(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(parsed, dict):
        return None
    return json.dumps({key: _JSON_TYPES[type(value)] for key, value in parsed.items()})
