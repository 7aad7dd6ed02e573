"""Tests for JSON messages and raw files. The malformed payloads are synthetic."""

import gzip
import json
import math
from datetime import date

import pytest

from quotelake.functions.shapes import infer_json_schema, explode_schema_fields
from quotelake.jobs.compact import compact_folder
from quotelake.schemas import DOUBLE, QUOTE_SCHEMA, STRING
from tests.support import timestamp_at, values


def create_messages_df(spark, payloads):
    return spark.createDataFrame(list(enumerate(payloads)), "id int, data string")


def test_infers_json_types_from_literal_syntax(spark):
    payload = '{"a": 1, "b": 1.0, "c": "1", "d": NaN, "e": null, "f": true, "g": {"x": 1, "x": 2}, "h": [],'
    payload += f' "i": 1e2, "j": "{{", "k": {"9" * 50}, "a": "again"}}'
    schemas_df = create_messages_df(spark, [payload, "[1]", "{}{}", None]).withColumn(
        "shape", infer_json_schema("data")
    )
    json_types = values(
        schemas_df.select(explode_schema_fields("shape")),
        "json_type",
        order=["field_name"],
    )
    assert (
        json_types
        == "string float string float null boolean object array float string integer".split()
    )


def test_distinguishes_standard_schema_from_type_drift_and_malformed_json(spark):
    valid_record = {
        field.name: {STRING: "text", DOUBLE: 1.5}.get(field.dataType, 1)
        for field in QUOTE_SCHEMA
    }
    payload = json.dumps(valid_record)
    payloads = [
        payload,
        f" {payload}",
        json.dumps(valid_record | {"close": 2}),
        payload.replace("1.5", "01.5"),
        payload * 2,
    ]
    standard_schema, slow_path_schema, integer_close_schema, *malformed_results = (
        values(
            create_messages_df(spark, payloads), infer_json_schema("data"), order=["id"]
        )
    )
    assert (
        standard_schema == slow_path_schema != integer_close_schema
        and malformed_results == [None, None]
    )
