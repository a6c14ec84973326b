import datetime as dt
import json

import duckdb
import pytest
from tradeloom.operators.extract import embedded_state
from tradeloom.operators import classifier


def test_classifier_learns_within_a_null_category(spark):
    rows = [(None, "Pumps", "Steel", "steel pump")] * 2 + [(None, "Pumps", "Brass", "brass pump")] * 3
    model = classifier.train(spark.createDataFrame(rows, "category STRING, sub_category STRING, sub_sub_category STRING, product STRING"))
    asked = spark.createDataFrame([(1, None, "Pumps", "steel")], "id LONG, category STRING, sub_category STRING, product STRING")
    assert classifier.predict(model, asked, "id").first().predicted_leaf == "Steel"
    # Rows that meet every name of a large sub-category hold numbers only.
    assert {field.dataType.simpleString() for field in model["counts"].schema} == {"bigint"}


@pytest.mark.parametrize("state,status", [
    ('{"mcats": [{"name": "Steel"}]}', "ok"),
    ('{"a": 1, "a": 2, "mcats": [{"name": "Steel"}]}', "ok"),
    ('{"mcats": [{"name": "Steel"}]} {"b": 2}', "bad_json"),
    ('{"mcats": [{"name": "Steel"}]}, {"b": 2}', "bad_json"),
    ('{"mcats": [{"name": "Steel"}]}, "b": {"c": 2}', "bad_json"),
    ('{"mcats": [{"name": "Steel"}]}}, {"b": {"c": 2}', "bad_json"),
    ('{"mcats": [}', "bad_json"),
    ("{'mcats': [{'name': 'Steel'}]}", "bad_json"),
    ('{"mcats": []}', "no_leaves"),
])
def test_embedded_state_must_be_one_object(spark, state, status):
    page = f"<script>window.__INITIAL_STATE__ = {state};</script>"
    assert embedded_state(spark.createDataFrame([("u", page)], "url STRING, html STRING")).first().state_status == status
