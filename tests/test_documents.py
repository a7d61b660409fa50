"""Edge cases of document selection, parsing, flattening and key embedding.

All documents here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from dockflow.operators.flatten import FLAT_SCHEMA, flatten_documents
from dockflow.plans.documents import created_month, document_problems
from dockflow.sources.documents import infer_schema, select_keys


def docs(spark, rows):
    return spark.createDataFrame(rows, "document_id string, document string")


def flat(spark, rows, match="exact"):
    out = flatten_documents(docs(spark, rows), match=match).collect()
    return {r.document_id: r for r in out}


def test_output_schema_is_the_declared_38_columns(spark):
    df = flatten_documents(docs(spark, [("k", "{}")]))
    declared = [tuple(part.split()) for part in FLAT_SCHEMA.split(", ")]
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == declared
    assert len(df.columns) == 38


def test_key_selection_is_a_case_sensitive_substring(spark):
    rows = [("subscription_1", "{}"), ("old_subscription_1", "{}"), ("subscriptionX1", "{}"), ("Subscription_1", "{}"), (None, "{}")]
    kept = sorted(r.document_id for r in select_keys(docs(spark, rows)).collect())
    assert kept == ["old_subscription_1", "subscription_1"]


def test_malformed_document_keeps_key_and_text_with_all_fields_absent(spark):
    text = '{"name": "a", "events": {"values": ["Open"]}, "enabled": true, "x": broken'
    r = flat(spark, [("k", text)])["k"]
    assert r.corrupt_record == text
    assert r.name is None and r.enabled is None
    assert r.account_users == "" and r.nest_zone_ids == ""
    assert r.event_open is False and r.push_notification is False
    assert r.days_of_week == "mtwrfsu"


def test_wrong_typed_field_is_null_and_sets_corrupt_record(spark):
    text = '{"name":"a","notification_delay_minutes":"x"}'
    r = flat(spark, [("k", text)])["k"]
    assert r.name == "a"
    assert r.notification_delay_minutes is None
    assert r.corrupt_record == text


@pytest.mark.parametrize("text", ["{}", None, "", "  {  }  "])
def test_empty_documents_have_all_fields_absent(spark, text):
    r = flat(spark, [("k", text)])["k"]
    assert r.document_id == "k"
    assert r.corrupt_record is None
    assert r.zones == "" and r.event_off is False and r.days_of_week == "mtwrfsu"
    assert r.type is None and r.enabled is None


def test_leading_whitespace_and_quote_in_key(spark):
    r = flat(spark, [('a"b', ' \n {"name":"x"}')])['a"b']
    assert r.name == "x" and r.corrupt_record is None


def test_flags_compare_the_whole_list_unless_any_match(spark):
    rows = [
        ("a", '{"events":{"values":["OPEN"]}}'),
        ("b", '{"events":{"values":["Open","Closed"]}}'),
        ("c", '{"events":{"values":["Open",null]}}'),
        ("d", '{"events":{"values":[]}}'),
    ]
    exact = flat(spark, rows)
    assert [exact[k].event_open for k in "abcd"] == [True, False, True, False]
    anym = flat(spark, rows, match="any")
    assert [anym[k].event_open for k in "abcd"] == [True, True, True, False]
    assert anym["b"].event_closed is True and exact["b"].event_closed is False


def test_lists_numeric_lists_and_times(spark):
    rows = [
        ("a", '{"zones":{"values":["a",null,"b"]},"nest_zone_ids":{"values":[1,2]},'
              '"time_blocks":{"values":[{"day":"monday"},{"day":"Sunday","from_time":"09:00"}]}}'),
        ("b", '{"zones":{"values":[]},"nest_zone_ids":{"values":[]},"time_blocks":{"values":[]}}'),
        ("c", '{"time_blocks":{"values":[{"day":"Monday,Thursday","from_time":"08:00","to_time":"17:00"}]}}'),
    ]
    r = flat(spark, rows)
    assert (r["a"].zones, r["b"].zones, r["c"].zones) == ("a,b", "", "")
    assert (r["a"].nest_zone_ids, r["b"].nest_zone_ids, r["c"].nest_zone_ids) == ("[1,2]", "[]", "")
    assert r["a"].from_time is None and r["b"].from_time is None
    assert r["a"].days_of_week == "mtwrfsU"
    assert r["c"].days_of_week == "MtwRfsu" and (r["c"].from_time, r["c"].to_time) == ("08:00", "17:00")


def test_copied_booleans_keep_null(spark):
    r = flat(spark, [("k", '{"is_default":false}')])["k"]
    assert r.enabled is None and r.is_default is False


def test_weekday_mask_abbreviations_do_not_count(spark):
    r = flat(spark, [("k", '{"time_blocks":{"values":[{"day":"Mon"},{"day":"Weekdays"}]}}')])["k"]
    assert r.days_of_week == "mtwrfsu"


def test_document_problem_codes(spark):
    rows = [
        ("a", '{"subscription_id":"s","account_user_id":"u","notification_types":{"values":["Email"]},'
              '"time_blocks":{"values":[{"day":"Funday","from_time":"10:00","to_time":"09:00"}]}}'),
        ("b", '{"subscription_id":"s","account_user_id":"u","notification_types":{"values":["Email"]}}'),
        ("c", "{}"),
    ]
    out = {r.document_id: r.problems for r in document_problems(docs(spark, rows)).collect()}
    assert out["a"] == ["bad_day", "from_after_to"]
    assert out["b"] == []
    assert out["c"] == ["empty", "missing_account_user", "missing_subscription_id", "no_channel"]


def test_created_month_reads_both_formats(spark):
    rows = [("2015-03-06T01:55:22.240Z",), ("1425606922240",), ("2015-12-31T23:59:59Z",), ("soon",), (None,)]
    df = spark.createDataFrame(rows, "c string").select(created_month(F.col("c")).alias("m"))
    assert [r.m for r in df.collect()] == ["2015-03", "2015-03", "2015-12", None, None]


def test_schema_inference_rules(spark):
    rows = [
        ("a", '{"n":1,"m":1,"s":"x","o":{"b":1,"a":[1]},"z":null}'),
        ("b", '{"n":2.5,"m":"y","o":{"c":true,"a":[2]},"z":null}'),
        ("c", '{"n":3, broken'),
        ("d", "   "),
        ("e", '{"r":1,"r":2}'),
    ]
    schema = infer_schema(docs(spark, rows))
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert types == {
        "_corrupt_record": "string",
        "m": "string",
        "n": "double",
        "o": "struct<a:array<bigint>,b:bigint,c:boolean>",
        "r": "bigint",
        "s": "string",
        "z": "string",
    }
