"""Rules for reading documents, checked on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockflow.operators.flatten import flatten_documents
from dockflow.plans.documents import created_month, document_problems
from dockflow.sources.documents import infer_schema, parsed_documents, well_formed_object, well_formed_value

TEXTS = {
    '{"name":"a"}': (True, True),
    ' \n{"name":{"b":[1,{}]}} \n': (True, True),
    "{}": (True, True),
    "5": (False, True),
    '"text"': (False, True),
    "[1,2]": (False, True),
    "null": (False, True),
    '{"name":"a"} xyz': (False, False),
    '{"name":"a"}{"name":"b"}': (False, False),
    '{"a":1},{"b":2}': (False, False),
    '{"a":1}]}': (False, False),
    "{'name':'a'}": (False, False),
    '{"a":NaN}': (False, False),
    '{"name":"a': (False, False),
    "   ": (False, False),
}


def test_only_single_json_values_are_well_formed(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rows = df.select("t", well_formed_object("t").alias("o"), well_formed_value("t").alias("v")).collect()
    assert {r.t: (r.o, r.v) for r in rows} == TEXTS


def flat(spark, *documents):
    df = spark.createDataFrame([(f"subscription_{i}", d) for i, d in enumerate(documents)], "document_id string, document string")
    return sorted(flatten_documents(df).collect())


def test_wrong_kinds_in_text_fields_count_as_absent(spark):
    texts = ['{"name":1,"type":"t"}', '{"name":{"a":1},"type":"t"}', '{"name":"1","type":"t"}', '{"name":"a"} xyz']
    rows = flat(spark, *texts)
    assert [(r.name, r.type, r.corrupt_record) for r in rows] == [
        (None, "t", texts[0]),
        (None, "t", texts[1]),
        ("1", "t", None),
        (None, None, texts[3]),
    ]


def test_text_elements_of_a_mixed_list_stay_where_asked(spark):
    df = spark.createDataFrame([('{"account_users":{"type":"l","values":["u1",5]}}',)], "document string")
    users = [parsed_documents(df, whole_lists=w).select("doc.account_users.values").first()[0] for w in (False, True)]
    assert users == [["u1", None], None]


def test_validation_reports_wrong_scalars_only(spark):
    texts = ['{"enabled":"yes"}', '{"events":{"values":[1]}}', '{"notification_delay_minutes":1.5}', '{"enabled":null}']
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "document_id string, document string")
    rows = sorted(document_problems(df).collect())
    assert ["wrong_type" in r.problems for r in rows] == [True, False, True, False]


@pytest.mark.parametrize(
    "text, month",
    [("9" * 18, None), ("9" * 40, None), ("2015-03-04", "2015-03"), ("2015-03-31T23:30:00-02:00", "2015-04"), ("1425427200000", "2015-03"), ("soon", None)],
)
def test_created_month(spark, text, month):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(created_month(F.col("t"))).first()[0] == month


def test_inferred_types_hold_every_value(spark):
    texts = [
        '{"a":1,"big":12345678901234567890,"num":1,"mix":1,"none":null,"empty":{},"list":[],"o`b":{"OBJECT<":1}}',
        ' {"a":2,"big":1,"num":1.5,"mix":"","none":null,"empty":{},"list":[{"z":1},{"b":true}],"again":1,"again":"x"}',
        "",
        None,
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "document string")
    found = {f.name: f.dataType.simpleString() for f in infer_schema(docs)}
    assert found == {
        "a": "bigint", "again": "string", "big": "bigint", "empty": "struct<>", "list": "array<struct<b:boolean,z:bigint>>",
        "mix": "string", "none": "string", "num": "double", "o`b": "struct<OBJECT<:bigint>",
    }
    broken = docs.union(spark.createDataFrame([('{"a":1} x',)], docs.schema))
    assert [f.name for f in infer_schema(broken)][0] == "_corrupt_record"


def test_schema_counts_documents_that_repeat_a_key_further_down(spark):
    # Documents made up for the test.
    rows = [('{"a": 1}',), ('{"a": 1.5, "b": {"x": "old", "x": 2}, "c": [{"y": 1, "y": true}]}',)]
    found = {f.name: f.dataType.simpleString() for f in infer_schema(spark.createDataFrame(rows, "document string"))}
    assert found == {"a": "double", "b": "struct<x:bigint>", "c": "array<struct<y:boolean>>"}


@pytest.mark.parametrize(
    "number, kind",
    [("1", "bigint"), ("-0", "bigint"), ("9" * 42, "bigint"), ("-" + "1" * 19, "bigint"), ("1.0", "double"), ("1e2", "double"),
     ("-1E-2", "double"), ("0.50", "double"), ("1" * 40 + ".5", "double")],
)
def test_numbers_are_whole_if_written_so(spark, number, kind):
    # Documents made up for the test; the strings look like numbers or end in an escaped quote.
    text = f'{{"a":{number},"b":{{"1.5":[{number},3]}},"c 2.5":"x\\\\","d":"\\"1e5, {"7" * 50}","e":true}}'
    found = {f.name: f.dataType.simpleString() for f in infer_schema(spark.createDataFrame([(text,)], "document string"))}
    assert found == {"a": kind, "b": f"struct<1.5:array<{kind}>>", "c 2.5": "string", "d": "string", "e": "boolean"}


def test_schema_of_a_very_long_document(spark):
    text = '{"a":[' + "1,2.5," * 300_000 + '3],"b":"' + r"\"1.5" * 300_000 + '"}'
    found = {f.name: f.dataType.simpleString() for f in infer_schema(spark.createDataFrame([(text,)], "document string"))}
    assert found == {"a": "array<double>", "b": "string"}
