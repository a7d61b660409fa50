"""Keyed JSON documents: key selection, declared-schema parsing, well-formedness.

Documents are parsed once with ``from_json`` against the declared subscription
schema in PERMISSIVE mode. A malformed document keeps its row (and key) and its
original text lands in ``_corrupt_record``; a field of the wrong kind becomes
NULL and also sets ``_corrupt_record`` while its siblings stay.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from dockflow.functions.columns import col

SUBSCRIPTION_KEY_MARKER = "subscription_"
CORRUPT = "_corrupt_record"

# The declared top-level fields of a subscription document, by kind.
STRING_FIELDS = (
    "type",
    "subscription_id",
    "name",
    "access_schedule_id",
    "account_user_id",
    "created_by_user_id",
    "created_on_time",
    "updated_on_time",
    "device_serial_number",
    "device_type",
    "entry_code_uses_exceeded_id",
    "nest_zones",
)
BOOLEAN_FIELDS = ("enabled", "is_default", "isChanged", "allZones", "entry_code_uses_exceeded")
INTEGER_FIELDS = (
    "notification_delay_minutes",
    "entry_code_uses_exceeded_amount",
    "entry_code_uses_exceeded_time_period",
)
STRING_LIST_FIELDS = (
    "access_events",
    "access_groups",
    "account_users",
    "device_serial_numbers",
    "email_notification_list",
    "events",
    "notification_types",
    "recipientUserIds",
    "zones",
)
TIME_BLOCK_FIELDS = ("day", "from_time", "to_time", "type")
TIME_BLOCK_TYPE = f"struct<{','.join(f'{f}:string' for f in TIME_BLOCK_FIELDS)}>"


def subscription_schema() -> str:
    """DDL of the declared document schema plus the corrupt-record column."""
    parts = [f"`{f}` string" for f in STRING_FIELDS]
    parts += [f"`{f}` boolean" for f in BOOLEAN_FIELDS]
    parts += [f"`{f}` bigint" for f in INTEGER_FIELDS]
    parts += [f"`{f}` struct<type:string,values:array<string>>" for f in STRING_LIST_FIELDS]
    parts.append("`nest_zone_ids` struct<type:string,values:array<bigint>>")
    parts.append(f"`time_blocks` struct<type:string,values:array<{TIME_BLOCK_TYPE}>>")
    parts.append(f"`{CORRUPT}` string")
    return ", ".join(parts)


STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PARSE_OPTIONS = STRICT | {"columnNameOfCorruptRecord": CORRUPT}


def select_keys(docs: DataFrame, marker: str = SUBSCRIPTION_KEY_MARKER, key: str = "document_id") -> DataFrame:
    """Rows whose key contains the marker (case-sensitive, anywhere; NULL keys dropped).

    ``contains`` reaches the Parquet scan as a pushed ``StringContains`` filter.
    """
    return docs.where(F.col(key).contains(marker))


def parse(document: str | Column, schema: str | None = None) -> Column:
    """Parse JSON text against a declared schema, capturing malformed input."""
    return F.from_json(col(document), schema or subscription_schema(), PARSE_OPTIONS)


def text_field(document: str | Column, field: str) -> Column:
    """A top-level field of a well-formed document if it holds text, else NULL."""
    value = F.from_json(col(document), f"`{field}` variant", STRICT)[field]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_blank(document: str | Column) -> Column:
    """NULL or empty text."""
    d = col(document)
    return d.isNull() | (d == "")


def well_formed_value(document: str | Column) -> Column:
    """One JSON value with nothing but white space around it; never NULL.

    The JSON reader ignores what follows the first value. As an array element before
    a marked one, the text gives exactly two elements only if it is a single value.
    """
    end = F.lit('{"_end":true}')
    elements = F.from_json(F.concat(F.lit("["), col(document), F.lit(","), end, F.lit("]")), "array<string>", STRICT)
    # The outer array only names the parsed elements, so that the text is parsed once.
    single = F.exists(F.array(elements), lambda e: (F.size(e) == 2) & (F.get(e, F.lit(1)) == end))
    return F.coalesce(single, F.lit(False))


def well_formed_object(document: str | Column) -> Column:
    """One JSON object with nothing but white space around it; never NULL."""
    return F.coalesce(col(document).rlike(r"^\s*\{"), F.lit(False)) & well_formed_value(document)


def is_empty_object(document: str | Column) -> Column:
    """The text ``{}``, white space allowed inside and around."""
    return col(document).rlike(r"^\s*\{\s*\}\s*$")


def syntax_error(document: str | Column) -> Column:
    """True when non-empty text is not a well-formed JSON object."""
    return ~is_blank(document) & ~well_formed_object(document)


def wrong_scalar(document: str | Column) -> Column:
    """True when a field declared integer or boolean holds another non-null kind."""
    kinds = F.from_json(col(document), ", ".join(f"`{f}` variant" for f in (*INTEGER_FIELDS, *BOOLEAN_FIELDS)), STRICT)
    wrong = F.lit(False)
    for fields, kind in ((INTEGER_FIELDS, "BIGINT"), (BOOLEAN_FIELDS, "BOOLEAN")):
        for field in fields:
            wrong = wrong | F.coalesce(~F.is_variant_null(kinds[field]) & (F.schema_of_variant(kinds[field]) != kind), F.lit(False))
    return wrong


# Text the JSON reader produces when a text field or string list holds a number, a
# boolean, an object or an array, as a whole element of the joined values (joined with
# the \u0001 control character). Only documents with such an element are read again.
ELEMENT_SEPARATOR = "\u0001"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NON_TEXT_LOOK = f"(?:^|\u0001)(?:{NUMBER}|true|false|[\\[{{][^\u0001]*[\\]}}])(?:\u0001|$)"


KINDS_SCHEMA = ", ".join(
    [f"`{f}` struct<values:array<variant>>" for f in STRING_LIST_FIELDS]
    + [f"`{f}` variant" for f in STRING_FIELDS]
    + [f"`time_blocks` struct<values:array<struct<{','.join(f'{f}:variant' for f in TIME_BLOCK_FIELDS)}>>>"]
)


def _not_text(value: Column) -> Column:
    return ~F.is_variant_null(value) & (F.schema_of_variant(value) != "STRING")


def parsed_documents(
    docs: DataFrame, document: str = "document", into: str = "doc", schema: str | None = None, whole_lists: bool = True,
    strict_text: bool = False,
) -> DataFrame:
    """Add the parsed struct ``into`` and the flags ``malformed`` and ``wrong_type``.

    ``malformed``: non-blank text that is not a well-formed JSON object. Its
    fields are all NULL and ``_corrupt_record`` holds the text (Spark's parser
    would otherwise keep the fields read before a truncation).
    ``wrong_type``: a well-formed object with a field of the wrong kind (an
    integer or boolean field holding another kind, a list wrapper that is not
    an object with an array of its element kind); that field is NULL, its
    siblings stay, and ``_corrupt_record`` holds the text. With ``strict_text`` the same is done for a
    string field, also of a time block, that holds another kind, which ``wrong_type`` doesn't report.

    With no ``schema`` the declared subscription schema is used. The JSON
    reader turns a number in a string field or list into its text, so a document
    with values that look like such text is read a second time as variants,
    which tell a real string from another kind. A list holding such an element
    is NULL as a whole, or with ``whole_lists=False`` only that element is. The parsed text is
    exploded from an array of one, because the optimizer would copy the parse into every
    filter on it, but never copies what was exploded.
    """
    lists = STRING_LIST_FIELDS if schema is None else ()
    declared = schema or subscription_schema()
    raw = f"_{into}_raw"
    kinds = f"_{into}_kinds"
    once = F.array(F.struct(parse(document, declared).alias("doc"), syntax_error(document).alias("malformed")))
    parsed = docs.select("*", F.explode(once).alias(raw)).select("*", F.col(f"{raw}.malformed").alias("malformed")).withColumn(raw, F.col(f"{raw}.doc"))
    struct = F.col(raw)
    wrong_list = wrong_text = F.lit(False)
    if lists:
        values = [F.col(f"{raw}.{field}.values") for field in lists] + [F.col(f"{raw}.{field}") for field in STRING_FIELDS if strict_text]
        values += [F.col(f"{raw}.time_blocks.values.{field}") for field in TIME_BLOCK_FIELDS if strict_text]
        joined = F.concat_ws(ELEMENT_SEPARATOR, *values)
        parsed = parsed.withColumn(kinds, F.when(joined.rlike(NON_TEXT_LOOK), parse(document, KINDS_SCHEMA)))
        rebuilt = F.col(raw)
        for field in lists:
            elements = F.col(f"{kinds}.{field}.values")
            bad = F.coalesce(F.exists(elements, _not_text), F.lit(False))
            held = F.col(f"{raw}.{field}")
            texts = F.zip_with(held["values"], elements, lambda text, kind: F.when(~_not_text(kind), text))
            mended = F.lit(None) if whole_lists else held.withField("values", texts)
            rebuilt = rebuilt.withField(field, F.when(bad, mended).otherwise(held))
            wrong_list = wrong_list | bad
        for field in STRING_FIELDS if strict_text else ():
            bad = F.coalesce(_not_text(F.col(f"{kinds}.{field}")), F.lit(False))
            rebuilt = rebuilt.withField(field, F.when(~bad, F.col(f"{raw}.{field}")))
            wrong_text = wrong_text | bad
        if strict_text:
            blocks, block_kinds = F.col(f"{raw}.time_blocks"), F.col(f"{kinds}.time_blocks.values")
            texts = lambda block, kind: F.when(
                block.isNotNull(), F.struct(*[F.when(~_not_text(kind[f]), block[f]).alias(f) for f in TIME_BLOCK_FIELDS])
            )
            bad = F.lit(False)
            for field in TIME_BLOCK_FIELDS:
                bad = bad | F.coalesce(F.exists(block_kinds, lambda kind: F.coalesce(_not_text(kind[field]), F.lit(False))), F.lit(False))
            mended = blocks.withField("values", F.zip_with(blocks["values"], block_kinds, texts))
            rebuilt = rebuilt.withField("time_blocks", F.when(bad, mended).otherwise(blocks))
            wrong_text = wrong_text | bad
        rebuilt = rebuilt.withField(
            CORRUPT, F.coalesce(F.col(f"{raw}.{CORRUPT}"), F.when(wrong_list | wrong_text, F.col(document)))
        )
        struct = F.when(F.col(kinds).isNull(), F.col(raw)).otherwise(rebuilt)
    blank = F.from_json(F.lit("{}"), declared, PARSE_OPTIONS).withField(CORRUPT, F.col(document))
    return (
        parsed.withColumn(into, F.when(F.col("malformed"), blank).otherwise(struct))
        .withColumn("wrong_type", (F.col(f"{raw}.{CORRUPT}").isNotNull() | wrong_list) & ~F.col("malformed"))
        .drop(raw, kinds)
    )


def well_formed_objects(docs: DataFrame, document: str = "document", into: str = "doc") -> DataFrame:
    """Parsed documents that are well-formed JSON objects (leading white space allowed)."""
    return parsed_documents(docs, document, into, whole_lists=False).where(F.col(into).isNotNull() & ~F.col("malformed"))


# What precedes a number in JSON text: strings, and numbers that need no change. Quantifiers
# are possessive, so long texts don't deepen the matcher's stack.
_STRING = r'"(?:[^"\\]|\\.)*+"'
FRACTION = rf'(?s)\G(?<before>(?:[^"0-9-]|{_STRING}|-?[0-9]++(?![.eE]))*+)-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?'
LONG_NUMBER = rf'(?s)\G(?<before>(?:[^"0-9]|{_STRING}|[0-9]{{1,18}}+(?![0-9]))*+)[0-9]++'


def same_kinds(document: str | Column) -> Column:
    """JSON text with other numbers of the same kind, for telling kinds apart.

    A variant takes ``1.0`` for a whole number, and ``1e2`` and very long whole numbers for
    doubles. Here a number written with a point or an exponent becomes 0.5, and a
    whole number of over 18 digits becomes 1. Strings stay as they are.
    """
    return F.regexp_replace(F.regexp_replace(col(document), FRACTION, "${before}0.5"), LONG_NUMBER, "${before}1")


#: Lets variants keep the last of a key's values in place of failing.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _plain_type(found: DataType) -> DataType:
    """Whole numbers as bigint, other numbers as double, mixed or unknown kinds as string."""
    if isinstance(found, StructType):
        return StructType([StructField(f.name, _plain_type(f.dataType)) for f in sorted(found, key=lambda f: f.name)])
    if isinstance(found, ArrayType):
        return ArrayType(_plain_type(found.elementType))
    if isinstance(found, DecimalType):
        return DoubleType() if found.scale else LongType()
    return StringType() if isinstance(found, (NullType, VariantType)) else found


def infer_schema(docs: DataFrame, document: str = "document") -> StructType:
    """The union schema of all well-formed JSON objects, fields sorted by name.

    Numbers written as whole become bigint, however long, and those with a point or an
    exponent double, because no reader takes ``1.0`` for a bigint (both together double); other
    mixes of kinds string, fields only ever null string; objects become structs of the
    union of their fields. ``_corrupt_record`` appears when some non-empty document is
    malformed. Of a repeated key the last occurrence counts, at every level.

    Types are merged per field in one aggregation, inside each task first. One row per
    field name comes to the driver.
    """
    entries = F.map_entries(F.from_json(same_kinds(document), "map<string,variant>", STRICT))
    later = F.reverse(entries)
    names = later["key"]
    last = F.filter(later, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    broken = F.map_entries(F.create_map(F.lit(CORRUPT), F.parse_json(F.lit("null"))))
    found = F.when(well_formed_object(document), last).when(~is_blank(document), broken)
    types = (
        docs.select(F.inline(found).alias("field", "value"))
        .groupBy("field")
        .agg(F.schema_of_variant_agg("value").alias("type"))
        .orderBy("field")
    )
    conf = docs.sparkSession.conf
    before = conf.get(REPEATED_KEYS)
    conf.set(REPEATED_KEYS, "true")
    try:
        fields = types.collect()
    finally:
        conf.set(REPEATED_KEYS, before)
    # Objects are structs in a schema; quoted names stay as they are.
    ddl = [re.sub(r"(`(?:[^`]|``)*`)|OBJECT<", lambda m: m[1] or "STRUCT<", r.type) for r in fields]
    return StructType([StructField(r.field, _plain_type(DataType.fromDDL(t))) for r, t in zip(fields, ddl)])
