"""Flatten parsed subscription documents into the 38-column table.

The output contract is declared once, in ``FLAT_COLUMNS``: each output column
names its source field and the rule that renders it. ``flatten`` turns the spec
into a single ``select`` of native expressions, so the whole step stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import (
    any_element_flag,
    join_list,
    json_array_text,
    weekday_mask,
    whole_list_flag,
)
from dockflow.sources.documents import CORRUPT, parsed_documents

# (output column, source field, rule, flag token) in output order.
#   copy    the field as parsed          list   values joined by ','
#   ids     numeric list as JSON text    text   integer rendered as text
#   flag    list equals/contains token   first  field of the first time block
#   days    weekday mask of block days   key    the row key
FLAT_COLUMNS = (
    ("document_id", None, "key", None),
    ("type", "type", "copy", None),
    ("subscription_id", "subscription_id", "copy", None),
    ("access_schedule_id", "access_schedule_id", "copy", None),
    ("account_users", "account_users", "list", None),
    ("access_events", "access_events", "list", None),
    ("access_groups", "access_groups", "list", None),
    ("email_notification_list", "email_notification_list", "list", None),
    ("nest_zones", "nest_zones", "copy", None),
    ("nest_zone_ids", "nest_zone_ids", "ids", None),
    ("name", "name", "copy", None),
    ("enabled", "enabled", "copy", None),
    ("serialnumber", "device_serial_numbers", "list", None),
    ("device_type", "device_type", "copy", None),
    ("accountuserid", "account_user_id", "copy", None),
    ("notification_delay_minutes", "notification_delay_minutes", "text", None),
    ("event_open", "events", "flag", "open"),
    ("event_closed", "events", "flag", "closed"),
    ("event_on", "events", "flag", "on"),
    ("event_off", "events", "flag", "off"),
    ("push_notification", "notification_types", "flag", "pushnotification"),
    ("email_notification", "notification_types", "flag", "email"),
    ("from_time", "from_time", "first", None),
    ("to_time", "to_time", "first", None),
    ("days_of_week", "day", "days", None),
    ("is_default", "is_default", "copy", None),
    ("is_changed", "isChanged", "copy", None),
    ("entry_code_uses_exceeded", "entry_code_uses_exceeded", "copy", None),
    ("entry_code_uses_exceeded_amount", "entry_code_uses_exceeded_amount", "text", None),
    ("entry_code_uses_exceeded_id", "entry_code_uses_exceeded_id", "copy", None),
    ("entry_code_uses_exceeded_time_period", "entry_code_uses_exceeded_time_period", "text", None),
    ("created_on_time", "created_on_time", "copy", None),
    ("created_by_user_id", "created_by_user_id", "copy", None),
    ("updated_on_time", "updated_on_time", "copy", None),
    ("corrupt_record", CORRUPT, "copy", None),
    ("allZones", "allZones", "copy", None),
    ("recipientUserIds", "recipientUserIds", "list", None),
    ("zones", "zones", "list", None),
)

FLAT_SCHEMA = (
    "document_id string, type string, subscription_id string, access_schedule_id string, "
    "account_users string, access_events string, access_groups string, "
    "email_notification_list string, nest_zones string, nest_zone_ids string, name string, "
    "enabled boolean, serialnumber string, device_type string, accountuserid string, "
    "notification_delay_minutes string, event_open boolean, event_closed boolean, "
    "event_on boolean, event_off boolean, push_notification boolean, "
    "email_notification boolean, from_time string, to_time string, days_of_week string, "
    "is_default boolean, is_changed boolean, entry_code_uses_exceeded boolean, "
    "entry_code_uses_exceeded_amount string, entry_code_uses_exceeded_id string, "
    "entry_code_uses_exceeded_time_period string, created_on_time string, "
    "created_by_user_id string, updated_on_time string, corrupt_record string, "
    "allZones boolean, recipientUserIds string, zones string"
)


def _render(doc: str, key: str, source: str | None, rule: str, token: str | None, match: str) -> Column:
    def field(name: str) -> Column:
        return F.col(doc).getField(name)

    if rule == "key":
        return F.col(key)
    if rule == "copy":
        return field(source)
    if rule == "list":
        return join_list(field(source).getField("values"))
    if rule == "ids":
        return json_array_text(field(source).getField("values"))
    if rule == "text":
        return field(source).cast("string")
    if rule == "flag":
        values = field(source).getField("values")
        return whole_list_flag(values, token) if match == "exact" else any_element_flag(values, token)
    blocks = field("time_blocks").getField("values")
    if rule == "first":
        return F.get(blocks, 0).getField(source)
    if rule == "days":
        return weekday_mask(join_list(blocks.getField(source)))
    raise ValueError(rule)


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL schema by name, in its order, cast to its types."""
    fields = [part.split(" ", 1) for part in schema.split(", ")]
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in fields])


def flatten(parsed: DataFrame, doc: str = "doc", key: str = "document_id", match: str = "exact") -> DataFrame:
    """Render the flat columns from a parsed-document column ``doc``.

    ``match="exact"``: a flag is true only when the whole lower-cased list equals
    its token. ``match="any"``: true when any lower-cased element equals it.
    """
    if match not in ("exact", "any"):
        raise ValueError("match must be 'exact' or 'any'")
    rendered = parsed.select(
        *[
            _render(doc, key, source, rule, token, match).alias(name)
            for name, source, rule, token in FLAT_COLUMNS
        ]
    )
    return conform(rendered, FLAT_SCHEMA)


def flatten_documents(docs: DataFrame, document: str = "document", key: str = "document_id", match: str = "exact") -> DataFrame:
    """Parse then flatten keyed documents; one output row per input row."""
    return flatten(parsed_documents(docs.select(key, document), document, "doc", strict_text=True), "doc", key, match)
