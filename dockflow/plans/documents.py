"""Analytics over the subscription document export.

Documents are selected by key, parsed once against the declared schema and
kept when they are well-formed JSON objects. List fields are exploded into
(key, element) pairs, de-duplicated, then counted: two aggregations whose
first shuffle is on the pair, so one very popular element (a user owning a
large share of all subscriptions) is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import DAY_NAMES, day_of_epoch_millis, join_list, strip_ws
from dockflow.sources.documents import (
    is_blank,
    is_empty_object,
    parsed_documents,
    select_keys,
    text_field,
    well_formed_object,
    well_formed_objects,
    well_formed_value,
    wrong_scalar,
)
from dockflow.session import checkpoint_root, scratch_database
from dockflow.sources.tables import documents, write_table

# DuckDB selection of well-formed subscription objects shared by the reference SQL.
_SELECTED = """
sel AS (
  SELECT document_id, document, j FROM (
    SELECT document_id, document, CASE WHEN json_valid(document) THEN document::JSON END AS j
    FROM user_documents WHERE contains(document_id, 'subscription_'))
  WHERE json_type(j) = 'OBJECT')
"""


def selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription rows whose document is a well-formed JSON object, parsed as ``doc``."""
    return well_formed_objects(select_keys(documents(spark, tables_dir)))


def _elements(df: DataFrame, field: str, alias: str) -> DataFrame:
    """(document_id, element) for each non-NULL element of a list field."""
    return df.select("document_id", F.explode(F.col(f"doc.{field}.values")).alias(alias)).where(F.col(alias).isNotNull())


SUBSCRIPTION_TIME_BLOCKS_SQL = f"""
WITH {_SELECTED}
SELECT document_id, CAST(p - 1 AS INTEGER) AS position, b->>'day' AS day, b->>'from_time' AS from_time,
       b->>'to_time' AS to_time
FROM (SELECT document_id, unnest(CAST(j->'$.time_blocks.values' AS JSON[])) AS b,
             generate_subscripts(CAST(j->'$.time_blocks.values' AS JSON[]), 1) AS p FROM sel)
"""


def subscription_time_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per time block of every selected subscription, with its position."""
    blocks = selected(spark, tables_dir).select(
        "document_id", F.posexplode(F.col("doc.time_blocks.values")).alias("position", "b")
    )
    return blocks.select(
        "document_id",
        F.col("position").cast("int"),
        F.col("b.day").alias("day"),
        F.col("b.from_time").alias("from_time"),
        F.col("b.to_time").alias("to_time"),
    )


SUBSCRIPTION_FIELD_PRESENCE_SQL = f"""
WITH {_SELECTED}
SELECT field, count(*) FILTER (WHERE json_type(json_extract(j, '$."' || field || '"')) <> 'NULL') AS documents
FROM (SELECT j, unnest(list_distinct(json_keys(j))) AS field FROM sel) GROUP BY field
"""


def subscription_field_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level field name: selected rows where it holds a non-null value.

    Well-formed documents are read as maps from top-level key to value text. A field
    that is null wherever it occurs counts 0.
    """
    docs = select_keys(documents(spark, tables_dir))
    fields = docs.where(well_formed_object("document")).select(F.from_json("document", "map<string,string>").alias("m"))
    present = F.map_keys(F.map_filter(F.col("m"), lambda k, v: v.isNotNull()))
    names = fields.select(F.explode(F.array_distinct(F.map_keys("m"))).alias("field"), present.alias("present"))
    return names.groupBy("field").agg(F.count_if(F.array_contains("present", F.col("field"))).alias("documents"))


SUBSCRIPTIONS_PER_ACCOUNT_USER_SQL = f"""
WITH {_SELECTED},
users AS (SELECT DISTINCT document_id, unnest(json_extract_string(j, '$.account_users.values[*]')) AS u FROM sel),
en AS (SELECT document_id, bool_or(json_type(j->'$.enabled') = 'BOOLEAN' AND CAST(j->>'$.enabled' AS BOOLEAN)) AS e
       FROM sel GROUP BY document_id)
SELECT u AS account_user, count(*) AS subscriptions, count(*) FILTER (WHERE e) AS enabled_subscriptions
FROM users JOIN en USING (document_id) WHERE u IS NOT NULL GROUP BY u
"""


def subscriptions_per_account_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions per account user, and how many of them are enabled.

    One pass over the parsed documents: every row yields (key, user, enabled)
    for each listed user plus (key, NULL, enabled), so the key-level flag sees
    rows with empty lists too. Pairs are aggregated first; the key's flag is
    then spread over its aggregated pairs (one row per distinct user of the
    key), and users are counted with map-side combining.
    """
    sel = selected(spark, tables_dir)
    enabled = F.coalesce(F.col("doc.enabled"), F.lit(False))
    users = F.concat(
        F.filter(F.coalesce(F.col("doc.account_users.values"), F.array().cast("array<string>")), lambda u: u.isNotNull()),
        F.array(F.lit(None).cast("string")),
    )
    rows = sel.select("document_id", F.explode(users).alias("account_user"), enabled.alias("en"))
    pairs = rows.groupBy("document_id", "account_user").agg(F.max("en").alias("en"))
    key_enabled = F.max("en").over(Window.partitionBy("document_id"))
    flagged = pairs.withColumn("key_en", key_enabled).where(F.col("account_user").isNotNull())
    return flagged.groupBy("account_user").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count(F.when(F.col("key_en"), 1)).alias("enabled_subscriptions"),
    )


SUBSCRIPTIONS_PER_WEEKDAY_SQL = f"""
WITH {_SELECTED},
d AS (SELECT document_id, coalesce(array_to_string(json_extract_string(j, '$.time_blocks.values[*].day'), ','), '') AS days
      FROM sel WHERE json_type(j->'$.enabled') = 'BOOLEAN' AND CAST(j->>'$.enabled' AS BOOLEAN)),
w AS (SELECT * FROM (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) t(day))
SELECT w.day, count(DISTINCT d.document_id) AS subscriptions FROM w LEFT JOIN d ON contains(d.days, w.day) GROUP BY w.day
"""


def subscriptions_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled subscriptions whose schedule covers each day (seven rows, 0 if none)."""
    sel = selected(spark, tables_dir).where(F.coalesce(F.col("doc.enabled"), F.lit(False)))
    days_text = join_list(F.col("doc.time_blocks.values.day"))
    day_list = F.array(*[F.lit(d) for d in DAY_NAMES])
    covered = sel.select("document_id", F.explode(F.filter(day_list, lambda d: F.instr(days_text, d) > 0)).alias("day"))
    counts = covered.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("subscriptions"))
    week = spark.range(1).select(F.explode(day_list).alias("day"))
    return week.join(counts, "day", "left").select("day", F.coalesce("subscriptions", F.lit(0)).alias("subscriptions"))


def created_month(text: Column) -> Column:
    """yyyy-MM (UTC) of ISO-8601 text or of epoch milliseconds written in digits.

    ISO text without a zone is read as UTC. Months are computed from the epoch
    milliseconds of the instant, so the session time zone plays no part.
    """
    digits = text.rlike(r"^[0-9]+$")
    zoned = F.when(text.rlike(r"T.*(Z|[+-][0-9]{2}:?[0-9]{2})$"), text).when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(text, F.lit("T00:00:00Z"))
    ).otherwise(F.concat(text, F.lit("Z")))
    iso_ms = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.unix_millis(F.try_to_timestamp(zoned)))
    ms = F.when(digits, text.try_cast("bigint")).otherwise(iso_ms)
    return F.date_format(day_of_epoch_millis(ms), "yyyy-MM")


SUBSCRIPTIONS_CREATED_PER_MONTH_SQL = f"""
WITH {_SELECTED},
m AS (SELECT document_id, j->>'$.created_on_time' AS c FROM sel)
SELECT strftime(CASE WHEN regexp_full_match(c, '[0-9]+') THEN make_timestamp(CAST(c AS BIGINT) * 1000)
                     ELSE try_strptime(c, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) END, '%Y-%m') AS month,
       count(DISTINCT document_id) AS subscriptions
FROM m GROUP BY 1
"""


def subscriptions_created_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subscriptions per month of creation (NULL month when unreadable)."""
    sel = selected(spark, tables_dir)
    months = sel.select("document_id", created_month(F.col("doc.created_on_time")).alias("month")).distinct()
    return months.groupBy("month").agg(F.count(F.lit(1)).alias("subscriptions"))


NOTIFICATION_CHANNEL_MATRIX_SQL = f"""
WITH {_SELECTED},
r AS (SELECT row_number() OVER () AS rid, * FROM sel),
e AS (SELECT rid, document_id, lower(unnest(json_extract_string(j, '$.events.values[*]'))) AS event FROM r),
c AS (SELECT rid, lower(unnest(json_extract_string(j, '$.notification_types.values[*]'))) AS channel FROM r)
SELECT event, channel, count(DISTINCT document_id) AS subscriptions
FROM e JOIN c USING (rid) WHERE event IS NOT NULL AND channel IS NOT NULL GROUP BY event, channel
"""


def notification_channel_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions per (watched event, notification channel) pair.

    Pairs are formed within one document (its events times its channels), then
    reduced to distinct (event, channel, document) before counting.
    """
    sel = selected(spark, tables_dir)
    lowered = sel.select(
        "document_id",
        F.transform(F.col("doc.events.values"), F.lower).alias("ev"),
        F.transform(F.col("doc.notification_types.values"), F.lower).alias("ch"),
    )
    pairs = lowered.select("document_id", F.explode("ev").alias("event"), "ch").select(
        "document_id", "event", F.explode("ch").alias("channel")
    )
    distinct = pairs.where(F.col("event").isNotNull() & F.col("channel").isNotNull()).distinct()
    return distinct.groupBy("event", "channel").agg(F.count(F.lit(1)).alias("subscriptions"))


NOTIFICATION_RECIPIENTS_SQL = f"""
WITH {_SELECTED}
SELECT DISTINCT * FROM (
  SELECT document_id, 'user' AS channel, unnest(json_extract_string(j, '$.recipientUserIds.values[*]')) AS recipient FROM sel
  UNION ALL
  SELECT document_id, 'email', lower(trim(unnest(json_extract_string(j, '$.email_notification_list.values[*]')), E' \\t\\n\\r\\x0B\\x0C')) FROM sel)
WHERE recipient IS NOT NULL AND recipient <> ''
"""


def _recipients() -> Column:
    """The (channel, recipient) pairs of a parsed document: user ids and normalised e-mails."""
    users = F.transform(
        F.coalesce(F.col("doc.recipientUserIds.values"), F.array().cast("array<string>")),
        lambda u: F.struct(F.lit("user").alias("channel"), u.alias("recipient")),
    )
    emails = F.transform(
        F.coalesce(F.col("doc.email_notification_list.values"), F.array().cast("array<string>")),
        lambda e: F.struct(F.lit("email").alias("channel"), F.lower(strip_ws(e)).alias("recipient")),
    )
    return F.filter(
        F.concat(users, emails),
        lambda p: p["recipient"].isNotNull() & ((p["channel"] == "user") | (p["recipient"] != "")),
    )


def notification_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (subscription, channel, recipient): user ids and normalised e-mails.

    Both lists are turned into (channel, recipient) pairs in one projection and
    exploded once, so each document is parsed a single time.
    """
    return selected(spark, tables_dir).select("document_id", F.inline(_recipients())).distinct()


DEVICE_ALERT_COVERAGE_SQL = f"""
WITH {_SELECTED},
devices AS (
  SELECT DISTINCT j->>'$.serial_number' AS serial_number
  FROM (SELECT CASE WHEN json_valid(document) THEN document::JSON END AS j
        FROM user_documents WHERE starts_with(document_id, 'device_'))
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.serial_number') = 'VARCHAR'),
watching AS (
  SELECT document_id, j, unnest(json_extract_string(j, '$.device_serial_numbers.values[*]')) AS serial_number
  FROM sel WHERE json_type(j->'$.enabled') = 'BOOLEAN' AND CAST(j->>'$.enabled' AS BOOLEAN)),
found AS (
  SELECT serial_number, 'subscription' AS kind, document_id AS v FROM watching
  UNION SELECT serial_number, 'user', unnest(json_extract_string(j, '$.recipientUserIds.values[*]')) FROM watching
  UNION SELECT serial_number, 'email', lower(trim(unnest(json_extract_string(j, '$.email_notification_list.values[*]')),
                                                  E' \\t\\n\\r\\x0B\\x0C')) FROM watching)
SELECT serial_number, count(*) FILTER (WHERE kind = 'subscription') AS subscriptions,
       count(*) FILTER (WHERE kind = 'user' AND v IS NOT NULL OR kind = 'email' AND v <> '') AS recipients
FROM devices LEFT JOIN found USING (serial_number) GROUP BY serial_number
"""


def device_alert_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, the enabled subscriptions that watch it and the recipients they alert.

    A watching document gives one row per device and recipient, and one for itself;
    these are made distinct and counted. Devices that nothing watches have 0 in both.
    """
    export = documents(spark, tables_dir)
    devices = (
        export.where(F.col("document_id").startswith("device_") & well_formed_object("document"))
        .select(text_field("document", "serial_number").alias("serial_number"))
        .where(F.col("serial_number").isNotNull())
        .distinct()
    )
    itself = F.array(F.struct(F.lit("subscription").alias("channel"), F.col("document_id").alias("recipient")))
    watching = (
        selected(spark, tables_dir)
        .where(F.col("doc.enabled"))
        .select(F.col("doc.device_serial_numbers.values").alias("serials"), "document_id", _recipients().alias("others"))
        .select(F.explode("serials").alias("serial_number"), F.concat(itself, "others").alias("found"))
        .where(F.col("serial_number").isNotNull())
    )
    is_subscription = F.col("channel") == "subscription"
    counts = (
        watching.select("serial_number", F.inline("found"))
        .distinct()
        .groupBy("serial_number")
        .agg(F.count_if(is_subscription).alias("subscriptions"), F.count_if(~is_subscription).alias("recipients"))
    )
    return devices.join(counts, "serial_number", "left").fillna(0, ["subscriptions", "recipients"])


ENTRY_CODE_ALERT_SUMMARY_SQL = f"""
WITH {_SELECTED}
SELECT lower(trim(j->>'$.device_type', E' \\t\\n\\r\\x0B\\x0C')) AS device_type, count(*) AS documents,
       count(*) FILTER (WHERE json_type(j->'$.entry_code_uses_exceeded') = 'BOOLEAN'
                        AND CAST(j->>'$.entry_code_uses_exceeded' AS BOOLEAN)) AS exceeded,
       avg(CASE WHEN json_type(j->'$.entry_code_uses_exceeded_amount') IN ('BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.entry_code_uses_exceeded_amount' AS BIGINT) END) AS mean_amount
FROM sel GROUP BY 1
"""


def entry_code_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = selected(spark, tables_dir)
    return sel.groupBy(F.lower(strip_ws(F.col("doc.device_type"))).alias("device_type")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("doc.entry_code_uses_exceeded"), 1)).alias("exceeded"),
        F.avg("doc.entry_code_uses_exceeded_amount").alias("mean_amount"),
    )


DEVICE_SUBSCRIPTION_INDEX_SQL = f"""
WITH {_SELECTED}
SELECT DISTINCT serial_number, document_id FROM (
  SELECT document_id, unnest(json_extract_string(j, '$.device_serial_numbers.values[*]')) AS serial_number FROM sel)
WHERE serial_number IS NOT NULL
"""


def device_subscription_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _elements(selected(spark, tables_dir), "device_serial_numbers", "serial_number")
    return pairs.select("serial_number", "document_id").distinct()


DOCUMENT_KIND_COUNTS_SQL = """
SELECT CASE WHEN contains(document_id, '_') THEN regexp_extract(document_id, '^(.*)_', 1) END AS kind,
       count(*) AS documents, count(DISTINCT document_id) AS distinct_keys,
       count(*) FILTER (WHERE document IS NOT NULL AND document <> '' AND NOT json_valid(document)) AS malformed
FROM user_documents GROUP BY 1
"""


def document_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys and malformed documents per key kind (text before the last '_')."""
    docs = documents(spark, tables_dir)
    kind = F.when(F.col("document_id").contains("_"), F.regexp_extract("document_id", r"(?s)^(.*)_", 1))
    bad = (F.col("document") != "") & ~well_formed_value("document")
    return docs.groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("document_id").alias("distinct_keys"),
        F.count(F.when(bad, 1)).alias("malformed"),
    )


ORPHAN_SUBSCRIPTION_USERS_SQL = f"""
WITH {_SELECTED}
SELECT DISTINCT document_id, j->>'$.account_user_id' AS account_user_id FROM sel
WHERE json_type(j->'$.account_user_id') = 'VARCHAR'
  AND j->>'$.account_user_id' NOT IN (SELECT document_id FROM user_documents WHERE document_id IS NOT NULL)
"""


def _owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well-formed subscription document's owner, NULL unless given as text."""
    docs = select_keys(documents(spark, tables_dir)).where(well_formed_object("document"))
    return docs.select("document_id", text_field("document", "account_user_id").alias("account_user_id"))


def orphan_subscription_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions whose account user has no document in the export.

    Owners are reduced to distinct ids and anti-joined with the export's keys;
    only the (small) set of missing owners is joined back to the subscriptions,
    so an owner holding a large share of the subscriptions is never a hot
    join key against the whole export. The (key, owner) pairs are checkpointed
    once, so the documents are parsed a single time.
    """
    owners = (
        _owners(spark, tables_dir)
        .where(F.col("account_user_id").isNotNull())
        .distinct()
    )
    # The pairs are read twice below; checkpointing them keeps the documents
    # from being parsed twice.
    checkpoint_root(spark)
    owners = owners.checkpoint(eager=True)
    keys = documents(spark, tables_dir).select(F.col("document_id").alias("account_user_id")).where(
        F.col("account_user_id").isNotNull()
    )
    missing = owners.select("account_user_id").distinct().join(keys, "account_user_id", "left_anti")
    return owners.join(missing, "account_user_id", "left_semi").select("document_id", "account_user_id")


def approx_distinct_account_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Selected rows (exact) and a HyperLogLog++ estimate of distinct owners."""
    return _owners(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("documents"),
        F.approx_count_distinct("account_user_id", rsd).alias("est_account_users"),
    )


VALIDATION_CODES = (
    "bad_day",
    "empty",
    "from_after_to",
    "malformed",
    "missing_account_user",
    "missing_subscription_id",
    "no_channel",
    "wrong_type",
)


def document_problems(docs: DataFrame) -> DataFrame:
    """Each document with ``problems``: sorted codes of the rules it breaks."""
    p = parsed_documents(docs)
    blank_or_empty = (
        F.col("document").isNull()
        | (F.col("doc").isNull() & is_blank("document"))
        | is_empty_object("document")
    )
    blocks = F.col("doc.time_blocks.values")
    lower_days = [d.lower() for d in DAY_NAMES]
    rules = {
        "bad_day": F.coalesce(
            F.exists(blocks, lambda b: b.getField("day").isNotNull() & ~F.lower(b.getField("day")).isin(*lower_days)),
            F.lit(False),
        ),
        "empty": blank_or_empty,
        "from_after_to": F.coalesce(
            F.exists(blocks, lambda b: b.getField("from_time") > b.getField("to_time")), F.lit(False)
        ),
        "malformed": F.col("malformed"),
        "missing_account_user": F.col("doc.account_user_id").isNull(),
        "missing_subscription_id": F.col("doc.subscription_id").isNull(),
        "no_channel": F.coalesce(F.size(F.col("doc.notification_types.values")) <= 0, F.lit(True)),
        "wrong_type": F.when(F.col("wrong_type"), wrong_scalar("document")).otherwise(F.lit(False)),
    }
    problems = F.array_compact(F.array(*[F.when(rules[c], F.lit(c)) for c in VALIDATION_CODES]))
    return p.select("document_id", "document", problems.alias("problems"))


SUBSCRIPTION_VALIDATION_SQL = f"""
WITH src AS (
  SELECT document_id, document, CASE WHEN json_valid(document) AND json_type(document::JSON) = 'OBJECT' THEN document::JSON END AS j
  FROM user_documents WHERE contains(document_id, 'subscription_')),
p AS (
  SELECT document_id, list_sort(list_filter([
    CASE WHEN len(list_filter(json_extract_string(j, '$.time_blocks.values[*].day'),
         lambda d: d IS NOT NULL AND lower(d) NOT IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'))) > 0
         THEN 'bad_day' END,
    CASE WHEN document IS NULL OR trim(document, E' \\t\\n\\r') = '' OR regexp_full_match(document, '\\s*\\{{\\s*\\}}\\s*') THEN 'empty' END,
    CASE WHEN len(list_filter(CAST(j->'$.time_blocks.values' AS JSON[]), lambda b: (b->>'from_time') > (b->>'to_time'))) > 0
         THEN 'from_after_to' END,
    CASE WHEN document IS NOT NULL AND trim(document, E' \\t\\n\\r') <> '' AND j IS NULL THEN 'malformed' END,
    CASE WHEN j->>'$.account_user_id' IS NULL THEN 'missing_account_user' END,
    CASE WHEN j->>'$.subscription_id' IS NULL THEN 'missing_subscription_id' END,
    CASE WHEN coalesce(json_array_length(j->'$.notification_types.values'), 0) = 0 THEN 'no_channel' END,
    CASE WHEN json_type(j->'$.notification_delay_minutes') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
      OR json_type(j->'$.entry_code_uses_exceeded_amount') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
      OR json_type(j->'$.entry_code_uses_exceeded_time_period') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
      OR json_type(j->'$.enabled') NOT IN ('BOOLEAN', 'NULL') OR json_type(j->'$.is_default') NOT IN ('BOOLEAN', 'NULL')
      OR json_type(j->'$.isChanged') NOT IN ('BOOLEAN', 'NULL') OR json_type(j->'$.allZones') NOT IN ('BOOLEAN', 'NULL')
      OR json_type(j->'$.entry_code_uses_exceeded') NOT IN ('BOOLEAN', 'NULL') THEN 'wrong_type' END
  ], lambda x: x IS NOT NULL)) AS problems FROM src)
SELECT document_id, problems FROM p WHERE len(problems) > 0
"""


def subscription_validation(spark: SparkSession, tables_dir: str, database: str | None = None, table: str = "subscription_problems") -> DataFrame:
    """Write invalid subscription documents and their problem codes to a quarantine table."""
    database = database or scratch_database(spark, "documents")
    checked = document_problems(select_keys(documents(spark, tables_dir)))
    bad = checked.where(F.size("problems") > 0)
    return write_table(bad, f"{database}.{table}", mode="overwrite").select("document_id", "problems")
