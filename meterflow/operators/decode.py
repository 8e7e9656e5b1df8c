"""Decode message bodies into typed payloads, and quarantine the ones that fail.

A body is base64 text of a UTF-8 JSON object.  Decoding is one narrow stage:
every check is a built-in expression, so a malformed message never throws
(ANSI mode stays on) and instead gets the first failing reason:

    no_device      attributes.device_id is null
    no_body        data is null or empty
    bad_base64     data is not strict, padded base64
    bad_utf8       the bytes are not UTF-8
    bad_json       the text is not a JSON object (truncated text included)
    missing_field  t, at, seq, per, cur, lst or use is absent, null or not a JSON integer

JSON is parsed once into a VARIANT so that each field's JSON type can be
checked: a quoted number or a decimal is not an integer.  Of a repeated key the
last value counts.  ``pts`` is only used if all its entries are JSON integers; else it
counts as absent, and the snapshot's whole use becomes one interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload fields every snapshot must carry as JSON integers.
REQUIRED_FIELDS = ["t", "at", "seq", "per", "cur", "lst", "use"]
# Optional health metrics carried as JSON numbers.
METRIC_FIELDS = ["sig", "snr", "sgp", "sqp", "btv", "btp"]
_FIELDS = f"struct<{', '.join(f'`{name}`: variant' for name in [*REQUIRED_FIELDS, 'pts', *METRIC_FIELDS, 'try', 'v'])}>"
# Reasons, in the order they are checked.
REJECT_REASONS = ["no_device", "no_body", "bad_base64", "bad_utf8", "bad_json", "missing_field"]

_BASE64 = r"^[A-Za-z0-9+/]*={0,2}\z"
# Put after a body so that text behind its first JSON value makes the whole invalid.
_END = "end of body"
_NUMBER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _body_and_reason(messages: DataFrame) -> DataFrame:
    """(message_id, device_id, received_at, __body, reason): the JSON parsed once, reason null when valid.

    Each step is its own projection and each later step refers to the
    previous step's column, so base64 decoding, UTF-8 validation and JSON
    parsing run once per message however many checks read their result.
    ``__body`` is a struct of the payload's fields, taken from the object in one
    pass, since every look-up in a variant compares its keys anew.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    data = F.col("data")
    step1 = messages.select(
        "message_id", F.col("attributes.device_id").alias("device_id"), "received_at",
        (data.isNull() | (data == "")).alias("__empty"),
        F.coalesce(data.rlike(_BASE64) & (F.length(data) % 4 == 0), F.lit(False)).alias("__b64_ok"),
        data.alias("__data"))
    step2 = step1.select(
        "*", F.when(F.col("__b64_ok"), F.try_to_binary(F.col("__data"), F.lit("base64"))).cast("string")
        .alias("__text")).drop("__data")
    step3 = step2.select("*", F.coalesce(F.is_valid_utf8(F.col("__text")), F.lit(False)).alias("__utf8_ok"))
    closed = F.concat(F.lit("["), F.col("__text"), F.lit(f', "{_END}"]'))
    parsed = step3.select("*", F.try_parse_json(F.when(F.col("__utf8_ok"), closed)).alias("__parsed")).drop("__text")
    whole = F.coalesce(F.try_variant_get("__parsed", "$[1]", "string") == _END, F.lit(False)) & F.variant_get(
        "__parsed", "$[2]", "variant").isNull()
    # Null for anything but an object.
    fields = F.when(whole, F.try_variant_get("__parsed", "$[0]", _FIELDS))
    step4 = parsed.select("*", fields.alias("__body")).drop("__parsed")
    body = F.col("__body")
    fields_ok = F.lit(True)
    for name in REQUIRED_FIELDS:
        fields_ok = fields_ok & F.coalesce(_json_type(body[name]) == "BIGINT", F.lit(False))
    reason = (F.when(F.col("device_id").isNull(), "no_device")
              .when(F.col("__empty"), "no_body")
              .when(~F.col("__b64_ok"), "bad_base64")
              .when(~F.col("__utf8_ok"), "bad_utf8")
              .when(body.isNull(), "bad_json")
              .when(~fields_ok, "missing_field"))
    return step4.select("message_id", "device_id", "received_at", "__body", reason.alias("reason"))


def _number(value: Column, kind: str) -> Column:
    # Whole numbers are read as they are stored and cast afterwards, which costs far less than a cast within the variant.
    whole = F.when(_json_type(value) == "BIGINT", F.try_variant_get(value, "$", "bigint").cast(kind))
    return F.coalesce(whole, F.when(_json_type(value).rlike(_NUMBER_TYPES), F.try_variant_get(value, "$", kind)))


def payload_columns(body: Column) -> list[Column]:
    """Typed payload columns of a valid body's fields."""
    cols = [F.try_variant_get(body[name], "$", "bigint").alias(name) for name in REQUIRED_FIELDS]
    # The type of an array leaves out its nulls.
    pts = F.when(_json_type(body["pts"]) == "ARRAY<BIGINT>", F.try_variant_get(body["pts"], "$", "array<bigint>"))
    cols.append(F.coalesce(F.when(F.forall(pts, lambda x: x.isNotNull()), pts), F.array().cast("array<bigint>")).alias("pts"))
    cols += [_number(body[name], "double").alias(name) for name in METRIC_FIELDS]
    cols.append(F.coalesce(_number(body["try"], "bigint"), F.lit(0).cast("bigint")).alias("try"))
    cols.append(F.coalesce(F.try_variant_get(body["v"], "$", "string"), F.lit("unknown")).alias("v"))
    return cols


PAYLOAD_COLUMNS = ["message_id", "device_id", "received_at", *REQUIRED_FIELDS, "pts", *METRIC_FIELDS, "try", "v"]
REJECT_COLUMNS = ["message_id", "device_id", "received_at", "reason"]


def _rows_where(cond: Column, fields: list[Column]) -> Column:
    # A generator, not a filter: Catalyst would push a filter below the parse and
    # evaluate the JSON twice, while ``inline`` keeps one parse per message.
    return F.inline(F.when(cond, F.array(F.struct(*fields))))


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(payloads, rejects) of one decode pass; together they hold every message once per copy."""
    staged = _body_and_reason(messages)
    ids = [F.col("message_id"), F.col("device_id"), F.col("received_at")]
    valid = staged.select(_rows_where(F.col("reason").isNull(), ids + payload_columns(F.col("__body"))))
    rejected = staged.select(_rows_where(F.col("reason").isNotNull(), ids + [F.col("reason")]))
    return valid, rejected


def decode_with_reason(messages: DataFrame) -> DataFrame:
    """Every message once per copy with its ``reason`` (null when valid) and its payload columns.

    Payload columns are null on rejected rows.  This single-pass form is what
    a capture job materializes before routing rows to the quarantine and the
    warehouse, so the JSON is parsed once however many outputs read it.
    """
    staged = _body_and_reason(messages)
    typed = staged.select("message_id", "device_id", "received_at", "reason", *payload_columns(F.col("__body")))
    valid = F.col("reason").isNull()
    return typed.select("message_id", "device_id", "received_at", "reason",
                        *[F.when(valid, F.col(n)).alias(n) for n in PAYLOAD_COLUMNS[3:]])


def decode_messages(messages: DataFrame, distinct_ids: bool = True) -> DataFrame:
    """Typed payloads of the valid messages.

    With ``distinct_ids`` exact redeliveries (same ``message_id``) collapse to
    one row; this is a partial aggregation, so a message delivered very many
    times is reduced on the map side before the shuffle.
    """
    valid = split_messages(messages)[0]
    return valid.dropDuplicates(["message_id"]) if distinct_ids else valid


def rejected_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct rejected ``message_id`` with the first failing reason."""
    return split_messages(messages)[1].dropDuplicates(["message_id"])
