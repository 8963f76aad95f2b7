"""Report requests: decoding, validation, rejections and resends.

A request is a JSON object with text fields ``year``, ``month``,
``advertiser``, ``no_po`` (base64 of the purchase order) and ``type_order``,
and text arrays ``client`` and ``cc``.  Parsing uses Spark's VARIANT type so
that a field's JSON type is checked, not coerced: the advertiser written as
a JSON number is a wrong type, not a valid id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a request payload, in the order they are validated.
REQUEST_FIELDS = ("year", "month", "advertiser", "no_po", "type_order", "client", "cc")
TEXT_FIELDS = ("year", "month", "advertiser", "no_po", "type_order")
LIST_FIELDS = ("client", "cc")

# "\z" is the very end; "$" would let a final line break pass.
_YEAR = r"^(?!0000)[0-9]{4}\z"
_YEAR_MONTH = r"^(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\z"
_DIGITS = r"^[0-9]+\z"
_PADDED_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_ASCII_HEX = r"^([0-7][0-9A-F])*\z"


def _check(missing: Column, wrong_type: Column, unparsable: Column | None = None) -> Column:
    """Outcome of one field: 'missing', 'wrong_type', 'unparsable' or NULL."""
    outcome = F.when(missing, F.lit("missing")).when(wrong_type, F.lit("wrong_type"))
    if unparsable is not None:
        outcome = outcome.when(unparsable, F.lit("unparsable"))
    return outcome


def _extracted(raw: DataFrame) -> DataFrame:
    """Parses each payload once and extracts every field once, as its own
    VARIANT column (NULL when the field is absent)."""
    doc = raw.withColumn("_doc", F.expr("try_parse_json(payload)"))
    return doc.select(
        "request_id",
        "received_at",
        (F.col("_doc").isNotNull() & F.col("payload").rlike(r"^\s*\{")).alias("_is_object"),
        *[F.expr(f"variant_get(_doc, '$.{name}')").alias(f"_v_{name}") for name in REQUEST_FIELDS],
    )


def _typed(extracted: DataFrame) -> DataFrame:
    """Each field's JSON type and its value as text or as a text list."""
    columns = ["request_id", "received_at", "_is_object"]
    for name in REQUEST_FIELDS:
        value = F.col(f"_v_{name}")
        columns.append(value.isNull().alias(f"_missing_{name}"))
        columns.append(F.call_function("schema_of_variant", value).alias(f"_type_{name}"))
        target = "array<string>" if name in LIST_FIELDS else "string"
        columns.append(F.call_function("try_variant_get", value, F.lit("$"), F.lit(target)).alias(f"_s_{name}"))
    return extracted.select(*columns)


def _checked(raw: DataFrame) -> DataFrame:
    """Adds each field's parsed value and each field's check outcome."""
    typed = _typed(_extracted(raw))
    year, month, advertiser, po_b64 = (F.col(f"_s_{n}") for n in ("year", "month", "advertiser", "no_po"))
    padded_month = F.when(F.length(month) == 1, F.concat(F.lit("0"), month)).otherwise(month)
    year_month = F.concat(year, F.lit("-"), padded_month)
    po_bytes = F.when(po_b64.rlike(_PADDED_BASE64), F.unbase64(po_b64))

    checks = {}
    for name in TEXT_FIELDS:
        checks[name] = (F.col(f"_missing_{name}"), F.col(f"_type_{name}") != F.lit("STRING"))
    for name in LIST_FIELDS:
        values = F.col(f"_s_{name}")
        wrong = ~F.col(f"_type_{name}").isin("ARRAY<STRING>", "ARRAY<VOID>") | F.exists(
            values, lambda x: x.isNull()
        )
        checks[name] = (F.col(f"_missing_{name}"), F.coalesce(wrong, F.lit(True)))

    unparsable = {
        "year": ~year.rlike(_YEAR),
        "month": ~year_month.rlike(_YEAR_MONTH),
        "advertiser": ~advertiser.rlike(_DIGITS) | advertiser.try_cast("bigint").isNull(),
        "no_po": F.coalesce(~F.hex(po_bytes).rlike(_ASCII_HEX), F.lit(True)),
    }
    outcome_cols = {
        f"_chk_{name}": _check(*checks[name], unparsable.get(name)) for name in REQUEST_FIELDS
    }
    return typed.select(
        "request_id",
        "received_at",
        "_is_object",
        F.when(year_month.rlike(_YEAR_MONTH), F.to_date(year_month, "yyyy-MM")).alias("_month_start"),
        advertiser.try_cast("bigint").alias("_advertiser_id"),
        po_bytes.cast("string").alias("_po_no"),
        F.col("_s_type_order").alias("_order_type"),
        F.col("_s_client").alias("_client"),
        F.col("_s_cc").alias("_cc"),
        *[column.alias(name) for name, column in outcome_cols.items()],
    )


def _first_fault() -> tuple[Column, Column]:
    """(field, reason) of the first faulty field, both NULL when valid."""
    field = F.when(~F.col("_is_object"), F.lit(None).cast("string"))
    reason = F.when(~F.col("_is_object"), F.lit("not_object"))
    for name in REQUEST_FIELDS:
        faulty = F.col(f"_chk_{name}").isNotNull()
        field = field.when(faulty, F.lit(name))
        reason = reason.when(faulty, F.col(f"_chk_{name}"))
    return field, reason


def distinct_requests(report_requests: DataFrame) -> DataFrame:
    """One row per request_id.  Rows sharing an id are identical copies, so
    a hash distinct over the whole row removes them before any parsing."""
    return report_requests.select("request_id", "received_at", "payload").distinct()


def parse_requests(report_requests: DataFrame) -> DataFrame:
    """Typed report parameters per distinct request, with ``is_valid``.

    A one-character month gets a leading 0 and year-month must then be a
    valid ``yyyy-MM`` (nothing trimmed); the advertiser must be decimal
    digits; ``no_po`` must be padded standard base64 of ASCII text; the order
    type is kept as sent.  An invalid request has every parsed column NULL.
    """
    return parse_request_rows(distinct_requests(report_requests))


def parse_request_rows(requests: DataFrame) -> DataFrame:
    """``parse_requests`` for rows already unique by request_id (a stream
    de-duplicated by its state, for instance)."""
    checked = _checked(requests)
    field, _ = _first_fault()
    valid = field.isNull() & F.col("_is_object")

    def keep(column: str, name: str) -> Column:
        return F.when(valid, F.col(column)).alias(name)

    return checked.select(
        "request_id",
        "received_at",
        keep("_month_start", "month_start"),
        keep("_advertiser_id", "advertiser_id"),
        keep("_po_no", "po_no"),
        keep("_order_type", "order_type"),
        keep("_client", "client"),
        keep("_cc", "cc"),
        valid.alias("is_valid"),
    )


def request_rejections(report_requests: DataFrame) -> DataFrame:
    """Why each invalid request was rejected: 'not_object', or the first
    faulty field (year, month, advertiser, no_po, type_order, client, cc)
    with 'missing', 'wrong_type' or 'unparsable'."""
    field, reason = _first_fault()
    return (
        _checked(distinct_requests(report_requests))
        .select("request_id", field.alias("field"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def valid_requests(parsed: DataFrame) -> DataFrame:
    """The campaign each valid request asks for."""
    return parsed.filter(F.col("is_valid")).select(
        "request_id", "month_start", "advertiser_id", "po_no", "order_type"
    )


def repeated_requests(report_requests: DataFrame) -> DataFrame:
    """Requests resending, byte for byte, the payload of an earlier request
    (ordered by received_at, then request_id), with the first such request.

    The first request per payload is found by an aggregation (combined
    map-side, so a payload sent many times costs one row per task), then
    joined back by payload.
    """
    requests = distinct_requests(report_requests).select("request_id", "received_at", "payload")
    first = requests.groupBy("payload").agg(
        F.min(F.struct("received_at", "request_id")).alias("_first")
    )
    return (
        requests.join(first, "payload")
        .filter(F.col("_first.request_id") != F.col("request_id"))
        .select("request_id", F.col("_first.request_id").alias("first_request_id"))
    )
