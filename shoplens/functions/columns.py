"""Scalar and aggregate column builders.

Everything here returns a pyspark Column made of built-in expressions, so it stays inside
whole-stage code generation and never calls Python per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Business constants of the pipeline.
DELETED_MARKER = "(data deleted)"  # medium marker of consent-deleted rows
DEFAULT_LABEL = "(not set)"  # label reported for a missing medium
SESSION_KEY = "ga_session_id"  # event parameter that carries the session id
PROPERTY_UTC_OFFSET_HOURS = -8  # the property's fixed time zone

# Money is summed exactly as a decimal, then rounded to cents.
MONEY = "decimal(38,12)"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_shard_date(col) -> Column:
    """True when the text is exactly eight digits forming a real yyyyMMdd calendar date."""
    c = _c(col)
    return c.rlike("^[0-9]{8}$") & F.try_to_date(c, "yyyyMMdd").isNotNull()


def shard_date(col) -> Column:
    """Parse a yyyyMMdd shard date; malformed text fails the job (whatever the ANSI setting)."""
    c = _c(col)
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(is_shard_date(c), F.try_to_date(c, "yyyyMMdd"))
        .otherwise(F.raise_error(F.concat(F.lit("invalid shard date: "), c)).cast("date"))
    )


def month_start(col) -> Column:
    """First day of the month, as a date (date_trunc would give a timestamp)."""
    return F.trunc(_c(col), "month")


def or_default(col, default: str = DEFAULT_LABEL) -> Column:
    """Replace NULL by a default label; the empty string is kept as it is."""
    return F.coalesce(_c(col), F.lit(default))


def medium_group(col="traffic_source_medium") -> Column:
    """Report grouping of a medium: NULL joins the literal (not set) group, all else exact."""
    return or_default(col)


def round2(col) -> Column:
    """Round to 2 decimals, halves away from zero."""
    return F.round(_c(col), 2)


def safe_ratio(num, den) -> Column:
    """Real division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def rounded_ratio(num, den, places: int = 2) -> Column:
    """num / den of two integers, rounded exactly to `places` decimals, halves away from zero.

    Integer arithmetic, so near-ties such as 41/40 give 1.03 (a double division would not).
    NULL when either side is NULL or the divisor is 0.
    """
    n, d = _c(num).cast("long"), _c(den).cast("long")
    scale = 10 ** places
    a, b = F.abs(n), F.abs(d)
    # floor((2*scale*a + b) / (2*b)) is round-half-up of scale*a/b for non-negative a and b > 0
    q = F.call_function("div", a * (2 * scale) + b, b * 2)  # exact integral division
    sign = F.signum(n) * F.signum(d)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(sign * q.cast("double") / scale)


def exact_money_sum(col, places: int = 2) -> Column:
    """Aggregate: exact decimal sum of the non-null values, rounded to cents, as a double.

    NULL when every value is NULL. A NaN or infinite value makes the result follow double
    arithmetic (NaN or infinity) instead of failing the decimal cast.
    """
    c = _c(col)
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    exact = F.round(F.sum(F.when(finite, c).cast(MONEY)), places).cast("double")
    has_non_finite = F.max(F.when(c.isNotNull() & ~finite, F.lit(True)))
    return F.when(has_non_finite, F.sum(c)).otherwise(exact)


def param_value(params="event_params", key: str = SESSION_KEY, field: str = "int_value") -> Column:
    """Value of the entry with `key` in a key/value list; NULL when absent.

    A key that appears twice in one row fails the job: the lookup must be a scalar. Only
    the key array and the one value field are touched, so Parquet reads nothing else.
    """
    p = _c(params)
    keys = p.getField("key")
    occurrences = F.size(keys) - F.size(F.array_remove(keys, key))
    value = F.get(p.getField("value").getField(field), F.array_position(keys, key).cast("int") - 1)
    return F.when(
        occurrences > 1,
        F.raise_error(F.concat(F.lit(f"event parameter '{key}' appears more than once"))).cast(value_type(field)),
    ).otherwise(value)


def page_location(params: str = "event_params") -> Column:
    """Address of the page an event happened on: the first entry counts if a row has several."""
    return F.get(F.col(f"{params}.value.string_value"), F.array_position(F.col(f"{params}.key"), "page_location").cast("int") - 1)


def value_type(field: str) -> str:
    return {"string_value": "string", "int_value": "bigint"}.get(field, "double")


def item_total(items="items", field: str = "quantity") -> Column:
    """Sum of the non-null quantities; the item count when none is set; 0 for NULL or empty.

    The fallback is for the whole array, not per item: [2, NULL] gives 2, [NULL, NULL] gives 2.
    """
    q = _c(items).getField(field)
    present = F.array_compact(q)
    summed = F.aggregate(present, F.lit(0).cast("long"), lambda acc, x: acc + x)
    count = F.when(q.isNull(), F.lit(0)).otherwise(F.size(q)).cast("long")
    return F.when(F.size(present) > 0, summed).otherwise(count)


def date_of_micros(col, offset_hours: int = 0) -> Column:
    """Calendar date of an epoch-microsecond instant in a fixed UTC offset."""
    micros = _c(col) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def local_date_of_micros(col) -> Column:
    """Calendar date of an epoch-microsecond instant in the property's time zone."""
    return date_of_micros(col, PROPERTY_UTC_OFFSET_HOURS)


@F.pandas_udf(T.StringType())
def _nfc(labels):
    import unicodedata

    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalized_label(col) -> Column:
    """Label in Unicode NFC, no-break spaces as spaces, trimmed and lower-cased.

    Spark has no Unicode normaliser, so NFC runs in an Arrow-batched pandas UDF. Callers
    apply it after grouping, to distinct labels only, never per event row.
    """
    c = F.regexp_replace(_nfc(_c(col)), "\u00a0", " ")
    return F.lower(F.trim(c))
