"""Column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payment type codes and their descriptions.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payment_type(code: str | Column) -> Column:
    """Describe a payment code; any code outside 1..6 (or NULL) is ``EMPTY``."""
    code = col(code)
    expr = None
    for value, label in PAYMENT_TYPES.items():
        expr = (F.when(code == value, F.lit(label)) if expr is None
                else expr.when(code == value, F.lit(label)))
    return expr.otherwise(F.lit(PAYMENT_OTHER))


def _fingerprint_part(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        text = F.unix_micros(c.cast(T.TimestampType())).cast("string")
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        # -0.0 equals 0.0, so both must print the same.
        text = F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    # A length prefix keeps the encoding injective whatever the text holds;
    # NULL gets a marker no length prefix can start with.
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def row_fingerprint(df: DataFrame, cols: Sequence[str]) -> Column:
    """Hex MD5 of the given columns.

    Two rows get the same text exactly when every column is equal, NULL
    matching only NULL: each value is printed exactly (timestamps as epoch
    microseconds), length-prefixed, and NULL has its own marker.
    """
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    parts = [_fingerprint_part(F.col(c), types[c.lower()]) for c in cols]
    return F.md5(F.concat(*parts))


def surrogate_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """Row key from a few identifying columns (the trip id)."""
    return row_fingerprint(df, cols)


def concat_label(parts: Sequence[str | Column], sep: str = " / ") -> Column:
    """Join parts with ``sep``; a NULL part counts as empty text."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(F.coalesce(col(p), F.lit("")))
    return F.concat(*pieces)


def fill_default(c: str | Column, value) -> Column:
    return F.coalesce(col(c), F.lit(value))


def year_quarter(ts: str | Column) -> Column:
    """Label such as ``2020/Q1``."""
    ts = col(ts)
    return F.concat(F.year(ts).cast("string"), F.lit("/Q"), F.quarter(ts).cast("string"))


def iso_year(ts: str | Column) -> Column:
    """ISO 8601 week-numbering year (2021-01-01 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), col(ts))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero; may be negative."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return (micros / F.lit(1_000_000)).cast("long")


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from start to end."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of minute boundaries crossed (00:59:59 to 01:00:01 is 1)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", col(start)),
                            F.date_trunc("minute", col(end)))


def growth_ratio(cur: str | Column, prev: str | Column) -> Column:
    """``cur / prev - 1`` as double; NULL when prev is NULL or zero."""
    cur_d, prev_d = col(cur).cast("double"), col(prev).cast("double")
    return F.when(prev_d != 0, cur_d / prev_d - F.lit(1.0))


def round_to_int(c: str | Column) -> Column:
    """Round half to even, then to a whole number."""
    return F.bround(col(c)).cast("long")


def bucketize(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bands: ``labels[i]`` for ``edges[i-1] < c <= edges[i]``.

    ``labels`` has one more entry than ``edges`` (the open top band); NULL
    stays NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    c = col(c)
    expr = F.when(c <= edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c <= edge, F.lit(label))
    return expr.when(c > edges[-1], F.lit(labels[-1]))


def parse_timestamp(c: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to timestamp in the session time zone; NULL when it does not parse."""
    return F.try_to_timestamp(col(c), F.lit(pattern))


def text_to_decimal(c: str | Column) -> Column:
    return col(c).cast("string").try_cast(T.DecimalType(38, 9))


def text_to_int(c: str | Column, kind: str = "int") -> Column:
    """Integer from text, accepting a zero fraction (``'1.0'``); else NULL."""
    d = text_to_decimal(c)
    return F.when(d == F.floor(d), d.try_cast(kind))


def text_to_double(c: str | Column) -> Column:
    return col(c).cast("string").try_cast(T.DoubleType())


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds (a fraction is dropped) to a timestamp."""
    millis = F.floor(text_to_decimal(c)).try_cast("long")
    return F.timestamp_millis(millis)


def dispatch_base_label(base: str | Column) -> Column:
    """``s/`` or ``e/`` by divisibility by 7, then the number in hex (3+ digits).

    The first character of the base number is dropped, blanks are trimmed and
    the rest is read as a decimal integer; anything else gives NULL.
    """
    rest = F.trim(F.substring(col(base), 2, 1 << 30))
    n = F.when(rest.rlike("^[0-9]+$"), rest.try_cast("long"))
    tag = F.when(n % 7 == 0, F.lit("s/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(tag, F.format_string("%03x", n)))


def cast_columns(df: DataFrame, types: dict[str, str | T.DataType]) -> DataFrame:
    """Strict casts: a value that does not convert fails the query (ANSI mode)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def safe_cast_columns(df: DataFrame, types: dict[str, str | T.DataType]) -> DataFrame:
    """Casts that give NULL for values that do not convert."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
