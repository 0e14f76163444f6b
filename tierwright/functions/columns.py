"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses the warehouse accepts, in their canonical spelling.
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")

# Roles that see masked emails by default.
MASKED_ROLES = ("ANALYST", "BI_USER")

# Watermark used when a target holds no change time yet.
DEFAULT_WATERMARK = "2020-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, NULL counting as a value equal to NULL."""
    return ~col_of(a).eqNullSafe(col_of(b))


def any_differs(pairs: Iterable[tuple[str | Column, str | Column]]) -> Column:
    out = F.lit(False)
    for a, b in pairs:
        out = out | differs(a, b)
    return out


def reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    """Comma-joined names of the rules whose condition holds, '' when none.

    A rule whose condition is NULL does not fire.
    """
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules])


def key_hash_bucket(key: str | Column, buckets: int = 10) -> Column:
    """Bucket of a key: the first 8 hex digits of md5 of its decimal text, mod n.

    The choice depends only on the key, so two systems sampling by it pick the
    same keys.
    """
    head = F.substring(F.md5(col_of(key).cast("string")), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(buckets))


def in_key_sample(key: str | Column, buckets: int = 10) -> Column:
    """True for keys in the repeatable 1-in-``buckets`` key-hash sample."""
    return key_hash_bucket(key, buckets) == 0


def mask_email(email: str | Column, role: str | Column,
               masked_roles: Sequence[str] = MASKED_ROLES) -> Column:
    """Email as a role sees it: 'MASKED: ' + first two characters + '****@' +
    the text between the first and second '@' for masked roles, as is for others.
    """
    e = col_of(email)
    r = F.lit(role) if isinstance(role, str) else role
    domain = F.coalesce(F.split_part(e, F.lit("@"), F.lit(2)), F.lit(""))
    masked = F.concat(F.lit("MASKED: "), F.substring(e, 1, 2), F.lit("****@"), domain)
    return F.when(e.isNull(), F.lit(None).cast("string")) \
        .when(r.isin(*masked_roles), masked).otherwise(e)


def local_to_utc(local_ts: str | Column, tz: str | Column) -> Column:
    """Wall-clock ``timestamp_ntz`` in an IANA zone (a column) to a UTC instant.

    The zone's offset and daylight-saving rules on that date apply. The result
    does not depend on the session time zone: the UTC wall time is turned into
    epoch microseconds and then into an instant.
    """
    utc_wall = F.convert_timezone(col_of(tz), F.lit("UTC"), col_of(local_ts))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, utc_wall))


def month_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")


def cents(x: Column) -> Column:
    """Round a decimal half up (away from zero) to cents as decimal(10,2)."""
    return F.round(x, 2).cast("decimal(10,2)")


def load_deadline(schedule: str | Column, scheduled_for: str | Column) -> Column:
    """Deadline of a logged load: daily by 04:00 UTC on the scheduled day,
    hourly by half past the scheduled hour, monthly three days after the start.
    """
    s = col_of(schedule)
    t = col_of(scheduled_for)
    daily = F.date_trunc("day", t) + F.expr("INTERVAL 4 HOURS")
    hourly = F.date_trunc("hour", t) + F.expr("INTERVAL 30 MINUTES")
    monthly = t + F.expr("INTERVAL 3 DAYS")
    return (F.when(s == "daily", daily)
            .when(s == "hourly", hourly)
            .when(s == "monthly", monthly))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double, negative when end is earlier."""
    micros = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return micros.cast("double") / F.lit(60_000_000.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
