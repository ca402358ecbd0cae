"""Expressions that parse the text formats of the raw scrapes.

Each rule is written once as Spark SQL text (``*_sql`` takes the SQL text of
its input) and wrapped as a Column for the DataFrame API.  All are built-in
expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylytics.functions.sqltext import ident

# A money amount: one '$' at most, white space, digits with thousands commas,
# then an optional '.' fraction of digits.  A comma after the decimal point
# (European '1.250,00') is not money.
MONEY_PATTERN = r"^[$]?[ \\t\\r\\n]*,*[0-9][0-9,]*(\\.[0-9]+)?[ \\t\\r\\n]*$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
PERCENT_BODY_PATTERN = r"^[0-9]+(\\.[0-9]+)?$"
RATE_PATTERN = r"^[0-9]{1,3}%$"
_WHITE_SPACE = r"' \t\r\n'"


def is_money_sql(x: str) -> str:
    return f"({x} RLIKE '{MONEY_PATTERN}')"


def money_sql(x: str) -> str:
    """The amount in ``x``.  This runs on every calendar night: one pattern, and then plain string functions."""
    return f"CASE WHEN {x} RLIKE '{MONEY_PATTERN}' THEN try_cast(replace(ltrim('$', {x}), ',', '') AS DOUBLE) END"


def percent_sql(x: str) -> str:
    body = f"btrim(replace({x}, '%', ''), {_WHITE_SPACE})"
    return f"CASE WHEN {body} RLIKE '{PERCENT_BODY_PATTERN}' THEN try_cast({body} AS DOUBLE) END"


def is_rate_percent_sql(x: str) -> str:
    return (f"({x} RLIKE '{RATE_PATTERN}' AND "
            f"try_cast(substr({x}, 1, length({x}) - 1) AS INT) <= 100)")


def flag_sql(x: str) -> str:
    return f"CAST(CASE {x} WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS INT)"


def is_flag_sql(x: str) -> str:
    return f"({x} IN ('t', 'f'))"


def iso_date_sql(x: str) -> str:
    """The date in ``x``.  Once the form is known, a cast reads it several times faster than a date format does."""
    return f"CASE WHEN {x} RLIKE '{ISO_DATE_PATTERN}' THEN try_cast({x} AS DATE) END"


def parse_money(name: str) -> Column:
    """'$1,250.00' -> 1250.0; '1250' -> 1250.0; null or anything else -> null."""
    return F.expr(money_sql(ident(name)))


def is_money(name: str) -> Column:
    """True when the text is a parseable amount, false when not, null for null."""
    return F.expr(is_money_sql(ident(name)))


def parse_percent(name: str) -> Column:
    """'95%' -> 95.0; text that is not a number once '%' is dropped -> null."""
    return F.expr(percent_sql(ident(name)))


def is_rate_percent(name: str) -> Column:
    """True for an integer 0-100 followed by '%'."""
    return F.expr(is_rate_percent_sql(ident(name)))


def parse_flag(name: str) -> Column:
    """'t' -> 1, 'f' -> 0 (exact, case matters); anything else -> null."""
    return F.expr(flag_sql(ident(name)))


def is_flag(name: str) -> Column:
    return F.expr(is_flag_sql(ident(name)))


def parse_iso_date(name: str) -> Column:
    """A real date written exactly YYYY-MM-DD, else null ('2026-02-30' is null)."""
    return F.expr(iso_date_sql(ident(name)))
