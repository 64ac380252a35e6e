"""Shared Column helpers. All are built-in Spark expressions (JVM side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as Python's str.strip sees it: Unicode
# White_Space plus the ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_c(c), _STRIP_RE, "")


def blank_null(c: Column | str) -> Column:
    """Stripped value, null when null or empty after stripping."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def norm_ident(c: Column | str) -> Column:
    """Stripped, upper-cased identifier; blank gives null."""
    return F.upper(blank_null(c))


def norm_word(c: Column | str) -> Column:
    """Stripped, lower-cased word; blank gives null."""
    return F.lower(blank_null(c))


def first_nonblank(*cols: Column, default: str | None = None) -> Column:
    """First argument that is neither null nor the empty string (Python ``or``), else ``default``."""
    picked = F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])
    return picked if default is None else F.coalesce(picked, F.lit(default))


# Sensitivity names and their ranks; anything else (null, unknown) ranks 0.
SENSITIVITY_RANKS = {
    "public": 0,
    "internal": 1,
    "medium": 1,
    "confidential": 2,
    "high": 2,
    "restricted": 3,
    "critical": 3,
}


def sensitivity_rank(c: Column | str) -> Column:
    key = F.lower(strip(c))
    expr = F.lit(0)
    for name, rank in SENSITIVITY_RANKS.items():
        expr = F.when(key == name, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


# Decision label classes: eleven synonyms fold into three classes.
ALLOW_LABELS = ["ALLOW", "APPROVE", "APPROVED"]
CONDITIONAL_LABELS = ["CONDITIONAL", "REVIEW", "WARN", "WARNING"]
DENY_LABELS = ["DENY", "BLOCK", "BLOCKED", "REJECT"]


def decision_class(label: Column | str) -> Column:
    """allow / conditional / deny / unknown for an upper-cased label."""
    c = _c(label)
    return (
        F.when(c.isin(ALLOW_LABELS), "allow")
        .when(c.isin(CONDITIONAL_LABELS), "conditional")
        .when(c.isin(DENY_LABELS), "deny")
        .otherwise("unknown")
    )


def norm_list(arr: Column | str) -> Column:
    """Items stripped and upper-cased, blanks dropped, first-seen order kept."""
    up = F.transform(_c(arr), lambda x: F.upper(strip(x)))
    return F.array_distinct(F.filter(up, lambda x: x.isNotNull() & (x != "")))


def lower_list(arr: Column | str) -> Column:
    low = F.transform(_c(arr), lambda x: F.lower(strip(x)))
    return F.array_distinct(F.filter(low, lambda x: x.isNotNull() & (x != "")))


def empty_if_null(arr: Column | str) -> Column:
    return F.coalesce(_c(arr), F.array().cast("array<string>"))


def parse_period(c: Column | str) -> tuple[Column, Column]:
    """Parse 'N year(s)' / 'N month(s)' / 'N day(s)' into (months, days).

    Case and surrounding space are ignored; both parts are null when the text
    is null or does not match.
    """
    s = F.lower(strip(c))
    pattern = r"^(\d+)\s*(year|years|month|months|day|days)$"
    ok = F.coalesce(s.rlike(pattern), F.lit(False))
    unit = F.regexp_extract(s, pattern, 2)
    num = F.regexp_extract(s, pattern, 1).try_cast("int")
    months = (
        F.when(ok & unit.startswith("year"), F.try_multiply(num, F.lit(12)))
        .when(ok & unit.startswith("month"), num)
        .when(ok, F.lit(0))
    ).cast("int")
    days = F.when(ok & unit.startswith("day"), num).when(ok, F.lit(0)).cast("int")
    return months, days


def mask_type_of(masking_type: Column | str, masking_config: Column | str) -> Column:
    """The column's mask: masking_type when not blank, else the JSON 'type'."""
    cfg_type = F.get_json_object(_c(masking_config), "$.type")
    return F.coalesce(blank_null(masking_type), blank_null(cfg_type))


def stable_id(prefix: str, *parts: Column) -> Column:
    """Deterministic id from its parts (null-safe, separator-safe)."""
    pieces = [F.coalesce(p.cast("string"), F.lit("␀")) for p in parts]
    return F.concat(F.lit(prefix), F.substring(F.sha2(F.concat_ws("␟", *pieces), 256), 1, 24))
