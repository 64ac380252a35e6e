"""Controls applied to governed data: masks, minimisation, row access, retention.

Masks and row filters are built as one projection / one predicate over the
governed DataFrame, from the handful of catalog rows that describe that one
table (the only catalog data brought to the driver). Every expression is a
built-in Spark function, so the whole read stays inside whole-stage codegen.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import empty_if_null, mask_type_of, norm_ident, norm_list
from custodia.sources.catalog import Catalog

REDACTED = "[REDACTED]"
DEFAULT_HASH_SALT = "test-salt"

# Defaults for keys missing from a partial-mask configuration.
PARTIAL_DEFAULTS = {"showFirst": 1, "showLast": 0, "maskChar": "*", "preserveFormat": True, "visibleDomain": False}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def mask_partial(c: Column | str, show_first: int = 1, show_last: int = 0, char: str = "*",
                 preserve_format: bool = True, visible_domain: bool = False) -> Column:
    """Keep the ends, hide the middle (code points); optionally keep separators and the e-mail domain.

    With ``visible_domain`` and an '@', everything from the last '@' on is
    kept. A part no longer than ``show_first + show_last`` is fully hidden.
    Length in code points is unchanged; null stays null.
    """
    col = _c(c)
    if visible_domain:
        has_at = F.coalesce(F.instr(col, "@") > 0, F.lit(False))
        domain = F.when(has_at, F.concat(F.lit("@"), F.substring_index(col, "@", -1))).otherwise(F.lit(""))
        local = F.when(has_at, F.substring(col, F.lit(1), F.char_length(col) - F.char_length(domain))).otherwise(col)
    else:
        domain = F.lit("")
        local = col
    pattern = r"[\p{L}\p{N}]" if preserve_format else r"(?s)."
    repl = _regex_replacement(char)
    n = F.char_length(local)
    keep = show_first + show_last
    head = F.substring(local, F.lit(1), F.lit(show_first)) if show_first > 0 else F.lit("")
    tail = F.substring(local, F.lit(-show_last), F.lit(show_last)) if show_last > 0 else F.lit("")
    middle = F.substring(local, F.lit(show_first + 1), n - F.lit(keep))
    masked = F.when(n <= keep, F.regexp_replace(local, pattern, repl)).otherwise(
        F.concat(head, F.regexp_replace(middle, pattern, repl), tail)
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.concat(masked, domain))


@dataclass(frozen=True)
class ColumnMask:
    column: str
    mask: str
    config: dict
    exempt: tuple[str, ...]


def table_masks(catalog: Catalog, table: str) -> dict[str, ColumnMask]:
    """The masks of one governed table, keyed by upper-cased column name (few catalog rows)."""
    rows = (
        catalog.columns.filter(F.col("table_key") == table.strip().upper())
        .select("col_key", mask_type_of("masking_type", "masking_config").alias("m"), "masking_config",
                norm_list(empty_if_null("exempt_roles")).alias("ex"))
        .filter(F.col("m").isNotNull())
        .collect()
    )
    out = {}
    for r in rows:
        try:
            cfg = json.loads(r["masking_config"]) if r["masking_config"] else {}
        except ValueError:
            cfg = {}
        out[r["col_key"]] = ColumnMask(r["col_key"], r["m"], cfg if isinstance(cfg, dict) else {}, tuple(r["ex"] or ()))
    return out


def mask_expression(col: Column, m: ColumnMask, salt: str = DEFAULT_HASH_SALT) -> Column:
    """The masked value. A mask type that isn't known redacts."""
    text = col.cast("string")
    kind = m.mask.strip().lower()
    if kind == "hash":
        return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.sha2(F.concat(F.lit(salt), text), 256))
    if kind == "partial_mask":
        cfg = {**PARTIAL_DEFAULTS, **{k: v for k, v in m.config.items() if v is not None}}
        return mask_partial(
            text, int(cfg["showFirst"]), int(cfg["showLast"]), str(cfg["maskChar"]),
            bool(cfg["preserveFormat"]), bool(cfg["visibleDomain"]),
        )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.lit(REDACTED))


def masked_value(col: Column, name: str, masks: dict[str, ColumnMask], role: str | None,
                 salt: str = DEFAULT_HASH_SALT) -> Column:
    """The value of column ``name`` as ``role`` may see it under the table's masks."""
    role_n = role.strip().upper() if role else None
    m = masks.get(name.strip().upper())
    if m is None or (role_n is not None and role_n in m.exempt):
        return col
    return mask_expression(col, m, salt)


def apply_masks(df: DataFrame, masks: dict[str, ColumnMask], role: str | None, salt: str = DEFAULT_HASH_SALT) -> DataFrame:
    """Mask each column with a catalog mask unless ``role`` is exempt; other columns pass unchanged."""
    role_n = role.strip().upper() if role else None
    cols = []
    for name in df.columns:
        m = masks.get(name.strip().upper())
        if m is None or (role_n is not None and role_n in m.exempt):
            cols.append(F.col(name))
        else:
            cols.append(mask_expression(F.col(name), m, salt).alias(name))
    return df.select(*cols)


def minimize_columns(df: DataFrame, catalog: Catalog, table: str) -> DataFrame:
    """Drop direct identifiers: PII columns that carry a mask. Rows and other columns stay."""
    ids = {
        r["col_key"]
        for r in catalog.columns.filter(
            (F.col("table_key") == table.strip().upper()) & F.coalesce(F.col("is_pii"), F.lit(False)) & F.col("mask").isNotNull()
        ).select("col_key").collect()
    }
    return df.select(*[c for c in df.columns if c.strip().upper() not in ids])


@dataclass(frozen=True)
class RowRule:
    column: str
    monitor: bool


def row_access_rules(catalog: Catalog, table: str) -> list[RowRule]:
    """The table's row-access rules (parseable bodies naming a filter column)."""
    rows = (
        catalog.rules.filter(
            (F.col("table_key") == table.strip().upper()) & (F.col("rule_type") == "row_access") & F.col("parsed")
            & F.col("filter").isNotNull()
        )
        .select("rule_id", "filter", "mode_norm")
        .orderBy("rule_id")
        .collect()
    )
    return [RowRule(r["filter"].strip(), r["mode_norm"] == "monitor") for r in rows]


def apply_row_access(df: DataFrame, rules: list[RowRule], role: str | None, entitlements: dict[str, list[str]]) -> DataFrame:
    """Add ``granted``: whether every rule grants the row. Rows refused by a rule that does more than monitor are dropped."""
    allowed = [v.strip().upper() for v in entitlements.get((role or "").strip().upper(), [])]
    granted = kept = F.lit(True)
    for rule in rules:
        col_name = next((c for c in df.columns if c.strip().upper() == rule.column.strip().upper()), None)
        if col_name is None:
            raise ValueError(f"row-access column {rule.column!r} is not in the table")
        value = norm_ident(F.col(col_name))
        grants = value.isNotNull() if "*" in allowed else F.coalesce(value.isin(allowed), F.lit(False))
        granted = granted & grants
        kept = kept if rule.monitor else kept & grants
    return df.withColumn("granted", granted).filter(kept)


def retention_labels(df: DataFrame, trigger: Column, months: int | None, days: int | None, action: str | None,
                     as_of: Column) -> Column:
    """keep / archive / delete: the action once trigger + period is at or before ``as_of``.

    Month steps keep the time of day and clamp to the month's last day
    (year-month interval arithmetic); a null trigger or period keeps the row.
    """
    if months is None or days is None or not action:
        return F.lit("keep")
    due = trigger + F.make_ym_interval(F.lit(0), F.lit(int(months))) + F.make_dt_interval(F.lit(int(days)))
    return F.when(trigger.isNotNull() & (due <= as_of), F.lit(action)).otherwise(F.lit("keep"))
