"""Row-level column expressions: cleaning casts, cohort tests, labels and bands.

All of them are Spark built-in expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.schema import AMOUNT_COLUMNS, MONEY, RATE, SALES_COLUMNS, TRIMMED_TEXT


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs, case and inner spaces stay."""
    return F.trim(c)


def strip_whitespace(c: Column) -> Column:
    """Remove every leading and trailing white-space character (tabs included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def cents(c: Column) -> Column:
    """An amount as a decimal rounded half up to cents."""
    return c.cast(MONEY)


def rate(c: Column) -> Column:
    """A discount fraction as a decimal rounded half up to six places."""
    return c.cast(RATE)


def typed_sales_columns() -> list[Column]:
    """The 19 opportunity columns, trimmed and cast to the clean types, in sheet order."""
    out = []
    for name in SALES_COLUMNS:
        c = F.col(name)
        if name in TRIMMED_TEXT:
            c = trim_spaces(c)
        elif name in AMOUNT_COLUMNS:
            c = cents(c)
        elif name == "discount_pct":
            c = rate(c)
        elif name == "quantity":
            c = c.cast("int")
        elif name == "order_date":
            c = c.cast("date")
        out.append(c.alias(name))
    return out


def is_won(cfg: DiagnosticConfig = DEFAULT_CONFIG) -> Column:
    return F.col("deal_status") == F.lit(cfg.won)


def is_focus(region: str | Column) -> Column:
    """True for rows of the focus region, NULL for a NULL region."""
    return F.col("region") == (region if isinstance(region, Column) else F.lit(region))


def is_peer(region: str | Column) -> Column:
    """Every row that is not exactly the focus region, NULL region included."""
    return ~F.coalesce(is_focus(region), F.lit(False))


def quarter_label(d: Column) -> Column:
    """The `YYYY-Qn` calendar-quarter label of a date."""
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def quarter_end(d: Column) -> Column:
    """Last day of the calendar quarter holding the date."""
    return F.last_day(F.add_months(F.date_trunc("quarter", d).cast("date"), 2))


def arrived_late(order_date: Column, ingested_at: Column) -> Column:
    """A row is late when it arrives (wall-clock date) after its order quarter closed."""
    return ingested_at.cast("date") > quarter_end(order_date)


def discount_band(c: Column, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> Column:
    """Right-closed discount bins; a value outside every bin (or NULL) gives NULL.

    The comparison runs on exact decimals, so 0.05 falls in the first band.
    """
    edges = cfg.band_edges
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], cfg.band_labels):
        cond = (c > F.lit(Decimal(lo))) & (c <= F.lit(Decimal(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_position(c: Column, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> Column:
    """Sort position of a band label (1 for the lowest band); NULL for no band."""
    expr = None
    for i, label in enumerate(cfg.band_labels, start=1):
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
