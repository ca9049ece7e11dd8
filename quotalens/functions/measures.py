"""The summary measures, split into additive state and a final projection.

Aggregation first builds additive state per group: row counts, win counts,
exact decimal sums and non-NULL counts. State of disjoint row sets adds up, so
a peer cohort is the grand total minus the focus, and grouping sets or exploded
focus lists can be folded without another scan. The final projection turns the
state into doubles: sums are exact until the last cast, a mean is the double of
the sum over the non-NULL count, and a zero divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.functions.columns import is_won

# State columns: counts, and sums with the count of values they cover.
COUNT_STATE = ("n", "won", "lost")
SUM_STATE = ("deal", "rev", "gp", "disc", "lost_deal")
STATE = COUNT_STATE + SUM_STATE + tuple(f"{s}_n" for s in SUM_STATE)



def _zero(scale: int = 2) -> Column:
    return F.lit(0).cast(DecimalType(28, scale))


def _sum(c: Column, zero: Column) -> Column:
    return F.coalesce(F.sum(c), zero)


def state_aggs(cfg: DiagnosticConfig = DEFAULT_CONFIG, where: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregate expressions producing the additive state, optionally over a row subset."""
    def pick(c: Column) -> Column:
        return c if where is None else F.when(where, c)

    won = is_won(cfg)
    lost = F.col("deal_status") == F.lit(cfg.lost)
    sel = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    lost_deal = F.when(lost, F.col("deal_value"))
    return [
        F.count_if(sel).alias(prefix + "n"),
        F.count_if(sel & won).alias(prefix + "won"),
        F.count_if(sel & lost).alias(prefix + "lost"),
        _sum(pick(F.col("deal_value")), _zero()).alias(prefix + "deal"),
        _sum(pick(F.col("revenue")), _zero()).alias(prefix + "rev"),
        _sum(pick(F.col("gross_profit")), _zero()).alias(prefix + "gp"),
        _sum(pick(F.col("discount_pct")), _zero(6)).alias(prefix + "disc"),
        _sum(pick(lost_deal), _zero()).alias(prefix + "lost_deal"),
        F.count(pick(F.col("deal_value"))).alias(prefix + "deal_n"),
        F.count(pick(F.col("revenue"))).alias(prefix + "rev_n"),
        F.count(pick(F.col("gross_profit"))).alias(prefix + "gp_n"),
        F.count(pick(F.col("discount_pct"))).alias(prefix + "disc_n"),
        F.count(pick(lost_deal)).alias(prefix + "lost_deal_n"),
    ]


def fold_state(prefix: str = "", out_prefix: str | None = None, where: Column | None = None) -> list[Column]:
    """Re-aggregate state columns (summing them), optionally over a subset of state rows."""
    out_prefix = prefix if out_prefix is None else out_prefix
    exprs = []
    for s in STATE:
        c = F.col(prefix + s)
        if where is not None:
            c = F.when(where, c)
        zero = _zero(6) if s == "disc" else (_zero() if s in SUM_STATE else F.lit(0).cast("long"))
        exprs.append(F.coalesce(F.sum(c), zero).alias(out_prefix + s))
    return exprs


def dbl(c: Column) -> Column:
    return c.cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(dbl(num), dbl(den))


def summed(p: str, s: str, zero_if_empty: bool = True) -> Column:
    """A summed amount as double: 0 or NULL when the group held no value."""
    v = dbl(F.col(p + s))
    return v if zero_if_empty else F.when(F.col(p + s + "_n") > 0, v)


def mean(p: str, s: str) -> Column:
    return ratio(F.col(p + s), F.col(p + s + "_n"))


def win_rate(p: str = "") -> Column:
    return ratio(F.col(p + "won"), F.col(p + "n"))


def gross_margin(p: str = "") -> Column:
    return ratio(F.col(p + "gp"), F.col(p + "rev"))


def summary_columns(p: str = "") -> list[Column]:
    """The nine summary measures from state columns with prefix `p`."""
    return [
        F.col(p + "n").alias("opportunities"),
        F.col(p + "won").alias("wins"),
        summed(p, "deal").alias("pipeline_value"),
        summed(p, "rev").alias("revenue"),
        summed(p, "gp").alias("gross_profit"),
        mean(p, "disc").alias("avg_discount"),
        mean(p, "deal").alias("avg_deal_value"),
        win_rate(p).alias("win_rate"),
        gross_margin(p).alias("gross_margin"),
    ]


def floored(c: Column) -> Column:
    """Negative values become 0; NULL stays NULL (unlike greatest, which hides it)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
