"""What a region's revenue shortfall against its peers comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig

DRIVERS = ("execution", "pricing", "deal_size", "mix")


def shortfall_drivers(sales: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split each region's shortfall into win rate, discount, deal value and product mix.

    A category's revenue is modelled as rows * win rate * mean deal value * (1 - mean discount). The
    peers' win rate, discount and deal value replace the region's one after the other, and each
    rise is that factor's effect; the rest of the way to the peers' revenue per row is mix. One
    scan: the regions are compared on sums by region and category.
    """
    sums = ("n", "wins", "d", "has_d", "v", "has_v")
    cells = sales.groupBy("region", "product_category").agg(
        F.count("*").alias("n"), F.count_if(F.col("deal_status") == cfg.won).alias("wins"), F.sum("discount_pct").alias("d"),
        F.count("discount_pct").alias("has_d"), F.sum("deal_value").alias("v"), F.count("deal_value").alias("has_v"))
    own = F.coalesce(F.col("region") == F.col("focus"), F.lit(False))
    total = lambda c, side: F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).cast("double")
    both = (cells.withColumn("focus", F.explode(F.array(*[F.lit(r) for r in cfg.regions]))).groupBy("focus", "product_category")
            .agg(*[total(c, own).alias(c) for c in sums], *[total(c, ~own).alias(f"peer_{c}") for c in sums]))
    mean = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    w, d, v = mean("wins", "n"), mean("d", "has_d"), mean("v", "has_v")
    pw, pd, pv = mean("peer_wins", "peer_n"), mean("peer_d", "peer_has_d"), mean("peer_v", "peer_has_v")
    like_peers = lambda peer, mine: F.when(F.col("peer_n") > 0, peer).otherwise(mine)
    w2, d2, v2 = like_peers(pw, w), like_peers(pd, d), like_peers(pv, v)
    revenue = lambda rows, w, d, v: F.sum(F.col(rows) * w * v * (1 - d))
    steps = both.groupBy(F.col("focus").alias("region")).agg(
        F.sum("n").cast("long").alias("opportunities"), F.sum("peer_n").alias("peers"), revenue("n", w, d, v).alias("modelled_revenue"),
        revenue("n", w2, d, v).alias("r1"), revenue("n", w2, d2, v).alias("r2"), revenue("n", w2, d2, v2).alias("r3"),
        revenue("peer_n", pw, pd, pv).alias("peer_revenue")).where("opportunities > 0")
    rises = (F.col("r1") - F.col("modelled_revenue"), F.col("r2") - F.col("r1"), F.col("r3") - F.col("r2"),
             F.col("peer_revenue") * F.col("opportunities") / F.nullif(F.col("peers"), F.lit(0.0)) - F.col("r3"))
    effects = [F.when(F.col("peers") > 0, rise).alias(f"{name}_effect") for name, rise in zip(DRIVERS, rises)]
    names = [f"{name}_effect" for name in DRIVERS]
    largest = F.greatest(*names)
    main = F.coalesce(*[F.when((F.col(c) == largest) & (largest > 0), F.lit(name)) for name, c in zip(DRIVERS, names)])
    return (steps.select("region", "opportunities", "modelled_revenue", *effects)
            .withColumn("shortfall", sum((F.col(c) for c in names[1:]), F.col(names[0]))).withColumn("main_driver", main))
