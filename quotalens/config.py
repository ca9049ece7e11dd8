"""Business parameters of the diagnostic, gathered in one frozen record.

The defaults are the diagnostic's business rules: the South is the focus
region, five regions and two deal outcomes are valid, a discount is a fraction
between 0 and 0.35, and amounts may differ from their formulas by about a cent.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class DiagnosticConfig:
    # Cohort under study; every other row is a peer.
    focus_region: str = "South"
    # Valid regions, in reporting order.
    regions: tuple[str, ...] = ("North", "South", "East", "West", "Central")
    # Valid deal outcomes; only `won` books revenue.
    statuses: tuple[str, ...] = ("Won", "Lost")
    won: str = "Won"
    lost: str = "Lost"
    # Valid discount range, inclusive.
    discount_min: Decimal = Decimal("0")
    discount_max: Decimal = Decimal("0.35")
    # Discount bands: right-closed bins between consecutive edges.
    band_edges: tuple[Decimal, ...] = (
        Decimal("-0.001"), Decimal("0.05"), Decimal("0.10"), Decimal("0.15"),
        Decimal("0.20"), Decimal("0.25"), Decimal("0.30"), Decimal("0.351"),
    )
    band_labels: tuple[str, ...] = ("0-5%", "5-10%", "10-15%", "15-20%", "20-25%", "25-30%", "30%+")
    # Arithmetic tolerances: audit rules, warehouse-style rules, sale price rounding.
    tolerance: Decimal = Decimal("0.011")
    sql_tolerance: Decimal = Decimal("0.01")
    sale_price_tolerance: Decimal = Decimal("0.02")
    # Dimensions of the mix benchmark and of the period breakdowns.
    mix_dimensions: tuple[str, ...] = ("product_category", "customer_type", "deal_size")
    breakdown_dimensions: tuple[str, ...] = ("sales_rep", "product_category", "deal_size", "customer_type")
    # Large-deal loss queue: deal sizes watched and the smallest group listed.
    loss_sizes: tuple[str, ...] = ("Large", "Enterprise")
    loss_min_count: int = 2
    # Number of segments in the top-opportunity list.
    top_k: int = 20
    # Discounts above this fraction need approval (deep-discount gate).
    discount_gate: Decimal = Decimal("0.10")

    def with_focus(self, region: str) -> "DiagnosticConfig":
        return replace(self, focus_region=region)


DEFAULT_CONFIG = DiagnosticConfig()
