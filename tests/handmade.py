"""Small hand-made inputs whose results are worked out by hand.

Every row is made up for the tests: dated 2024-01-15 in 2024-Q1, product
`Item`, customer type `Trade`, list price 100 and unit cost 70, with the other
amounts following the opportunity formulas. One footer row carries totals and
no order_id.
"""

from __future__ import annotations

import datetime as dt

from quotalens.schema import RAW_OPPORTUNITY_SCHEMA, TARGET_SCHEMA

# order_id, region, sales_rep, product_category, deal_size, quantity, discount_pct, deal_status
DEALS = [
    ("o1", "South", "A", "Flooring", "Large", 10, 0.10, "Won"),
    ("o2", "South", "A", "Flooring", "Large", 20, 0.20, "Lost"),
    ("o3", "South", "A", "Flooring", "Enterprise", 30, 0.30, "Lost"),
    ("o4", "South", "B", "Roofing", "Small", 5, 0.05, "Won"),
    ("o5", "North", "C", "Flooring", "Large", 10, 0.00, "Won"),
    ("o6", "North", "C", "Flooring", "Small", 5, 0.05, "Won"),
    ("o7", "North", "C", "Roofing", "Small", 4, 0.00, "Won"),
    ("o8", "North", "C", "Roofing", "Large", 10, 0.10, "Lost"),
]


def opportunity_row(order_id, region, rep, category, size, qty, disc, status,
                    day=dt.date(2024, 1, 15), quarter="2024-Q1", arrived=dt.datetime(2024, 1, 16, 9, 0)):
    price, unit_cost = 100.0, 70.0
    sale = round(price * (1 - disc), 2)
    won = status == "Won"
    revenue = round(qty * sale, 2) if won else 0.0
    cost = round(qty * unit_cost, 2) if won else 0.0
    return (order_id, day, quarter, region, rep, category, "Item", "Trade", size, qty, price, disc,
            round(qty * price, 2), status, sale, revenue, unit_cost, cost, round(revenue - cost, 2), arrived)


def footer_row():
    return (None, None, None, None, None, None, None, None, None, 84, None, None, 9400.0, None, None,
            999999.0, None, 2380.0, 1000.0, dt.datetime(2024, 4, 2, 8, 0))


def hand_sales(spark):
    rows = [opportunity_row(*d) for d in DEALS] + [footer_row()]
    return spark.createDataFrame(rows, RAW_OPPORTUNITY_SCHEMA)


def hand_targets(spark):
    return spark.createDataFrame(
        [("South", "2024-Q1", 2000.0, 1375.0, 0.688, None, 1),
         ("North", "2024-Q1", 1500.0, 1875.0, 1.25, "approved", 1)], TARGET_SCHEMA)
