"""Looking ahead from the stage log: what open deals will bring, and the record of deals like a new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.functions.columns import trim_spaces
from quotalens.operators.stages import OPEN_STAGES

LARGE_SIZES = ("Large", "Enterprise")


def _quarter(at: Column) -> Column:
    """Quarters since year 0."""
    return F.year(at) * 4 + F.quarter(at) - 1


def open_deal_forecast(stages: DataFrame, deals: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the deals open at each quarter's start should bring by the record of earlier ones, and what they brought.

    stages: the stage log; deals: one row per order_id. Only the stages in which a deal stands at a quarter's
    start matter, so a deal has one row a quarter at most. How many of a group's earlier open deals
    stand at Won is kept as a running total: a win adds its deals, and a reopened deal takes them away.
    """
    log = stages.select("order_id", "entry_id", "entered_at", trim_spaces(F.col("stage")).alias("stage"))
    last_quarter = log.agg(F.max(_quarter(F.col("entered_at")))).first()[0]
    order = Window.partitionBy("order_id").orderBy("entered_at", "entry_id")
    stays = (log.withColumn("left_at", F.lead("entered_at").over(order))
             .withColumn("final", F.last("stage").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
             .select("order_id", "stage", (F.col("final") == cfg.won).alias("ends_won"), (_quarter(F.col("entered_at")) + 1).alias("since"),
                     F.coalesce(_quarter(F.col("left_at")), F.lit(last_quarter).cast("int")).alias("until")).where("since <= until"))
    seen = stays.where(F.col("stage").isin(*OPEN_STAGES)).select("order_id", "stage", "ends_won", F.explode(F.sequence("since", "until")).alias("q"))
    carried = F.coalesce(F.lag("q").over(Window.partitionBy("order_id").orderBy("q")) == F.col("q") - 1, F.lit(False))
    opened = seen.withColumn("carried_over", carried).join(deals.select("order_id", "region", "deal_value"), "order_id", "left")
    group = ["region", "stage", "carried_over"]
    value = F.coalesce("deal_value", F.lit(0)).cast("decimal(18,2)")
    opens = opened.groupBy(*group, "q").agg(F.count("*").alias("deals"), F.sum(value).alias("value"),
                                            F.sum(F.when(F.col("ends_won"), value)).alias("won_value"))
    wins = stays.where(F.col("stage") == cfg.won).select("order_id", "since", "until")
    change = F.explode(F.array(F.struct(F.col("since").alias("q"), F.lit(1).alias("won")), F.struct((F.col("until") + 1).alias("q"), F.lit(-1).alias("won"))))
    later_won = (opened.select("order_id", *group, "q").join(wins, "order_id").where("q < since").select(*group, change.alias("c"))
                 .groupBy(*group, F.col("c.q").alias("q")).agg(F.sum("c.won").alias("won")))
    by_quarter = Window.partitionBy(*group).orderBy("q")
    totals = (opens.unionByName(later_won, allowMissingColumns=True).groupBy(*group, "q").agg(*[F.sum(c).alias(c) for c in ("deals", "value", "won_value", "won")])
              .withColumn("past", F.sum("deals").over(by_quarter.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("past_won", F.coalesce(F.sum("won").over(by_quarter.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))))
    rate = F.when(F.col("past") > 0, F.col("past_won") / F.col("past"))
    return totals.where("deals > 0").select(
        F.make_date(F.floor(F.col("q") / 4).cast("int"), F.col("q") % 4 * 3 + 1, F.lit(1)).alias("quarter_start"), *group, F.col("deals").alias("open_deals"),
        F.col("value").cast("double").alias("open_value"), rate.alias("past_win_rate"), (rate * F.col("value").cast("double")).alias("expected_value"),
        F.coalesce(F.col("won_value").cast("double"), F.lit(0.0)).alias("won_value"))


def _known_before(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add <name>_known and <name>_won: sums of the changes before each row's moment among rows with equal keys.

    A group may hold a large part of all rows. Days are therefore summed first, running totals are taken
    over days, and only the rows of one day are put in order together.
    """
    days = rows.groupBy(*keys, "day").agg(F.sum("known").alias("known"), F.sum("won").alias("won"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*[F.col(k).alias(f"_{k}") for k in (*keys, "day")], *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in ("known", "won")])
    # A change at the very moment of a question comes after it.
    today = Window.partitionBy(*keys, "day").orderBy("at", F.col("asks").desc()).rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.withColumn("_known_today", F.sum("known").over(today)).withColumn("_won_today", F.sum("won").over(today))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, "day")]
    return (inside.join(before, same, "left").withColumn(f"{name}_known", F.col("_known") + F.col("_known_today"))
            .withColumn(f"{name}_won", F.col("_won") + F.col("_won_today"))
            .drop("_known", "_won", "_known_today", "_won_today", *[f"_{k}" for k in (*keys, "day")]))


def large_deal_qualification(stages: DataFrame, deals: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every large deal, how comparable deals had ended by the moment it was qualified.

    stages: the stage log; deals: one row per order_id. Every entry that decides or reopens a deal changes
    the number of known results from then on, and a qualification asks for the totals just before it.
    """
    facts = ["region", "sales_rep", "product_category", "customer_type"]
    order = Window.partitionBy("order_id").orderBy("entered_at", "entry_id")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stage = F.coalesce(trim_spaces(F.col("stage")), F.lit(""))
    log = (stages.select("order_id", "entry_id", F.col("entered_at").alias("at"), "entered_at", stage.alias("stage"))
           .join(deals.where(F.col("deal_size").isin(*LARGE_SIZES)).select("order_id", "deal_value", *facts), "order_id"))
    decided, won = F.col("stage").isin(cfg.won, cfg.lost).cast("int"), (F.col("stage") == cfg.won).cast("int")
    log = (log.withColumn("decided", decided).withColumn("is_won", won)
           .withColumn("known", F.col("decided") - F.coalesce(F.lag("decided").over(order), F.lit(0)))
           .withColumn("won", F.col("is_won") - F.coalesce(F.lag("is_won").over(order), F.lit(0)))
           .withColumn("final", F.last("stage").over(whole))
           .withColumn("qualified_at", F.min(F.when(F.col("stage") == OPEN_STAGES[0], F.col("at"))).over(whole)))
    carried = ["order_id", "deal_value", *facts]
    changes = log.where("known != 0 OR won != 0").select(*carried, "at", F.lit(False).alias("asks"), "known", "won")
    # A deal's own result before it was qualified doesn't count.
    own = [F.coalesce(F.sum(F.when(F.col("at") < F.col("qualified_at"), F.col(c))), F.lit(0)).alias(f"own_{c}") for c in ("known", "won")]
    questions = (log.where(F.col("qualified_at").isNotNull()).groupBy(*carried, "qualified_at", "final").agg(*own)
                 .select(*carried, F.col("qualified_at").alias("at"), F.lit(True).alias("asks"), F.lit(0).alias("known"), F.lit(0).alias("won"), "final", "own_known", "own_won"))
    rows = questions.unionByName(changes, allowMissingColumns=True).withColumn("day", F.col("at").cast("date"))
    for name, keys in (("similar", ["region", "product_category", "customer_type"]), ("market", ["product_category", "customer_type"]), ("rep", ["sales_rep"])):
        rows = _known_before(rows, keys, name)
    counts = {"similar": [F.col(f"similar_{c}") - F.col(f"own_{c}") for c in ("known", "won")],
              "peer": [F.col(f"market_{c}") - F.col(f"similar_{c}") for c in ("known", "won")],
              "rep": [F.col(f"rep_{c}") - F.col(f"own_{c}") for c in ("known", "won")]}
    results = [c for name, (n, wins) in counts.items() for c in (n.cast("long").alias(f"{name}_deals"), F.when(n > 0, wins / n).alias(f"{name}_win_rate"))]
    return rows.where("asks").select("order_id", *facts, "deal_value", F.col("at").alias("qualified_at"), *results,
                                     F.when(F.col("final").isin(cfg.won, cfg.lost), F.col("final")).alias("outcome"))


# Reference SQL (DuckDB), over the views latest_deals and opportunity_stages: every deal's stage looked up at every moment.
OPEN_DEAL_FORECAST_SQL = """
WITH log AS (SELECT order_id, entry_id, entered_at, trim(stage, ' ') AS stage FROM opportunity_stages),
moments AS (SELECT CAST(unnest(generate_series(date_trunc('quarter', min(entered_at)) + INTERVAL 3 MONTH, max(entered_at), INTERVAL 3 MONTH)) AS TIMESTAMP) AS m FROM log),
stood AS (SELECT m, order_id, arg_max(stage, (entered_at, entry_id)) FILTER (stage IS NOT NULL) AS stage FROM moments JOIN log ON entered_at < m GROUP BY m, order_id),
final AS (SELECT order_id, arg_max(stage, (entered_at, entry_id)) AS final FROM log GROUP BY order_id),
opened AS (SELECT s.m, s.order_id, region, deal_value, s.stage, coalesce(b.stage IN ('Qualified', 'Quoted', 'Negotiation'), false) AS carried_over, final
           FROM stood s JOIN final USING (order_id) LEFT JOIN latest_deals USING (order_id) LEFT JOIN stood b ON b.order_id = s.order_id AND b.m = s.m - INTERVAL 3 MONTH
           WHERE s.stage IN ('Qualified', 'Quoted', 'Negotiation')),
past AS (SELECT n.m, region, o.stage, carried_over, count(*) FILTER (n.stage = 'Won') / count(*) AS past_win_rate
         FROM opened o JOIN stood n ON n.order_id = o.order_id AND n.m > o.m GROUP BY ALL)
SELECT CAST(o.m AS DATE) AS quarter_start, o.region, o.stage, o.carried_over, count(*) AS open_deals, CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS open_value,
       any_value(past_win_rate) AS past_win_rate, any_value(past_win_rate) * CAST(coalesce(sum(deal_value), 0) AS DOUBLE) AS expected_value,
       CAST(coalesce(sum(deal_value) FILTER (final = 'Won'), 0) AS DOUBLE) AS won_value
FROM opened o LEFT JOIN past p ON p.m = o.m AND p.region IS NOT DISTINCT FROM o.region AND p.stage = o.stage AND p.carried_over = o.carried_over
GROUP BY o.m, o.region, o.stage, o.carried_over
"""

LARGE_DEAL_QUALIFICATION_SQL = """
WITH log AS (SELECT order_id, entry_id, entered_at, coalesce(trim(stage, ' '), '') AS stage FROM opportunity_stages),
large AS (SELECT * FROM latest_deals WHERE deal_size IN ('Large', 'Enterprise')),
stays AS (SELECT l.*, d.region, d.sales_rep, d.product_category, d.customer_type, lead(entered_at) OVER (PARTITION BY order_id ORDER BY entered_at, entry_id) AS left_at
          FROM log l JOIN large d USING (order_id)),
asked AS (SELECT order_id, min(entered_at) FILTER (stage = 'Qualified') AS t, arg_max(stage, (entered_at, entry_id)) AS final FROM log GROUP BY order_id),
known AS (SELECT a.order_id, s.stage = 'Won' AS won, s.sales_rep IS NOT DISTINCT FROM d.sales_rep AS same_rep, s.region IS NOT DISTINCT FROM d.region AS same_region,
                 s.product_category IS NOT DISTINCT FROM d.product_category AND s.customer_type IS NOT DISTINCT FROM d.customer_type AS same_kind
          FROM asked a JOIN large d USING (order_id) JOIN stays s ON s.order_id <> a.order_id AND s.stage IN ('Won', 'Lost') AND s.entered_at < t AND (left_at IS NULL OR left_at >= t)),
counted AS (SELECT order_id, count(*) FILTER (same_kind AND same_region) AS s, count(*) FILTER (won AND same_kind AND same_region) AS sw,
                   count(*) FILTER (same_kind AND NOT same_region) AS p, count(*) FILTER (won AND same_kind AND NOT same_region) AS pw,
                   count(*) FILTER (same_rep) AS r, count(*) FILTER (won AND same_rep) AS rw FROM known GROUP BY order_id)
SELECT order_id, region, sales_rep, product_category, customer_type, deal_value, t AS qualified_at, coalesce(s, 0) AS similar_deals,
       CASE WHEN s > 0 THEN sw / s END AS similar_win_rate, coalesce(p, 0) AS peer_deals, CASE WHEN p > 0 THEN pw / p END AS peer_win_rate,
       coalesce(r, 0) AS rep_deals, CASE WHEN r > 0 THEN rw / r END AS rep_win_rate, CASE WHEN final IN ('Won', 'Lost') THEN final END AS outcome
FROM asked JOIN large USING (order_id) LEFT JOIN counted USING (order_id) WHERE t IS NOT NULL
"""
