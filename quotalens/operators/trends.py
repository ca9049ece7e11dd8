"""Pacing and mix reports: quarter-to-date attainment and how early it calls the
quarter, lost-pipeline share, per-rep quarter-on-quarter trends, rep ramp
curves and the category margin mix.

Each report scans the opportunity rows once and aggregates them into additive
state per reporting group, partially before the shuffle. Windows and shares
then run over those aggregates, whose size is bounded by the number of
regions, reps, categories and weeks, not by the number of rows; a
company-wide total is a window over the whole aggregate (a few hundred rows),
which avoids a second scan of the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.functions.columns import quarter_end, quarter_label
from quotalens.functions.measures import dbl, gross_margin, mean, ratio, state_aggs, summed, win_rate
from quotalens.operators.cleaning import CLEAN_SALES_SQL


def quarter_index(label: Column) -> Column:
    """year * 4 + quarter - 1 for a `YYYY-Qn` label; NULL for any other text."""
    ok = label.rlike(r"^[0-9]{4}-Q[1-4]$")
    return F.when(ok, F.substring(label, 1, 4).cast("int") * 4 + F.substring(label, 7, 1).cast("int") - 1)


def latest_targets(targets: DataFrame) -> DataFrame:
    """One target per (region, quarter): the highest revision, then the largest goal."""
    best = F.max(F.struct(F.col("revision"), F.col("quarterly_target"))).alias("best")
    return (targets.groupBy("region", "quarter").agg(best)
            .select("region", "quarter", F.col("best.quarterly_target").alias("quarterly_target")))


def quarter_to_date_attainment(sales: DataFrame, targets: DataFrame,
                               cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region, calendar quarter of the order date and week: revenue booked so far
    in the quarter against the quarter's target, and the pace that implies.

    A week is the Monday-based week of the order date, cut at the quarter's
    bounds, so a week spanning two quarters appears in both. `quarter_elapsed`
    is the share of the quarter's days up to the week's last day in the
    quarter; `projected_attainment` extends the attainment to date at that pace.
    Weeks without opportunities are not listed.
    """
    d = F.col("order_date")
    weekly = (sales.where(d.isNotNull())
              .groupBy(F.col("region"), quarter_label(d).alias("quarter"),
                       F.date_trunc("week", d).cast("date").alias("week_start"))
              .agg(F.min(F.date_trunc("quarter", d).cast("date")).alias("q_start"),
                   F.min(quarter_end(d)).alias("q_end"),
                   *state_aggs(cfg)))
    to_date = Window.partitionBy("region", "quarter").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    qtd = dbl(F.sum(F.col("rev")).over(to_date))
    as_of = F.least(F.date_add(F.col("week_start"), 6), F.col("q_end"))
    elapsed = ratio(F.datediff(as_of, F.col("q_start")) + 1, F.datediff(F.col("q_end"), F.col("q_start")) + 1)
    paced = weekly.select(
        "region", "quarter", "week_start", as_of.alias("as_of_date"),
        F.col("n").alias("opportunities"), F.col("won").alias("wins"),
        summed("", "rev").alias("week_revenue"), qtd.alias("quarter_to_date_revenue"),
        elapsed.alias("quarter_elapsed"))
    tgt = latest_targets(targets).withColumnsRenamed({"region": "t_region", "quarter": "t_quarter"})
    joined = paced.join(tgt, (F.col("region") == F.col("t_region")) & (F.col("quarter") == F.col("t_quarter")),
                        "left")
    attained = F.try_divide(F.col("quarter_to_date_revenue"), F.col("quarterly_target"))
    projected = F.try_divide(attained, F.col("quarter_elapsed"))
    return joined.select(
        *paced.columns, "quarterly_target",
        attained.alias("attainment_to_date"),
        projected.alias("projected_attainment"),
        (F.col("quarterly_target") - F.col("quarter_to_date_revenue")).alias("remaining_to_target"),
        (projected >= 1).alias("on_pace"),
    )


def pacing_accuracy(sales: DataFrame, targets: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """How early the weekly pace calls a quarter's outcome: each week's projected
    attainment against the quarter's final attainment (all of its rows as known now).

    `call_correct` says whether the projection is on the same side of 100% as the
    final figure; `call_settled` that it stays correct in every later week of the
    quarter, so the first settled week is how far ahead a miss was visible.
    """
    paced = quarter_to_date_attainment(sales, targets, cfg)
    by_week = Window.partitionBy("region", "quarter").orderBy("week_start")
    final = F.last("attainment_to_date").over(
        by_week.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    correct = (F.col("projected_attainment") >= 1) == (F.col("final_attainment") >= 1)
    called = paced.select(
        "region", "quarter", "week_start", "as_of_date",
        F.datediff(quarter_end(F.col("as_of_date")), F.col("as_of_date")).alias("days_to_close"),
        "quarterly_target", "projected_attainment", final.alias("final_attainment"))
    settled = F.min(F.col("call_correct").cast("int")).over(
        by_week.rowsBetween(Window.currentRow, Window.unboundedFollowing)) == 1
    return called.select(
        "*", (F.col("projected_attainment") - F.col("final_attainment")).alias("projection_error"),
        correct.alias("call_correct"),
    ).select("*", settled.alias("call_settled"))


def lost_pipeline_share(sales: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lost pipeline per region, deal size and product category, with its share of all
    lost pipeline and of the region's, and its rank in the region (largest first).

    Segments with no lost opportunity are not listed; NULL labels form their own
    segments. `loss_rate` is lost opportunities over all of the segment's.
    """
    keys = ("region", "deal_size", "product_category")
    seg = sales.groupBy(*keys).agg(*state_aggs(cfg)).where(F.col("lost") > 0)
    company = F.sum("lost_deal").over(Window.partitionBy())
    in_region = Window.partitionBy("region")
    lost = summed("", "lost_deal")
    return seg.select(
        *keys,
        F.col("n").alias("opportunities"),
        F.col("lost").alias("lost_opportunities"),
        ratio(F.col("lost"), F.col("n")).alias("loss_rate"),
        lost.alias("lost_pipeline"),
        ratio(F.col("lost_deal"), company).alias("share_of_lost_pipeline"),
        ratio(F.col("lost_deal"), F.sum("lost_deal").over(in_region)).alias("share_of_region_lost_pipeline"),
        F.rank().over(in_region.orderBy(F.col("lost_deal").desc())).alias("region_rank"),
    )


def rep_quarterly_trend(sales: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region, sales rep and quarter: win rate, discount and revenue, next to the
    same rep's figures for the calendar quarter before and the change since.

    The previous figures are NULL when the rep had no opportunity in the quarter
    just before, or when the quarter label is not a `YYYY-Qn` quarter.
    """
    keys = ("region", "sales_rep")
    per_quarter = (sales.groupBy(*keys, "quarter").agg(*state_aggs(cfg))
                   .select(*keys, "quarter", quarter_index(F.col("quarter")).alias("q_idx"),
                           F.col("n").alias("opportunities"), F.col("won").alias("wins"),
                           win_rate().alias("win_rate"), mean("", "disc").alias("avg_discount"),
                           summed("", "rev").alias("revenue")))
    w = Window.partitionBy(*keys).orderBy("q_idx")
    adjacent = F.lag("q_idx").over(w) == F.col("q_idx") - 1

    def previous(c: str) -> Column:
        return F.when(adjacent, F.lag(c).over(w))

    prev = per_quarter.select("*", previous("win_rate").alias("previous_win_rate"),
                              previous("avg_discount").alias("previous_avg_discount"),
                              previous("revenue").alias("previous_revenue"))
    return prev.select(
        *keys, "quarter", "opportunities", "wins", "win_rate", "avg_discount", "revenue",
        "previous_win_rate", "previous_avg_discount", "previous_revenue",
        (F.col("win_rate") - F.col("previous_win_rate")).alias("win_rate_change"),
        (F.col("avg_discount") - F.col("previous_avg_discount")).alias("discount_change"),
    )


def rep_ramp_curve(sales: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """How new reps ramp: per region and sales rep, each quarter counted from the rep's
    first quarter in any region, with win rate and revenue in it, the win rate so far, and
    the pooled win rate of all the region's new reps in the same quarter of their tenure.

    Quarters are those of the order date; one without opportunities leaves a gap in
    `tenure_quarter` instead of shifting the later ones. Reps already active in the
    table's first quarter are left out, as nothing shows when they started; so are
    rows without a rep or an order date.
    """
    d = F.col("order_date")
    keys = ("region", "sales_rep")
    per_quarter = (sales.where(d.isNotNull() & F.col("sales_rep").isNotNull())
                   .groupBy(*keys, quarter_label(d).alias("quarter"), (F.year(d) * 4 + F.quarter(d)).alias("q_idx"))
                   .agg(*state_aggs(cfg)))
    started = per_quarter.select(
        *keys, "quarter", "q_idx", "n", "won", "rev",
        F.min("q_idx").over(Window.partitionBy("sales_rep")).alias("first_idx"),
        F.min("q_idx").over(Window.partitionBy()).alias("table_idx"))
    ramp = (started.where(F.col("first_idx") > F.col("table_idx"))
            .withColumn("tenure_quarter", F.col("q_idx") - F.col("first_idx")))
    so_far = (Window.partitionBy(*keys).orderBy("tenure_quarter")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cohort = Window.partitionBy("region", "tenure_quarter")
    figures = ramp.select(
        *keys, "quarter", "tenure_quarter", "n", "won", "rev",
        F.sum("n").over(so_far).alias("n_to_date"), F.sum("won").over(so_far).alias("won_to_date"),
        F.count("*").over(cohort).alias("region_reps_at_tenure"),
        F.sum("n").over(cohort).alias("c_n"), F.sum("won").over(cohort).alias("c_won"))
    return figures.select(
        *keys, "quarter", "tenure_quarter",
        F.col("n").alias("opportunities"), F.col("won").alias("wins"), win_rate().alias("win_rate"),
        summed("", "rev").alias("revenue"),
        F.col("n_to_date").alias("opportunities_to_date"), F.col("won_to_date").alias("wins_to_date"),
        ratio(F.col("won_to_date"), F.col("n_to_date")).alias("win_rate_to_date"),
        "region_reps_at_tenure",
        ratio(F.col("c_won"), F.col("c_n")).alias("region_win_rate_at_tenure"),
        (win_rate() - ratio(F.col("c_won"), F.col("c_n"))).alias("win_rate_vs_region"),
    )


def category_margin_mix(sales: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region and product category: revenue share and gross margin against the
    company's, split into a mix effect and a rate effect.

    With s the category's share of revenue and m its margin (company figures
    unmarked, region figures with r), `mix_effect` is (s_r - s) * (m - company
    margin) and `rate_effect` is s_r * (m_r - m). Over a region's categories the
    two sum to the region's margin minus the company margin, so the split tells
    margin lost to selling the wrong mix from margin lost to price and cost.
    The company is every cleaned row, NULL region included.
    """
    by_cat = sales.groupBy("region", "product_category").agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(28,2)")).alias("rev"),
        F.coalesce(F.sum("gross_profit"), F.lit(0).cast("decimal(28,2)")).alias("gp"))

    def total(c: str, *over: str) -> Column:
        return F.sum(c).over(Window.partitionBy(*over))

    totals = by_cat.select(
        "*", total("rev", "region").alias("r_rev"),
        total("rev", "product_category").alias("c_rev"), total("gp", "product_category").alias("c_gp"),
        total("rev").alias("co_rev"), total("gp").alias("co_gp"))
    share, c_share = ratio(F.col("rev"), F.col("r_rev")), ratio(F.col("c_rev"), F.col("co_rev"))
    margin, c_margin = gross_margin(), gross_margin("c_")
    company_margin = gross_margin("co_")
    return totals.select(
        "region", "product_category",
        summed("", "rev").alias("revenue"), summed("", "gp").alias("gross_profit"),
        margin.alias("gross_margin"), share.alias("revenue_share"),
        c_share.alias("company_revenue_share"), c_margin.alias("company_category_margin"),
        company_margin.alias("company_margin"),
        ((share - c_share) * (c_margin - company_margin)).alias("mix_effect"),
        (share * (margin - c_margin)).alias("rate_effect"),
    )


# Reference SQL (DuckDB) for the quarter-to-date pacing report.
QUARTER_TO_DATE_ATTAINMENT_SQL = f"""WITH clean AS ({CLEAN_SALES_SQL}),
dated AS (SELECT *, concat(year(order_date), '-Q', quarter(order_date)) AS q,
                 CAST(date_trunc('week', order_date) AS DATE) AS week_start,
                 CAST(date_trunc('quarter', order_date) AS DATE) AS q_start,
                 CAST(date_trunc('quarter', order_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS q_end
          FROM clean WHERE order_date IS NOT NULL),
w AS (SELECT region, q AS quarter, week_start, min(q_start) AS q_start, min(q_end) AS q_end,
             COUNT(*) AS opportunities, COUNT(*) FILTER (WHERE deal_status = 'Won') AS wins,
             COALESCE(SUM(revenue), 0) AS rev
      FROM dated GROUP BY region, q, week_start),
t AS (SELECT region, quarter, quarterly_target FROM (
        SELECT *, row_number() OVER (PARTITION BY region, quarter
                                     ORDER BY revision DESC NULLS LAST, quarterly_target DESC NULLS LAST) AS rn
        FROM quarter_targets) WHERE rn = 1),
p AS (SELECT w.*, least(CAST(week_start + INTERVAL 6 DAY AS DATE), q_end) AS as_of_date,
             CAST(SUM(rev) OVER (PARTITION BY region, quarter ORDER BY week_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS qtd
      FROM w),
e AS (SELECT p.*, CAST(date_diff('day', q_start, as_of_date) + 1 AS DOUBLE)
                  / (date_diff('day', q_start, q_end) + 1) AS quarter_elapsed,
             t.quarterly_target, qtd / NULLIF(t.quarterly_target, 0) AS att
      FROM p LEFT JOIN t ON p.region = t.region AND p.quarter = t.quarter)
SELECT region, quarter, week_start, as_of_date, opportunities, wins, CAST(rev AS DOUBLE) AS week_revenue,
       qtd AS quarter_to_date_revenue, quarter_elapsed, quarterly_target, att AS attainment_to_date,
       att / NULLIF(quarter_elapsed, 0) AS projected_attainment,
       quarterly_target - qtd AS remaining_to_target,
       att / NULLIF(quarter_elapsed, 0) >= 1 AS on_pace
FROM e"""

# Reference SQL (DuckDB) for the lost-pipeline share report.
LOST_PIPELINE_SHARE_SQL = f"""WITH clean AS ({CLEAN_SALES_SQL}),
s AS (SELECT region, deal_size, product_category, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE deal_status = 'Lost') AS lost,
             COALESCE(SUM(deal_value) FILTER (WHERE deal_status = 'Lost'), 0) AS lost_deal
      FROM clean GROUP BY region, deal_size, product_category
      HAVING COUNT(*) FILTER (WHERE deal_status = 'Lost') > 0)
SELECT region, deal_size, product_category, n AS opportunities, lost AS lost_opportunities,
       CAST(lost AS DOUBLE) / n AS loss_rate, CAST(lost_deal AS DOUBLE) AS lost_pipeline,
       CAST(lost_deal AS DOUBLE) / NULLIF(CAST(SUM(lost_deal) OVER () AS DOUBLE), 0) AS share_of_lost_pipeline,
       CAST(lost_deal AS DOUBLE) / NULLIF(CAST(SUM(lost_deal) OVER (PARTITION BY region) AS DOUBLE), 0)
         AS share_of_region_lost_pipeline,
       rank() OVER (PARTITION BY region ORDER BY lost_deal DESC) AS region_rank
FROM s"""

# Reference SQL (DuckDB) for the per-rep quarterly trend.
REP_QUARTERLY_TREND_SQL = f"""WITH clean AS ({CLEAN_SALES_SQL}),
g AS (SELECT region, sales_rep, quarter,
             CASE WHEN regexp_full_match(quarter, '[0-9]{{4}}-Q[1-4]')
                  THEN CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 7, 1) AS INTEGER) - 1
             END AS q_idx,
             COUNT(*) AS opportunities, COUNT(*) FILTER (WHERE deal_status = 'Won') AS wins,
             CAST(COUNT(*) FILTER (WHERE deal_status = 'Won') AS DOUBLE) / COUNT(*) AS win_rate,
             CAST(SUM(discount_pct) AS DOUBLE) / NULLIF(COUNT(discount_pct), 0) AS avg_discount,
             CAST(COALESCE(SUM(revenue), 0) AS DOUBLE) AS revenue
      FROM clean GROUP BY region, sales_rep, quarter),
l AS (SELECT g.*, lag(q_idx) OVER w AS p_idx, lag(win_rate) OVER w AS p_rate,
             lag(avg_discount) OVER w AS p_disc, lag(revenue) OVER w AS p_rev
      FROM g WINDOW w AS (PARTITION BY region, sales_rep ORDER BY q_idx)),
p AS (SELECT *, CASE WHEN p_idx = q_idx - 1 THEN p_rate END AS previous_win_rate,
             CASE WHEN p_idx = q_idx - 1 THEN p_disc END AS previous_avg_discount,
             CASE WHEN p_idx = q_idx - 1 THEN p_rev END AS previous_revenue
      FROM l)
SELECT region, sales_rep, quarter, opportunities, wins, win_rate, avg_discount, revenue,
       previous_win_rate, previous_avg_discount, previous_revenue,
       win_rate - previous_win_rate AS win_rate_change,
       avg_discount - previous_avg_discount AS discount_change
FROM p"""

# Reference SQL (DuckDB) for the category margin mix.
CATEGORY_MARGIN_MIX_SQL = f"""WITH clean AS ({CLEAN_SALES_SQL}),
rc AS (SELECT region, product_category, COALESCE(SUM(revenue), 0) AS rev, COALESCE(SUM(gross_profit), 0) AS gp
       FROM clean GROUP BY region, product_category),
r AS (SELECT region, SUM(rev) AS r_rev FROM rc GROUP BY region),
c AS (SELECT product_category, SUM(rev) AS c_rev, SUM(gp) AS c_gp FROM rc GROUP BY product_category),
co AS (SELECT CAST(SUM(rev) AS DOUBLE) AS co_rev, CAST(SUM(gp) AS DOUBLE) / NULLIF(CAST(SUM(rev) AS DOUBLE), 0)
              AS co_margin FROM rc),
m AS (SELECT rc.region, rc.product_category, CAST(rev AS DOUBLE) AS revenue, CAST(gp AS DOUBLE) AS gross_profit,
             CAST(gp AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) AS gross_margin,
             CAST(rev AS DOUBLE) / NULLIF(CAST(r_rev AS DOUBLE), 0) AS revenue_share,
             CAST(c_rev AS DOUBLE) / NULLIF(co_rev, 0) AS company_revenue_share,
             CAST(c_gp AS DOUBLE) / NULLIF(CAST(c_rev AS DOUBLE), 0) AS company_category_margin,
             co_margin AS company_margin
      FROM rc JOIN r ON rc.region IS NOT DISTINCT FROM r.region
              JOIN c ON rc.product_category IS NOT DISTINCT FROM c.product_category, co)
SELECT *, (revenue_share - company_revenue_share) * (company_category_margin - company_margin) AS mix_effect,
       revenue_share * (gross_margin - company_category_margin) AS rate_effect
FROM m"""

# Reference SQL (DuckDB) for the pacing accuracy report, over the pacing report's SQL.
PACING_ACCURACY_SQL = f"""WITH qtd AS ({QUARTER_TO_DATE_ATTAINMENT_SQL}),
f AS (SELECT *, last_value(attainment_to_date) OVER (
               PARTITION BY region, quarter ORDER BY week_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_attainment
      FROM qtd),
c AS (SELECT region, quarter, week_start, as_of_date,
             date_diff('day', as_of_date,
                       CAST(date_trunc('quarter', as_of_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE))
               AS days_to_close,
             quarterly_target, projected_attainment, final_attainment,
             projected_attainment - final_attainment AS projection_error,
             (projected_attainment >= 1) = (final_attainment >= 1) AS call_correct
      FROM f)
SELECT *, min(CAST(call_correct AS INTEGER)) OVER (
            PARTITION BY region, quarter ORDER BY week_start
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) = 1 AS call_settled
FROM c"""

# Reference SQL (DuckDB) for the rep ramp curve.
REP_RAMP_CURVE_SQL = f"""WITH clean AS ({CLEAN_SALES_SQL}),
g AS (SELECT region, sales_rep, concat(year(order_date), '-Q', quarter(order_date)) AS quarter,
             CAST(year(order_date) * 4 + quarter(order_date) AS INTEGER) AS q_idx,
             COUNT(*) AS n, COUNT(*) FILTER (WHERE deal_status = 'Won') AS won,
             CAST(COALESCE(SUM(revenue), 0) AS DOUBLE) AS revenue
      FROM clean WHERE order_date IS NOT NULL AND sales_rep IS NOT NULL GROUP BY ALL),
starts AS (SELECT sales_rep, min(q_idx) AS first_idx FROM g GROUP BY sales_rep
           HAVING min(q_idx) > (SELECT min(q_idx) FROM g)),
t AS (SELECT g.*, q_idx - first_idx AS tenure_quarter FROM g JOIN starts USING (sales_rep)),
c AS (SELECT region, tenure_quarter, COUNT(*) AS reps, CAST(SUM(won) AS DOUBLE) / SUM(n) AS rate
      FROM t GROUP BY region, tenure_quarter),
r AS (SELECT t.*, CAST(SUM(n) OVER w AS BIGINT) AS n_to_date, CAST(SUM(won) OVER w AS BIGINT) AS won_to_date
      FROM t WINDOW w AS (PARTITION BY region, sales_rep ORDER BY q_idx))
SELECT r.region, sales_rep, quarter, r.tenure_quarter, n AS opportunities, won AS wins,
       CAST(won AS DOUBLE) / n AS win_rate, revenue,
       n_to_date AS opportunities_to_date, won_to_date AS wins_to_date,
       CAST(won_to_date AS DOUBLE) / n_to_date AS win_rate_to_date,
       reps AS region_reps_at_tenure, rate AS region_win_rate_at_tenure,
       CAST(won AS DOUBLE) / n - rate AS win_rate_vs_region
FROM r JOIN c ON r.region IS NOT DISTINCT FROM c.region AND r.tenure_quarter = c.tenure_quarter"""
