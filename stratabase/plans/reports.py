"""Business reports over the gold star (and a few over silver).

Every report counts fan-out rows of the fact as they are. Where a report
needs dimension attributes, the fact is first aggregated down to the
dimension key (a map-side combined aggregate), and only that much smaller
result is joined to the dimension; the big fact table is never joined row by
row to a dimension just to be grouped again. Sums ignore NULL and are 0 when
every value is NULL; order counts are distinct exact order numbers.
Rankings over all customers use ``dense_sequence`` rather than a window
without partition keys.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratabase.functions.cleanse import key_tail, month_start, parse_int_date
from stratabase.operators.history import next_in_order
from stratabase.operators.joins import keyed_join
from stratabase.operators.sequence import dense_sequence
from stratabase.plans.gold import Star


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _share(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _customer_rows(fact: DataFrame) -> DataFrame:
    """Fact rows that count toward a customer's history: known customer and order date."""
    return fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def _with_dim(pre: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Left-join dimension attributes onto a pre-aggregated frame by surrogate key."""
    lookup = dim.select(F.col(key).alias("_dim_key"), *cols)
    return keyed_join(pre, lookup, key, "_dim_key", "left").drop("_dim_key")


# ------------------------------------------------------------------ monthly


def layer_reconciliation(bronze_sales: DataFrame, silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Order lines and amounts per month in each layer, so that what cleaning and repeated dimension entries changed shows.

    Lines without a valid order date form the NULL month. All three tables are
    added up in one aggregate.
    """
    stages = {"source": (bronze_sales, parse_int_date("sls_order_dt"), "sls_sales"),
              "cleaned": (silver_sales, F.col("sls_order_dt"), "sls_sales"), "fact": (fact, F.col("order_date"), "sales_amount")}
    lines = reduce(DataFrame.union, [df.select(F.trunc(date, "month").alias("month"), F.lit(name).alias("stage"),
                                               F.col(amount).cast("long").alias("amount"))
                                     for name, (df, date, amount) in stages.items()])
    of = {name: F.col("stage") == name for name in stages}
    return lines.groupBy("month").agg(
        *[F.count_if(of[name]).alias(f"{name}_lines") for name in stages],
        *[F.coalesce(F.sum(F.when(of[name], F.col("amount"))), F.lit(0).cast("long")).alias(f"{name}_amount") for name in stages])


def monthly_sales(star: Star) -> DataFrame:
    """Orders, lines, units and revenue per order month."""
    return (_dated(star.fact_sales).groupBy(month_start("order_date").alias("month"))
            .agg(F.count_distinct("order_number").alias("order_count"),
                 F.count(F.lit(1)).alias("line_count"),
                 _sum0("quantity").alias("quantity"), _sum0("sales_amount").alias("revenue")))


def shipping_performance(star: Star) -> DataFrame:
    """Monthly lead time from order to shipment and the share shipped after the due date."""
    rows = star.fact_sales.where(F.col("order_date").isNotNull() & F.col("shippin_date").isNotNull())
    days = F.datediff("shippin_date", "order_date")
    late = F.col("due_date").isNotNull() & (F.col("shippin_date") > F.col("due_date"))
    out = (rows.groupBy(month_start("order_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("shipped_lines"),
                F.avg(days).alias("avg_ship_days"),
                F.max(days).cast("int").alias("max_ship_days"),
                F.count_if(late).alias("late_lines")))
    return out.withColumn("late_share", _share(F.col("late_lines"), F.col("shipped_lines")))


def approx_monthly_reach(star: Star, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ estimates of distinct buyers per month."""
    return (_dated(star.fact_sales).groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.approx_count_distinct("customer_key", rsd).alias("customers_estimate")))


def _monthly_revenue(fact: DataFrame) -> DataFrame:
    return (_dated(fact).groupBy(F.year("order_date").alias("year"),
                                 F.month("order_date").alias("month"))
            .agg(_sum0("sales_amount").alias("revenue")))


def cumulative_revenue_by_year(star: Star) -> DataFrame:
    """Monthly revenue, its running total within the year, and growth on the year before.

    The monthly table is bounded by the calendar, so the year-to-date window
    and the prior-year self join run on a few hundred rows.
    """
    monthly = _monthly_revenue(star.fact_sales)
    ytd = F.sum("revenue").over(Window.partitionBy("year").orderBy("month")
                                .rowsBetween(Window.unboundedPreceding, 0))
    prior = monthly.select((F.col("year") + 1).alias("_py"), F.col("month").alias("_pm"),
                           F.col("revenue").alias("prior_year_revenue"))
    out = (monthly.withColumn("ytd_revenue", ytd.cast("long"))
           .join(prior, (F.col("year") == F.col("_py")) & (F.col("month") == F.col("_pm")), "left")
           .drop("_py", "_pm"))
    growth = F.when(F.col("prior_year_revenue") != 0,
                    (F.col("revenue") - F.col("prior_year_revenue")).cast("double")
                    / F.col("prior_year_revenue").cast("double"))
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "revenue",
                      "ytd_revenue", "prior_year_revenue", growth.alias("yoy_growth"))


def rolling_daily_revenue(star: Star) -> DataFrame:
    """Daily revenue with trailing 7- and 28-calendar-day totals.

    The daily table holds one row per calendar day with sales, a bound set by
    the calendar, so the range windows run over a small table.
    """
    daily = _dated(star.fact_sales).groupBy("order_date").agg(_sum0("sales_amount").alias("revenue"))
    day = F.unix_date("order_date")
    w7 = Window.orderBy(day).rangeBetween(-6, 0)
    w28 = Window.orderBy(day).rangeBetween(-27, 0)
    return daily.select("order_date", "revenue",
                        F.sum("revenue").over(w7).cast("long").alias("revenue_7d"),
                        F.sum("revenue").over(w28).cast("long").alias("revenue_28d"))


# ---------------------------------------------------------------- products


def sales_by_category(star: Star) -> DataFrame:
    """Lines, units, revenue and revenue share per (category, subcategory)."""
    per_product = (star.fact_sales.groupBy("product_key")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                        F.sum("sales_amount").alias("rev")))
    tagged = _with_dim(per_product, star.dim_products, "product_key", ["category", "subcategory"])
    out = (tagged.groupBy("category", "subcategory")
           .agg(F.sum("lines").cast("long").alias("line_count"), _sum0("units").alias("quantity"),
                _sum0("rev").alias("revenue")))
    # One row per catalogue (category, subcategory) pair: a small, fixed-size table.
    total = F.sum("revenue").over(Window.partitionBy())
    return out.withColumn("revenue_share", _share(F.col("revenue"), total))


def top_products_by_category(star: Star, top: int = 5) -> DataFrame:
    """The ``top`` highest-revenue products of each category (ties by product key).

    ``row_number() <= top`` lets Spark keep only the leading rows per category
    in each task before the shuffle.
    """
    per_product = (star.fact_sales.where(F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(_sum0("sales_amount").alias("revenue")))
    tagged = _with_dim(per_product, star.dim_products, "product_key",
                       ["category", "product_number", "product_name"])
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    ranked = tagged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("category", F.col("rank").cast("int"), "product_key", "product_number",
                         "product_name", "revenue")


def product_line_mix(star: Star) -> DataFrame:
    """Yearly revenue by product line and each line's share of its year."""
    per_product = (_dated(star.fact_sales)
                   .groupBy(F.year("order_date").alias("year"), "product_key")
                   .agg(F.sum("sales_amount").alias("rev")))
    tagged = _with_dim(per_product, star.dim_products, "product_key", ["product_line"])
    out = tagged.groupBy("year", "product_line").agg(_sum0("rev").alias("revenue"))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return out.select(F.col("year").cast("int"), "product_line", "revenue",
                      _share(F.col("revenue"), year_total).alias("revenue_share"))


def approx_sales_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of line amounts per product category.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large
    category is summarised in every task before the shuffle.
    """
    lines = star.fact_sales.where(F.col("sales_amount").isNotNull()).select("product_key",
                                                                             "sales_amount")
    tagged = _with_dim(lines, star.dim_products, "product_key", ["category"])
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    out = tagged.groupBy("category").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
    return out.select("category", "line_count", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def unsold_products(star: Star) -> DataFrame:
    """Dimension products that no fact row refers to."""
    sold = star.fact_sales.where(F.col("product_key").isNotNull()).select(
        F.col("product_key").alias("_sold")).distinct()
    left = star.dim_products.select("product_key", "product_number", "product_name", "category",
                                    "start_date")
    return keyed_join(left, sold, "product_key", "_sold", "left_anti")


def top_selling_products(silver_sales: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` product numbers by order lines, with units and share of all lines."""
    total = silver_sales.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    per_product = (silver_sales.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key")
                   .agg(F.count(F.lit(1)).alias("line_count"), _sum0("sls_quantity").alias("units")))
    leaders = per_product.orderBy(F.col("line_count").desc(), F.col("sls_prd_key").asc()).limit(top)
    w = Window.orderBy(F.col("line_count").desc(), F.col("sls_prd_key").asc())
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "sls_prd_key",
                          "line_count", "units",
                          _share(F.col("line_count"), F.lit(total)).alias("line_share"))


def product_pairs(silver_sales: DataFrame, min_orders: int = 10) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders, with support.

    Repeats are removed first (distinct order/product pairs). A product in
    fewer than ``min_orders`` orders cannot be in a qualifying pair, so such
    products are dropped before the self join on the order number; this is an
    exact pruning, not a cap.
    """
    baskets = (silver_sales.where(F.col("sls_prd_key").isNotNull())
               .select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product"))
               .distinct())
    orders = silver_sales.agg(F.count_distinct("sls_ord_num").alias("n")).first()["n"]
    frequent = (baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_orders).select(F.col("product").alias("_fp")))
    kept = keyed_join(baskets, frequent, "product", "_fp", "left_semi")
    # Both sides are the same plan, so Spark shuffles the baskets once and reuses it.
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col("a.order") == F.col("b.order"))
                   & (F.col("a.product") < F.col("b.product")))
    counts = (pairs.groupBy(F.col("a.product").alias("product_a"),
                            F.col("b.product").alias("product_b"))
              .agg(F.count(F.lit(1)).alias("order_count"))
              .where(F.col("order_count") >= min_orders))
    return counts.withColumn("support", _share(F.col("order_count"), F.lit(orders)))


def product_cost_history(bronze_products: DataFrame) -> DataFrame:
    """Each product version's cost beside the previous version's, in version order.

    Versions are numbered within their full source key with ``dense_sequence``
    (no single task holds a whole key), and the previous and next versions are
    found by equi-joins on (key, version number +/- 1).
    """
    base = bronze_products.select(
        "prd_id", F.col("prd_key").alias("_full_key"), "prd_start_dt",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"))
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    numbered = dense_sequence(base, order, "version_number", by=["_full_key"])
    neighbours = numbered.select(F.col("_full_key").alias("_nk"),
                                 F.col("version_number").alias("_nv"),
                                 F.col("prd_cost").alias("_ncost"),
                                 F.col("prd_start_dt").alias("_nstart"))
    prev = neighbours.select("_nk", (F.col("_nv") + 1).alias("_pv"), F.col("_ncost").alias("previous_cost"))
    nxt = neighbours.select(F.col("_nk").alias("_xk"), (F.col("_nv") - 1).alias("_xv"), "_nstart")
    joined = (numbered
              .join(prev, F.col("_full_key").eqNullSafe(F.col("_nk"))
                    & (F.col("version_number") == F.col("_pv")), "left")
              .join(nxt, F.col("_full_key").eqNullSafe(F.col("_xk"))
                    & (F.col("version_number") == F.col("_xv")), "left"))
    return joined.select(
        "prd_id", key_tail("_full_key").alias("prd_key"),
        F.col("version_number").cast("int").alias("version_number"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("_nstart").cast("date"), 1).alias("prd_end_dt"),
        "prd_cost", "previous_cost",
        (F.col("prd_cost") - F.col("previous_cost")).alias("cost_change"))


def sales_at_version_cost(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Each order line costed at the product version valid on its order date.

    An as-of join without a per-line window: versions are first turned into
    non-overlapping validity ranges per product number (for equal start dates
    only the greatest id can ever win, so the others are dropped), each range
    running until the next later start. Every line then matches at most one
    range through an equi-join on the product number plus a range condition,
    so no line is multiplied and nothing is grouped back per line.
    """
    versions = silver_products.select(F.col("prd_key").alias("_vk"), F.col("prd_start_dt").alias("_vfrom"),
                                      "prd_id", "prd_cost")
    winners = (versions.where(F.col("_vfrom").isNotNull()).groupBy("_vk", "_vfrom")
               .agg(F.max_by(F.struct("prd_id", "prd_cost"), "prd_id").alias("_v")))
    ranges = next_in_order(winners, "_vk", [F.col("_vfrom").asc()], F.col("_vfrom"), "_vto")
    ranges = ranges.select("_vk", "_vfrom", "_vto", F.col("_v.prd_id").alias("prd_id"),
                           F.col("_v.prd_cost").alias("unit_cost"))
    lines = silver_sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity",
                                "sls_sales")
    in_range = (F.col("sls_order_dt") >= F.col("_vfrom")) & (
        F.col("_vto").isNull() | (F.col("sls_order_dt") < F.col("_vto")))
    costed = keyed_join(lines, ranges, "sls_prd_key", "_vk", "left", extra=in_range)
    margin = F.col("sls_sales").cast("long") - F.col("sls_quantity").cast("long") * F.col(
        "unit_cost").cast("long")
    return costed.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "prd_id", "sls_quantity",
                         "sls_sales", "unit_cost", margin.alias("margin"))


# --------------------------------------------------------------- customers


def sales_by_country(star: Star) -> DataFrame:
    """Revenue, distinct orders and distinct buying customers per customer country."""
    per_order = (star.fact_sales.groupBy("customer_key", "order_number")
                 .agg(F.sum("sales_amount").alias("rev")))
    tagged = _with_dim(per_order, star.dim_customers, "customer_key", ["country"])
    return (tagged.groupBy("country")
            .agg(F.count_distinct("order_number").alias("order_count"),
                 F.count_distinct("customer_key").alias("customer_count"),
                 _sum0("rev").alias("revenue")))


def _per_customer(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("rev")))


def sales_by_gender_marital(star: Star) -> DataFrame:
    """Revenue, lines and buying customers per (resolved gender, marital status)."""
    tagged = _with_dim(_per_customer(star.fact_sales), star.dim_customers, "customer_key",
                       ["gender", "marital_status"])
    return (tagged.groupBy("gender", "marital_status")
            .agg(F.count("customer_key").alias("customer_count"),
                 F.sum("lines").cast("long").alias("line_count"), _sum0("rev").alias("revenue")))


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_on(birthdate: Column, as_of: dt.date) -> Column:
    """Whole years completed on ``as_of``."""
    had_birthday = (F.month(birthdate) < as_of.month) | (
        (F.month(birthdate) == as_of.month) & (F.dayofmonth(birthdate) <= as_of.day))
    return F.lit(as_of.year) - F.year(birthdate) - F.when(had_birthday, 0).otherwise(1)


def revenue_by_age_band(star: Star, as_of: dt.date) -> DataFrame:
    """Revenue, lines and buying customers per age band on the as-of date."""
    tagged = _with_dim(_per_customer(star.fact_sales), star.dim_customers, "customer_key",
                       ["birthdate"])
    age = age_on(F.col("birthdate"), as_of)
    band = F.when(F.col("customer_key").isNull() | F.col("birthdate").isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    band = band.otherwise(F.lit("65+"))
    return (tagged.groupBy(band.alias("age_band"))
            .agg(F.count("customer_key").alias("customer_count"),
                 F.sum("lines").cast("long").alias("line_count"), _sum0("rev").alias("revenue")))


def customer_sales_summary(star: Star) -> DataFrame:
    """First and last order, orders, units and revenue of every buying customer."""
    per_customer = (star.fact_sales.where(F.col("customer_key").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date"),
                         F.count_distinct("order_number").alias("order_count"),
                         _sum0("quantity").alias("quantity"), _sum0("sales_amount").alias("revenue")))
    tagged = _with_dim(per_customer, star.dim_customers, "customer_key", ["customer_id"])
    return tagged.select("customer_key", "customer_id", "first_order_date", "last_order_date",
                         "order_count", "quantity", "revenue")


def _scores(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Quintile score 1 + floor(5 * (i - 1) / n) from the row's position i in ``order``."""
    ranked = dense_sequence(df, order, "_pos", size_name="_n")
    score = (F.lit(1) + F.floor(F.lit(5) * (F.col("_pos") - 1) / F.col("_n"))).cast("int")
    return ranked.withColumn(name, score).drop("_pos", "_n")


def rfm_segments(star: Star, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 is best) per buying customer."""
    per_customer = (_customer_rows(star.fact_sales).groupBy("customer_key")
                    .agg(F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
                         F.count_distinct("order_number").alias("frequency"),
                         _sum0("sales_amount").alias("monetary")))
    key = F.col("customer_key").asc()
    scored = _scores(per_customer, [F.col("recency_days").desc(), key], "r_score")
    scored = _scores(scored, [F.col("frequency").asc(), key], "f_score")
    scored = _scores(scored, [F.col("monetary").asc(), key], "m_score")
    return scored.select("customer_key", F.col("recency_days").cast("int"), "frequency",
                         "monetary", "r_score", "f_score", "m_score")


def _first_orders(fact: DataFrame) -> DataFrame:
    return (_customer_rows(fact).groupBy("customer_key")
            .agg(F.min("order_date").alias("first_order"),
                 F.count_distinct("order_number").alias("orders")))


def cohort_retention(star: Star) -> DataFrame:
    """Share of each first-order-month cohort active k months later."""
    rows = _customer_rows(star.fact_sales)
    active = rows.select("customer_key", month_start("order_date").alias("month")).distinct()
    cohorts = (rows.groupBy("customer_key")
               .agg(month_start(F.min("order_date")).alias("cohort_month"))
               .select(F.col("customer_key").alias("_ck"), "cohort_month"))
    joined = active.join(cohorts, F.col("customer_key") == F.col("_ck"))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (joined.groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohorts.groupBy(F.col("cohort_month").alias("_cm")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(F.broadcast(sizes), F.col("cohort_month") == F.col("_cm")).drop("_cm")
    return out.select("cohort_month", "month_offset", "cohort_size", "active_customers",
                      _share(F.col("active_customers"), F.col("cohort_size")).alias("retention"))


def new_customers_by_month(star: Star) -> DataFrame:
    """Customers placing their first order in each month, with the running total."""
    firsts = _first_orders(star.fact_sales)
    monthly = firsts.groupBy(month_start("first_order").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"))
    running = F.sum("new_customers").over(Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0))
    return monthly.withColumn("cumulative_customers", running.cast("long"))


def repeat_purchase_rate(star: Star) -> DataFrame:
    """Share of customers with two or more orders, by the year of their first order."""
    firsts = _first_orders(star.fact_sales)
    out = (firsts.groupBy(F.year("first_order").alias("first_order_year"))
           .agg(F.count(F.lit(1)).alias("customers"),
                F.count_if(F.col("orders") >= 2).alias("repeat_customers")))
    return out.select(F.col("first_order_year").cast("int"), "customers", "repeat_customers",
                      _share(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate"))


def customer_pareto(star: Star, top_share: float = 0.2) -> DataFrame:
    """Revenue share of the top ``top_share`` of customers by revenue."""
    per_customer = (star.fact_sales.where(F.col("customer_key").isNotNull())
                    .groupBy("customer_key").agg(_sum0("sales_amount").alias("revenue")))
    ranked = dense_sequence(per_customer, [F.col("revenue").desc(), F.col("customer_key").asc()],
                            "_pos", size_name="_n")
    top_n = F.ceil(F.lit(top_share) * F.col("_n"))
    out = ranked.agg(F.count(F.lit(1)).alias("customers"),
                     F.max(top_n).cast("long").alias("top_customers"),
                     _sum0("revenue").alias("total_revenue"),
                     F.coalesce(F.sum(F.when(F.col("_pos") <= top_n, F.col("revenue"))), F.lit(0))
                     .cast("long").alias("top_revenue"))
    out = out.withColumn("top_customers", F.coalesce("top_customers", F.lit(0)).cast("long"))
    return out.withColumn("top_share", _share(F.col("top_revenue"), F.col("total_revenue")))


def inactive_customers(star: Star) -> DataFrame:
    """Dimension customers with no fact row."""
    buyers = star.fact_sales.where(F.col("customer_key").isNotNull()).select(
        F.col("customer_key").alias("_buyer")).distinct()
    left = star.dim_customers.select("customer_key", "customer_id", "customer_number", "create_date")
    return keyed_join(left, buyers, "customer_key", "_buyer", "left_anti")


def order_totals(star: Star) -> DataFrame:
    """One row per order number: lines, units, amount and earliest order date."""
    return (star.fact_sales.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("line_count"), _sum0("quantity").alias("quantity"),
                 _sum0("sales_amount").alias("total_sales"), F.min("order_date").alias("order_date")))


def source_coverage(silver: dict[str, DataFrame]) -> DataFrame:
    """Cleaned customers counted by whether each ERP extract knows their number."""
    cust = silver["crm_cust_info"].select("cst_key")
    demo = silver["erp_cust_az12"].select(F.col("cid").alias("_d")).distinct()
    loc = silver["erp_loc_a101"].select(F.col("cid").alias("_l")).distinct()
    flagged = keyed_join(keyed_join(cust, demo, "cst_key", "_d", "left"), loc, "cst_key", "_l", "left")
    return (flagged.groupBy(F.col("_d").isNotNull().alias("in_demographics"),
                            F.col("_l").isNotNull().alias("in_locations"))
            .agg(F.count(F.lit(1)).alias("customers")))


# --------------------------------------------------- reference SQL (DuckDB)
# Over the bronze tables registered under their source names, with silver and
# gold built by the CTEs of the silver and gold modules; as-of date 2026-01-01.


MONTHLY_SALES_SQL = ("""
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT order_number) AS order_count,
       count(*) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

SALES_BY_CATEGORY_SQL = ("""
SELECT category, subcategory, count(*) AS line_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(sales_amount), 0) AS DOUBLE)
         / nullif(CAST(sum(coalesce(sum(sales_amount), 0)) OVER () AS DOUBLE), 0) AS revenue_share
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY category, subcategory
""")

SALES_BY_COUNTRY_SQL = ("""
SELECT country, count(DISTINCT order_number) AS order_count,
       count(DISTINCT f.customer_key) AS customer_count,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY country
""")

TOP_PRODUCTS_BY_CATEGORY_SQL = ("""
SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_number, product_name, revenue
FROM (SELECT p.category, r.product_key, p.product_number, p.product_name, r.revenue,
             row_number() OVER (PARTITION BY p.category ORDER BY r.revenue DESC, r.product_key) AS rank
      FROM (SELECT product_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
            FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) r
      JOIN dim_products p ON r.product_key = p.product_key) t
WHERE rank <= 5
""")

CUSTOMER_SALES_SUMMARY_SQL = ("""
SELECT f.customer_key, c.customer_id, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(DISTINCT order_number) AS order_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.customer_id
""")

RFM_SEGMENTS_SQL = ("""
WITH per AS (
  SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_number) AS frequency,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_key)
SELECT customer_key, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_key) - 1)
       / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_key) - 1)
       / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_key) - 1)
       / count(*) OVER ()) AS INTEGER) AS m_score
FROM per
""")

_COUNTED = "fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL"

COHORT_RETENTION_SQL = (f"""
WITH firsts AS (SELECT customer_key, date_trunc('month', min(order_date))::DATE AS cohort_month
             FROM {_COUNTED} GROUP BY customer_key),
active AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month
           FROM {_COUNTED}),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month)
            AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active_customers,
       count(*) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM active a JOIN firsts f USING (customer_key) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 3
""")

ORDER_TOTALS_SQL = ("""
SELECT order_number, count(*) AS line_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales, min(order_date) AS order_date
FROM fact_sales GROUP BY order_number
""")

PRODUCT_PAIRS_SQL = ("""
WITH baskets AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM silver_sales
              WHERE sls_prd_key IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS order_count,
       count(*) / CAST((SELECT count(DISTINCT sls_ord_num) FROM silver_sales) AS DOUBLE) AS support
FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p
GROUP BY 1, 2 HAVING count(*) >= 10
""")

SHIPPING_PERFORMANCE_SQL = ("""
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS shipped_lines,
       avg(shippin_date - order_date) AS avg_ship_days,
       CAST(max(shippin_date - order_date) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE due_date IS NOT NULL AND shippin_date > due_date) AS late_lines,
       count(*) FILTER (WHERE due_date IS NOT NULL AND shippin_date > due_date)
         / CAST(count(*) AS DOUBLE) AS late_share
FROM fact_sales WHERE order_date IS NOT NULL AND shippin_date IS NOT NULL GROUP BY 1
""")

REVENUE_BY_AGE_BAND_SQL = ("""
WITH aged AS (
  SELECT f.*, c.birthdate,
         2026 - year(c.birthdate)
           - CASE WHEN month(c.birthdate) < 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) <= 1)
                  THEN 0 ELSE 1 END AS age
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key)
SELECT CASE WHEN customer_key IS NULL OR birthdate IS NULL THEN 'unknown'
            WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(DISTINCT customer_key) AS customer_count, count(*) AS line_count,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM aged GROUP BY 1
""")

SALES_BY_GENDER_MARITAL_SQL = ("""
SELECT c.gender, c.marital_status, count(DISTINCT f.customer_key) AS customer_count,
       count(*) AS line_count, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2
""")

CUMULATIVE_REVENUE_BY_YEAR_SQL = ("""
WITH m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
               CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
        FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT m.year, m.month, m.revenue,
       CAST(sum(m.revenue) OVER (PARTITION BY m.year ORDER BY m.month) AS BIGINT) AS ytd_revenue,
       p.revenue AS prior_year_revenue,
       (m.revenue - p.revenue) / CAST(nullif(p.revenue, 0) AS DOUBLE) AS yoy_growth
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
""")

PRODUCT_LINE_MIX_SQL = ("""
WITH y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, p.product_line,
               CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
        FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
        WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, product_line, revenue,
       revenue / CAST(nullif(sum(revenue) OVER (PARTITION BY year), 0) AS DOUBLE) AS revenue_share
FROM y
""")

PRODUCT_COST_HISTORY_SQL = """
SELECT prd_id, substring(prd_key, 7) AS prd_key,
       CAST(row_number() OVER w AS INTEGER) AS version_number,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER w AS DATE) - 1 AS prd_end_dt,
       coalesce(prd_cost, 0) AS prd_cost,
       lag(coalesce(prd_cost, 0)) OVER w AS previous_cost,
       coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS cost_change
FROM crm_prd_info
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id)
"""

NEW_CUSTOMERS_BY_MONTH_SQL = (f"""
WITH firsts AS (SELECT customer_key, date_trunc('month', min(order_date))::DATE AS month
             FROM {_COUNTED} GROUP BY customer_key)
SELECT month, count(*) AS new_customers,
       CAST(sum(count(*)) OVER (ORDER BY month) AS BIGINT) AS cumulative_customers
FROM firsts GROUP BY month
""")

INACTIVE_CUSTOMERS_SQL = ("""
SELECT customer_key, customer_id, customer_number, create_date FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = c.customer_key)
""")

UNSOLD_PRODUCTS_SQL = ("""
SELECT product_key, product_number, product_name, category, start_date FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_key = p.product_key)
""")

SALES_AT_VERSION_COST_SQL = ("""
WITH matched AS (
  SELECT s.*, p.prd_id, p.prd_cost AS unit_cost,
         row_number() OVER (PARTITION BY s.rid ORDER BY p.prd_start_dt DESC, p.prd_id DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM silver_sales) s
  LEFT JOIN silver_products p
    ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt)
SELECT sls_ord_num, sls_prd_key, sls_order_dt, prd_id, sls_quantity, sls_sales, unit_cost,
       CAST(sls_sales AS BIGINT) - CAST(sls_quantity AS BIGINT) * CAST(unit_cost AS BIGINT) AS margin
FROM matched WHERE rn = 1
""")

ROLLING_DAILY_REVENUE_SQL = ("""
WITH d AS (SELECT order_date, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
        FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING
                               AND CURRENT ROW) AS BIGINT) AS revenue_7d,
       CAST(sum(revenue) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING
                               AND CURRENT ROW) AS BIGINT) AS revenue_28d
FROM d
""")

REPEAT_PURCHASE_RATE_SQL = (f"""
WITH firsts AS (SELECT customer_key, CAST(year(min(order_date)) AS INTEGER) AS first_order_year,
                    count(DISTINCT order_number) AS orders
             FROM {_COUNTED} GROUP BY customer_key)
SELECT first_order_year, count(*) AS customers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       count(*) FILTER (WHERE orders >= 2) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM firsts GROUP BY first_order_year
""")

CUSTOMER_PARETO_SQL = ("""
WITH per AS (SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
          FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_key) AS pos,
                  count(*) OVER () AS n FROM per)
SELECT count(*) AS customers, CAST(coalesce(max(ceil(0.2 * n)), 0) AS BIGINT) AS top_customers,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS total_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE pos <= ceil(0.2 * n)), 0) AS BIGINT) AS top_revenue,
       coalesce(sum(revenue) FILTER (WHERE pos <= ceil(0.2 * n)), 0)
         / CAST(nullif(sum(revenue), 0) AS DOUBLE) AS top_share
FROM ranked
""")

SOURCE_COVERAGE_SQL = ("""
SELECT c.cst_key IN (SELECT cid FROM silver_demographics WHERE cid IS NOT NULL) AS in_demographics,
       c.cst_key IN (SELECT cid FROM silver_locations WHERE cid IS NOT NULL) AS in_locations,
       count(*) AS customers
FROM silver_customers c GROUP BY 1, 2
""")

TOP_SELLING_PRODUCTS_SQL = ("""
WITH per AS (SELECT sls_prd_key, count(*) AS line_count,
                 CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units
          FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY sls_prd_key)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, sls_prd_key) AS INTEGER) AS rank,
       sls_prd_key, line_count, units,
       line_count / CAST((SELECT count(*) FROM silver_sales) AS DOUBLE) AS line_share
FROM per ORDER BY line_count DESC, sls_prd_key LIMIT 20
""")
