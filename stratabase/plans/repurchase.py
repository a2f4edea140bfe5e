"""How likely each past buyer is to order again in the next months.

What is known about a customer on a given day is compared with whether they
ordered in the months after it. Several such days, each one period before the
next, make up the history that a logistic regression learns from. All of them
lie early enough for their outcome to be known when the forecast starts, so no
later order line can influence a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratabase.functions.cleanse import months_before
from stratabase.operators.joins import keyed_join

FACTS = ["orders", "recent", "idle"]


def _features() -> list[Column]:
    """The model's inputs: orders so far, orders in the last two years, and months since the last one, all damped."""
    return [F.log1p(F.col(c).cast("double")) for c in FACTS]


def _known_on(day: dt.date, until: dt.date) -> Column:
    """Facts about a customer on ``day`` from ``placed``, the dates of their orders, and whether they ordered by ``until``."""
    placed = F.col("placed")
    earlier = placed < F.lit(day)
    idle = F.floor(F.months_between(F.lit(day), F.max(F.when(earlier, placed))))
    return F.struct(F.count_if(earlier).alias("orders"),
                    F.count_if(earlier & (placed >= F.lit(months_before(day, 24)))).alias("recent"),
                    idle.alias("idle"),
                    F.max((placed >= F.lit(day)) & (placed < F.lit(until))).alias("again"))


def customer_facts(sales: DataFrame, customers: DataFrame, start: dt.date, months: int, periods: int) -> DataFrame:
    """For each customer with an order before ``start``: cst_id, the facts of that day (``now``) and of the days before it (``past``)."""
    orders = (sales.where((F.col("sls_order_dt") < F.lit(start)) & F.col("sls_cust_id").isNotNull())
              .groupBy("sls_cust_id", "sls_ord_num").agg(F.min("sls_order_dt").alias("placed")))
    days = [months_before(start, months * i) for i in range(periods + 1)]
    facts = orders.groupBy("sls_cust_id").agg(
        _known_on(start, start).alias("now"),
        F.array(*[_known_on(day, until) for until, day in zip(days, days[1:])]).alias("past"))
    known = customers.select("cst_id").where("cst_id is not null").distinct()
    return keyed_join(facts, known, "sls_cust_id", "cst_id", "inner").select("cst_id", "now", "past")


def repurchase_scores(sales: DataFrame, customers: DataFrame, start: dt.date, months: int = 6, periods: int = 4) -> DataFrame:
    """Estimated chance (``score``) of each customer (``cst_id``) to order within ``months`` from ``start`` on.

    Covers the customers who have ordered before; ``sales`` and ``customers``
    are silver tables. The model learns from the ``periods`` periods before ``start``.
    """
    facts = customer_facts(sales, customers, start, months, periods)
    # Customers with the same facts are counted together, so the fit reads a small table again and again.
    alike = (facts.select(F.explode("past").alias("p")).select("p.*").where("orders > 0")
             .groupBy(*FACTS, F.col("again").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight")))
    # One made-up customer without any orders, half of whom comes back, keeps the fit defined where history is missing.
    unknown = sales.sparkSession.createDataFrame([(0, 0, 0, label, 0.5) for label in (0.0, 1.0)], alike.schema)
    examples = alike.unionByName(unknown).select("label", "weight", *[f.alias(c) for f, c in zip(_features(), FACTS)])
    model = LogisticRegression(weightCol="weight", tol=1e-12, maxIter=200).fit(
        VectorAssembler(inputCols=FACTS, outputCol="features").transform(examples))
    logit = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients.toArray(), _features()):
        logit = logit + F.lit(float(weight)) * feature
    return facts.select("cst_id", "now.*").select("cst_id", (1 / (1 + F.exp(-logit))).alias("score"))
