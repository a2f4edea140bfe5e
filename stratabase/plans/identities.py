"""Customers registered under several ids who are probably one person.

Two customers match if their names are equal or one character apart, they
share a country, and their birthdates don't conflict. Everyone linked by a
chain of matches is one person.

Customers are never compared with each other. A cell is a name, a country and
a birthdate (or none); customers of one cell match. Names one character apart
share a shortened form, so they are found by an equi-join. A customer without
a birthdate matches everyone of that name and country; one extra node stands
for them all. So a very common name adds as many links as it has birthdates,
however many customers bear it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratabase.operators.components import connected_components
from stratabase.operators.joins import keyed_join
from stratabase.session import stored


def shortened(name: Column) -> Column:
    """The text itself and every form of it that lacks one character."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.concat(F.array(name), without))


def similar_names(names: DataFrame) -> DataFrame:
    """(country, name, other): different names of one country that one inserted, removed or replaced character makes equal.

    Each pair comes in both orders.
    """
    forms = names.select("country", "name", F.explode(shortened(F.col("name"))).alias("form")).select(
        "country", "name", F.xxhash64("country", "form").alias("form"))
    others = forms.select(F.col("country").alias("_country"), F.col("name").alias("other"), "form")
    return forms.join(others, "form").where(
        (F.col("country") == F.col("_country")) & (F.col("name") != F.col("other"))
        & F.levenshtein("name", "other", 1).between(0, 1)).select("country", "name", "other").distinct()


def _cell(name: str, date: Column) -> Column:
    """A random-looking text that stands for a name, a country and a birthdate."""
    return F.md5(F.concat_ws("|", F.length(name).cast("string"), name, date, "country").cast("binary"))


def customer_identities(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """(cst_id, person_id, person_size) of every customer whose person has at least two ids; person_id is the smallest.

    Takes the cleaned tables. All demographics and locations of a customer
    number count; customers without a first or last name match nobody.
    """
    named = customers.where("cst_firstname != '' and cst_lastname != ''").select(
        "cst_id", "cst_key", F.lower(F.concat_ws(" ", "cst_firstname", "cst_lastname")).alias("name"))
    countries = locations.where("cntry != 'n/a'").select(F.col("cid").alias("cst_key"), F.col("cntry").alias("country")).distinct()
    dates = demographics.where("bdate is not null").select(F.col("cid").alias("cst_key"), "bdate").distinct()
    date, any_date = F.coalesce(F.col("bdate").cast("string"), F.lit("none")), F.lit("any")
    places = stored(named.join(countries, "cst_key").join(dates, "cst_key", "left").select(
        "cst_id", "name", "country", "bdate", _cell("name", date).alias("cell")), "customer-cells")
    cells = places.select("name", "country", "bdate", "cell").distinct()
    names = cells.groupBy("country", "name").agg(F.bool_or(F.col("bdate").isNull()).alias("undated"))
    similar = stored(similar_names(names), "similar-names")

    # Equal birthdates under similar names.
    dated = cells.where("bdate is not null")
    same_date = dated.join(similar.where("name < other"), ["country", "name"]).select(
        "cell", _cell("other", F.col("bdate").cast("string")).alias("to")).join(dated.select(F.col("cell").alias("to")), "to")
    # A customer without a birthdate reaches every cell of its own name and of similar ones.
    undated = names.where("undated").select("country", "name")
    reached = undated.select("country", "name", F.col("name").alias("other")).unionByName(similar.join(undated, ["country", "name"]))
    from_undated = reached.select(_cell("name", F.lit("none")).alias("cell"), _cell("other", any_date).alias("to"))
    to_all = cells.join(reached.select("country", F.col("other").alias("name")).distinct(), ["country", "name"]).select(
        "cell", _cell("name", any_date).alias("to"))
    # Several cells of one customer.
    homes = places.groupBy("cst_id").agg(F.min("cell").alias("home"))
    own = places.join(homes, "cst_id").select("cell", F.col("home").alias("to"))

    links = same_date.select("cell", "to").union(from_undated).union(to_all).union(own).where("cell != to").distinct()
    people = homes.join(connected_components(stored(links, "customer-links")).withColumnRenamed("node", "home"), "home", "left").select(
        "cst_id", F.coalesce("root", "home").alias("person"))
    shared = people.groupBy(F.col("person").alias("_person")).agg(
        F.min("cst_id").alias("person_id"), F.count(F.lit(1)).alias("person_size")).where("person_size > 1")
    return keyed_join(people, shared, "person", "_person", "inner").select("cst_id", "person_id", "person_size")
