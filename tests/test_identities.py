"""Customers who are one person, against a comparison of every customer with every other."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations
from stratabase.plans.identities import customer_identities

CUSTOMERS = "cst_id long, cst_key string, cst_firstname string, cst_lastname string"


def one_apart(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def brute_force(customers, demographics, locations):
    dates, countries = defaultdict(set), defaultdict(set)
    for cid, date in demographics:
        dates[cid] |= {date} - {None}
    for cid, country in locations:
        countries[cid] |= {country} - {None, "n/a"}
    people = [(i, f"{first} {last}".lower(), countries[key], dates[key]) for i, key, first, last in customers if first and last and countries[key]]
    root = {i: i for i, *_ in people}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a, where, born), (j, b, there, date) in combinations(people, 2):
        if where & there and (not born or not date or born & date) and one_apart(a, b):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    sizes = Counter(map(find, root))
    return {(i, find(i), sizes[find(i)]) for i in root if sizes[find(i)] > 1}


def found(spark, customers, demographics, locations):
    frames = (spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(demographics, "cid string, bdate date"),
              spark.createDataFrame(locations, "cid string, cntry string"))
    return {tuple(r) for r in customer_identities(*frames).collect()}


def test_made_up_customers(spark):
    """A third of them bear one name; others differ by a letter, lack a birthdate, or have several countries or dates."""
    names = [("Ann", "Lee"), ("Ann", "Lee"), ("Ann", "Leh"), ("An", "Leh"), ("Anne", "Lee"), ("Øyvind", "Ås"), ("Øivind", "Ås"), ("Bo", "Ek"),
             ("", "Ek"), (None, "Ek"), ("Ann Lee", "X"), ("éva", "Ek"), ("éva", "Ek")]
    days = [dt.date(1980, 1, 1) + dt.timedelta(d) for d in range(12)]
    customers = [(i, f"K{i}", *names[i * 7 % len(names) if i % 3 else 0]) for i in range(1, 151)]
    demographics = [(f"K{i}", days[i * 5 % 12] if i % 11 else None) for i in range(1, 151) if i % 13] + [("K4", days[0]), ("K5", days[3])]
    locations = [(f"K{i}", ["Norway", "France", "n/a", "Chad", "Peru", "Cuba", "Fiji"][i * 3 % 7]) for i in range(1, 151)] + [("K9", "Chad"), ("K10", None)]
    got = found(spark, customers, demographics, locations)
    assert got and got == brute_force(customers, demographics, locations)
