"""What changes revenue, trends and demand shapes of products, and the repair of sales records."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from ledgerline.plans import retail_insight

SCHEMA = "Date string, Price double, Product_ID string, Quantity bigint, Store_ID string"


def test_effects_on_monthly_revenue(spark):
    rows = [("2024-01-05", 2.0, "A1", 10, "001"), ("2024-02-05", 3.0, "A1", 15, "001"),
            ("2024-01-06", 5.0, "B1", 2, "001"), ("2024-02-06", 7.0, "C1", 1, "001"),
            ("2024-02-06", None, "A1", 99, "001"), ("2024-03-01", 1.0, "A1", 1, "002"), ("2024-01-01", 1.0, "A1", 1, "002")]
    found = retail_insight.revenue_drivers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("001", dt.date(2024, 2, 1), Decimal(52), Decimal(30), 10.0, 15.0, -3.0)]


def test_slopes_are_least_squares_over_all_weeks(spark):
    rng = random.Random(5)
    monday = dt.date(2024, 1, 1)
    rows = [(str(monday + dt.timedelta(days=rng.randrange(70))), 1.0, rng.choice("ABC"), rng.choice([None, -3, 1, 40]), "1")
            for _ in range(120)]
    rows += [("2024-01-01", 1.0, "D", 0, "1"), ("2024-03-10", 1.0, "D", 0, "1"), ("soon", 1.0, "A", 1000, "1")]
    found = {r.Product_ID: r for r in retail_insight.trend_slopes(spark.createDataFrame(rows, SCHEMA)).collect()}
    for product in "ABC":
        weekly = np.zeros(10)
        for date, _, name, quantity, _ in rows[:-1]:
            if name == product:
                weekly[(dt.date.fromisoformat(date) - monday).days // 7] += quantity or 0
        slope = np.polyfit(range(10), weekly, 1)[0]
        assert found[product].units == weekly.sum()
        assert found[product].slope == pytest.approx(slope)
        assert found[product].relative_slope == pytest.approx(slope / weekly.mean())
    assert (found["D"].slope, found["D"].relative_slope) == (0, None)
    one_week = retail_insight.trend_slopes(spark.createDataFrame(rows[-3:-2], SCHEMA)).first()
    assert (one_week.slope, one_week.relative_slope) == (None, None)


def test_products_with_one_demand_shape_share_a_cluster(spark):
    rows = [(str(dt.date(2024, 1, 1) + dt.timedelta(weeks=w)), 1.0, f"{shape}{i}", (w + 1 if shape == "U" else 8 - w) * i, "1")
            for shape in "UD" for i in range(1, 6) for w in range(8)]
    rows.append(("2024-01-01", 1.0, "returned", -4, "1"))
    found = retail_insight.demand_clusters(spark.createDataFrame(rows, SCHEMA), k=2).collect()
    clusters = {shape: {r.cluster for r in found if r.Product_ID[0] == shape} for shape in "UD"}
    assert len(found) == 10 and len(clusters["U"]) == len(clusters["D"]) == 1 and clusters["U"] != clusters["D"]
    assert retail_insight.demand_clusters(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repair_of_sales_records(spark):
    good = ("2024-01-01", 1.1, "K12", -5, "001")
    cases = {good: (False, "K12", "001"), ("2024-01-01", 1.1, " k12 ", 5, " 7"): (True, "K12", "007")}
    for place, value in enumerate(["2024-02-30", None, "K", None, "0001"]):
        cases[good[:place] + (value,) + good[place + 1:]] = None
    cases[good[:2] + ("ı" + "12",) + good[3:]] = None
    checked = retail_insight.repaired_sales(spark.createDataFrame(list(cases), SCHEMA)).collect()
    found = {tuple(r)[:5]: r.clean and (r.clean.repaired, r.clean.Product_ID, r.clean.Store_ID) for r in checked}
    assert found == cases
