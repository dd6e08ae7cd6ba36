"""Filled prices and reports stored as mergeable parts."""

import datetime as dt

from mixcredit.operators.prices import fill_prices
from mixcredit.operators.standardize import revenue_lookup
from mixcredit.sources.tables import Tables


def test_prices_come_from_the_nearest_known_week(spark):
    # Made-up prices: week 2 has two values, week 3 none, week 5 is of another season.
    nan = float("nan")
    revenue = spark.createDataFrame(
        [("m", None, "N", "Q1", "2020-01-13", 1.0, nan, 5.0), ("m", None, "N", "Q1", "2020-01-20", 2.0, None, 6.0),
         ("m", None, "N", "Q1", "2020-01-20", 3.0, None, 6.0), ("m", None, "N", "Q2", "2020-02-10", 4.0, 9.0, nan),
         ("m", None, "N", "Q1", "never", 7.0, 7.0, 7.0), ("m", "c", "N", "Q1", "2020-01-13", 8.0, 8.0, 8.0)],
        "model_id string, channel string, Geogname string, season string, week string, sold_price double, net_price double, bumpup_factor double")
    weeks = [dt.date(2020, 1, 6), dt.date(2020, 1, 20), dt.date(2020, 2, 17)]
    rows = [("m", None, "N", w, "Sales Unit", None, nan, None) for w in weeks]
    rows += [("m", None, "N", weeks[0], "Traffic", None, nan, 2.0), ("m", None, "S", weeks[0], "Sales Unit", None, 3.0, nan)]
    table = spark.createDataFrame(rows, "model_id string, channel string, Geogname string, week date, product string, sold_price double, net_price double, bumpup_factor double")
    got = fill_prices(table, revenue_lookup(revenue))
    assert got.columns == table.columns
    found = {(r["Geogname"], r["product"], r["week"]): (r["sold_price"], str(r["net_price"]), r["bumpup_factor"]) for r in got.collect()}
    assert found == {
        ("N", "Sales Unit", weeks[0]): (1.0, "9.0", 5.0), ("N", "Sales Unit", weeks[1]): (1.0, "9.0", 6.0),
        ("N", "Sales Unit", weeks[2]): (4.0, "9.0", 6.0), ("N", "Traffic", weeks[0]): (None, "nan", 2.0),
        ("S", "Sales Unit", weeks[0]): (None, "3.0", None),
    }
