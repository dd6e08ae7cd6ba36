"""One hand-checked cell: a sales product, its traffic product and a total row.

All rows are made up for the tests. Drivers are shown per row; the variable
map gives each driver its role. Expected values follow from the formulas of
redistribution worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

DRIVERS = ["_Actual", "_FinlFit", "resid", "intercept", "weather", "tv", "search",
           "visits", "junk", "orphan", "tv_CUR", "tv_PRV_1", "blank"]

SALES = {"_Actual": 100.0, "_FinlFit": 96.0, "resid": 4.0, "intercept": 40.0, "weather": 6.0,
         "tv": 10.0, "search": 0.0, "visits": 40.0, "junk": 1.0, "orphan": 1.0,
         "tv_CUR": 1.0, "tv_PRV_1": 1.0, "blank": None}
TRAFFIC = {"_Actual": 1000.0, "_FinlFit": 950.0, "resid": 50.0, "intercept": 500.0, "weather": 75.0,
           "tv": 250.0, "search": 125.0, "visits": None, "junk": 1.0, "orphan": 1.0,
           "tv_CUR": 1.0, "tv_PRV_1": 1.0, "blank": None}

# var, var_map, var_key, group4 (group2 and group3 repeat var_map).
VARIABLES = [
    ("_Actual", "Actual", None, "Fit"),
    ("_FinlFit", "Predict", None, "Fit"),
    ("resid", "Residual", None, "Fit"),
    ("intercept", "Intercept", None, "Base"),
    ("weather", "Temperature", None, "Base"),
    ("tv", "TV", "k_tv", "Media"),
    ("search", "Search", "k_search", "Media"),
    ("visits", "Traffic", None, "Base"),
    ("junk", "Exclude", None, "Base"),
    ("tv_CUR", "TV", "k_tv", "Media"),
    ("tv_PRV_1", "TV", "k_tv", "Media"),
    ("blank", "TV", "k_tv", "Media"),
]

EXPORTED = dt.datetime(2023, 1, 1, 12, 0, 0)
MODEL = "m1"
PATH = "/landing/decomp/2023Q1/m1/decomp.xlsx"

DECOMP_SCHEMA = (
    "model_id string, source_path string, exported_at timestamp, IPweight double, prodkey bigint, "
    "Prodname string, Prodlvl string, geogkey bigint, Geogname string, Geoglvl string, "
    "BRAND string, week string, " + ", ".join(f"`{d}` double" for d in DRIVERS)
)


def decomp_rows(sales=True, traffic=True, total=True, sales_over=None, traffic_over=None,
                traffic_brand="Acme"):
    s = dict(SALES, **(sales_over or {}))
    t = dict(TRAFFIC, **(traffic_over or {}))
    rows = []

    def row(prodkey, prodname, geogkey, geogname, values, brand="Acme"):
        return (MODEL, PATH, EXPORTED, 1.0, prodkey, prodname, "Total", geogkey, geogname,
                "Region", brand, "1/6/2020", *[values[d] for d in DRIVERS])

    if sales:
        rows.append(row(1, "Acme Sales", 1, "North", s))
    if traffic:
        rows.append(row(2, "Acme Traffic", 1, "North", t, traffic_brand))
    if total:
        rows.append(row(1, "Acme Sales", 99, "TOTGC", s))
    return rows


def frames(spark: SparkSession, revenue=True, **kw):
    decomp = spark.createDataFrame(decomp_rows(**kw), DECOMP_SCHEMA)
    variable_map = spark.createDataFrame(
        [(MODEL, v, m, k, m, m, g) for v, m, k, g in VARIABLES],
        "model_id string, var string, var_map string, var_key string, group2 string, group3 string, group4 string",
    )
    product_map = spark.createDataFrame(
        [(MODEL, 1, "North", "chn1", "Sales Unit"), (MODEL, 2, "North", "chn1", "Traffic")],
        "model_id string, prodkey bigint, Geogname string, channel string, product string",
    )
    calendar = spark.createDataFrame(
        [("2020-01-06", "Q1", 2020, "MAT2020")], "week string, season string, year int, mat string"
    )
    rev_rows = [(MODEL, "chn1", "North", "Q1", "2020-01-06", 10.0, 8.0, 2.0)] if revenue else []
    revenue_df = spark.createDataFrame(
        rev_rows,
        "model_id string, channel string, Geogname string, season string, week string, "
        "sold_price double, net_price double, bumpup_factor double",
    )
    spending = spark.createDataFrame(
        [
            ("Media", "tv", "TV", "tv", "k_tv", None, None, None, "GRP", "2020-01-06", 100.0, 5.0, None, 1000.0, None, None, None),
            ("Media", "tv", "TV", "tv", "k_tv", None, None, None, "GRP", "2020-01-06", 50.0, 2.0, None, 500.0, None, None, None),
            ("Media", "search", "Search", "search", "k_search", None, None, None, "Clicks", "2020-01-06", 30.0, 60.0, 60.0, 900.0, None, None, None),
        ],
        "mkt string, variable_key string, var_map string, var_1 string, var_chn1 string, var_chn2 string, "
        "var_chn3 string, var_chn4 string, metric_name string, week string, actual_spending_rmb double, "
        "metric double, clicks double, impressions double, engagement double, pr_value_rmb double, views double",
    )
    return dict(decomp=decomp, variable_map=variable_map, product_map=product_map,
                calendar=calendar, revenue=revenue_df, spending=spending)
