"""Standard names, revenue by place, and overdue customers."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same, duck

from churnlens.operators import names as NM
from churnlens.operators import revenue, rhythm
from churnlens.plans import jobs
from churnlens.sources import tables

UTC = dt.timezone.utc


def named(spark, column: str, values: list[str | None]) -> dict:
    counts = NM.value_counts(spark.createDataFrame([(v,) for v in values], f"{column} string"), [column])
    return {r["value"]: (r["standard_name"], r["rows"]) for r in NM.standard_names(counts, NM.spelling_names(counts)).collect()}


def test_spellings_of_a_name_share_its_most_frequent_one(spark):
    values = ["Home & Garden"] * 2 + ["HOME & GARDEN", "Home ＆ Garden>Tools", " home & garden "]
    values += ["Beauté", "beaute", "BEAUTÉ", "Beauty", ">only a suffix", " ", "", None]
    got = named(spark, "category", values)
    assert {got[v][0] for v in values[:5]} == {"Home & Garden"}
    assert got["Home & Garden"][1] == 2
    # Equally frequent: the first by code point.
    assert {got[v][0] for v in values[5:8]} == {"BEAUTÉ"}
    assert got["Beauty"][0] == "Beauty"
    assert [got[v][0] for v in values[9:12]] == [None] * 3
    assert None not in got


def test_suffixes_belong_to_their_column(spark):
    assert named(spark, "acquisition_channel", ["Email", "email?utm_source=a", "Email>x"]) == {
        "Email": ("Email", 1), "email?utm_source=a": ("Email", 1), "Email>x": ("Email>x", 1)
    }
    assert named(spark, "region", ["West?", "West"]) == {"West?": ("West?", 1), "West": ("West", 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duck(path)
    names = jobs.standard_names(spark, path).toPandas()
    for column, table in [("region", "customer_profiles"), ("category", "purchases")]:
        rows = con.sql(f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1").fetchall()
        own = names[names["column_name"] == column]
        assert dict(zip(own["value"], own["rows"])) == dict(rows)
    again = dict(zip(zip(names["column_name"], names["value"]), names["standard_name"]))
    assert all(again[c, n] == n for (c, _), n in again.items() if n is not None and (c, n) in again)
    written = tables.current(spark, jobs.home(spark, path), "customers_standard")
    assert written.count() == con.sql("SELECT count(DISTINCT customer_id) FROM customer_profiles").fetchall()[0][0]
    con.register("names", names)
    assert_same(jobs.regional_revenue_by_month(spark, path), con, revenue.REGIONAL_REVENUE_SQL)
    assert_same(jobs.overdue_customers(spark, path), con, rhythm.OVERDUE_CUSTOMERS_SQL, ordered=True)


def test_a_move_leaves_earlier_purchases_in_the_old_region(spark):
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2025, 3, day, hour, tzinfo=UTC)

    profiles = spark.createDataFrame(
        [(1, "North", "Email", at(10, 1)), (1, None, "Email", at(20, 8)), (1, "South", "Email", at(20, 23)), (1, "South", "Email", at(20, 23))],
        "customer_id long, region string, acquisition_channel string, updated_at timestamp",
    )
    days = [(c, dt.date(2025, 3, d)) for c, d in [(1, 1), (1, 10), (1, 19), (1, 20), (1, 30), (2, 5)]]
    got = revenue.with_profile_in_force(spark.createDataFrame(days, "customer_id long, day date"), profiles).collect()
    assert {r["day"].day: r["region"] for r in got} == {1: "North", 10: "North", 19: "North", 20: "South", 30: "South"}
    assert len(got) == 5
