"""Published tables, and CSV files as users bring them."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same, duck
from pyspark.sql import functions as F

from churnlens.operators import ingest as IN
from churnlens.plans import jobs
from churnlens.sources import io, schemas, tables


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_rerun_replaces_only_its_partitions(spark, tmp_path):
    home = str(tmp_path)
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id long, part string")
    old = tables.publish(first, home, "t", "part")
    new = tables.publish(spark.createDataFrame([(9, "b")], first.schema), home, "t", "part", only=["b"])
    assert _rows(new.where("part is not null")) == [(1, "a"), (2, "a"), (9, "b")] and new.count() == 4
    assert _rows(old) != _rows(new) and old.count() == 4  # readers of the old version keep it
    assert _rows(tables.current(spark, home, "t").select("id")) == [(1,), (2,), (4,), (9,)]
    gone = tables.publish(first.limit(0), home, "t", "part", only=["a"])
    assert _rows(gone.select("id")) == [(4,), (9,)]
    assert tables.publish(first.limit(0), home, "t", "part").count() == 0 == tables.current(spark, home, "t").count()
    assert len(tables.unlisted(spark, home, "t")) == 4


def test_stopped_write_is_not_seen(spark, tmp_path):
    home = str(tmp_path)
    assert tables.current(spark, home, "t") is None
    tables.publish(spark.range(3), home, "t")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        tables.publish(broken, home, "t")
    (tmp_path / "t" / "_versions" / "000000002").write_text("{}")  # a version file cut off while written
    assert tables.current(spark, home, "t").count() == 3
    assert tables.publish(spark.range(7), home, "t").count() == tables.current(spark, home, "t").count() == 7


def test_one_month_can_be_run_alone(spark, data_root):
    folder = f"{data_root}/odd"
    for _ in range(2):
        jobs.purchases_ingest(spark, folder)
    again = jobs.purchases_ingest(spark, folder, months=["2025-03"])
    assert_same(again, duck(folder), IN.PURCHASES_INGEST_SQL)
    whole = jobs.monthly_segment_history(spark, folder)
    assert _rows(jobs.monthly_segment_history(spark, folder, snapshots=[dt.date(2025, 3, 31)])) == _rows(whole)


def _write(folder, name: str, text: str) -> str:
    (folder / name).write_text(text, encoding="utf-8", newline="")
    return f"{folder}/{name}"


def test_csv_columns_are_found_by_name(spark, tmp_path):
    text = (
        "discount_used,note,amount,customer_id,transaction_date,category,transaction_id\r\n"
        '1,x,9.50,7,2025-01-02,"Home, ""big""\nGarden ",1\r\n,x,,,2025-01-03,"",2\r\n0,x,-3,8,2025-01-04,\\N,3\r\n'
    )
    back = io.read_csv(spark, _write(tmp_path, "t.csv", text), schemas.TRANSACTIONS_CSV).orderBy("transaction_id").collect()
    assert [r["category"] for r in back] == ['Home, "big"\nGarden ', "", "\\N"]
    assert [(r["customer_id"], r["discount_used"]) for r in back] == [(7, 1), (None, None), (8, 0)]
    assert [str(r["amount"]) for r in back] == ["9.50", "None", "-3.00"]


CUSTOMERS = "customer_id,signup_date,age,gender,region,acquisition_channel\n"


@pytest.mark.parametrize(
    "row,column",
    [
        ("x1,2024-01-01,30,,,", "customer_id"),
        ("1,2024,30,,,", "signup_date"),
        ("1,01/02/2024,30,,,", "signup_date"),
        ("1,2024-02-30,30,,,", "signup_date"),
        ("1,2024-01-01,30.5,,,", "age"),
        ('1,2024-01-01,"",,,', "age"),
        ("1,2024-01-01,99999999999,,,", "age"),
    ],
)
def test_csv_value_of_another_type_is_an_error(spark, tmp_path, row, column):
    path = _write(tmp_path, "people.csv", CUSTOMERS + row + "\n")
    with pytest.raises(Exception, match=rf"people\.csv: column {column}"):
        io.read_csv(spark, path, schemas.CUSTOMERS_CSV).collect()


def test_csv_amount_is_never_rounded(spark, tmp_path):
    header = ",".join(schemas.TRANSACTIONS_CSV.names)
    path = _write(tmp_path, "t.csv", f"{header}\n1,2,2025-01-01,1.005,a,0\n")
    with pytest.raises(Exception, match="column amount"):
        io.read_csv(spark, path, schemas.TRANSACTIONS_CSV).collect()


def test_csv_with_other_columns_or_fields_is_an_error(spark, tmp_path):
    renamed = _write(tmp_path, "a.csv", CUSTOMERS.replace("age", "years") + "1,2024-01-01,30,,,\n")
    with pytest.raises(ValueError, match=r"a\.csv lacks the columns age"):
        io.read_csv(spark, renamed, schemas.CUSTOMERS_CSV)
    short = _write(tmp_path, "b.csv", CUSTOMERS + "1,2024-01-01\n")
    with pytest.raises(Exception, match=r"b\.csv"):
        io.read_csv(spark, short, schemas.CUSTOMERS_CSV).collect()
    parts = tmp_path / "parts"
    parts.mkdir()
    _write(parts, "1.csv", CUSTOMERS + "1,2024-01-01,30,f,r,c\n")
    _write(parts, "2.csv", CUSTOMERS.replace("gender,region", "region,gender") + "2,2024-01-01,30,r,f,c\n")
    with pytest.raises(Exception, match=r"\.csv"):
        io.read_csv(spark, str(parts), schemas.CUSTOMERS_CSV).collect()


def test_any_text_survives_csv(spark, tmp_path):
    texts = [None, "", "\\N", " a ", 'say "x", y', "l\r\nm\rn\no", "\\", '"', "\t", "Beauté ＆", "null", "#"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    io.write_csv(df, f"{tmp_path}/x")
    back = io.read_csv(spark, f"{tmp_path}/x", df.schema)
    assert io.differing_rows(df, back).count() == 0 and dict(back.collect()) == dict(enumerate(texts))
    other = df.where("id > 0").unionByName(df.where("id = 3"))
    assert {(r["id"], r["surplus"]) for r in io.differing_rows(df, other).collect()} == {(0, 1), (3, -1)}
