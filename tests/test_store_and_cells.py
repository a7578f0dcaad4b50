"""The table store's commit rules and the landed-cell parsers."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.functions.cells import parse_date, parse_decimal, parse_timestamp, utf16_units_over
from tallyhouse.operators import generate
from tallyhouse.sources.tables import TableStore

from .rows import rows


def test_uncommitted_writes_are_invisible_and_not_reused(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    store.replace("t", old)
    # A write stopped before its commit record: data files, no record.
    spark.createDataFrame([(9, "z")], "k bigint, v string").write.parquet(f"{scratch}/wh/t/g=00000002/s=000000")
    assert rows(store.read("t").collect()) == rows([(1, "a"), (2, "b")])
    store.replace("t", spark.createDataFrame([(3, "c")], "k bigint, v string"))
    assert rows(store.read("t").collect()) == rows([(3, "c")])
    store.append("t", spark.createDataFrame([(4, "d")], "k bigint, v string"), meta={"last": 4})
    assert rows(store.read("t").collect()) == rows([(3, "c"), (4, "d")])
    assert store.meta("t") == {"last": 4}


def test_seeded_table_appends_after_its_seed(spark, scratch):
    spark.createDataFrame([(1, "a")], "k bigint, v string").write.parquet(f"{scratch}/seed.parquet")
    store = TableStore(spark, f"{scratch}/wh", {"t": f"{scratch}/seed.parquet"})
    store.append("t", spark.createDataFrame([(2, "b")], "k bigint, v string"))
    assert rows(store.read("t").collect()) == rows([(1, "a"), (2, "b")])


def test_cell_parsers(spark):
    df = spark.createDataFrame(
        [
            (" 71 ", "2023-02-28", "2023-02-28 23:59:59", "abc"),
            ("-3.5", "2023-02-30", "2023-02-28T23:59:59", "\U0001F600" * 26),
            ("1e400", "2021", "2023-02-28 24:00:00", None),
            ("12,50", " 2024-02-29 ", " 2024-02-29 00:00:00 ", "x" * 51),
            ("1" + "0" * 400, "2023/05/01", "03/01/2024 12:00", "é" * 50),
        ],
        "n string, d string, t string, s string",
    )
    got = df.select(
        parse_decimal(F.col("n")), parse_date(F.col("d")), parse_timestamp(F.col("t")), utf16_units_over(F.col("s"), 50)
    ).collect()
    assert [tuple(r) for r in got] == [
        (71.0, dt.date(2023, 2, 28), dt.datetime(2023, 2, 28, 23, 59, 59), False),
        (-3.5, None, None, True),
        (None, None, None, False),
        (None, dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 0, 0, 0), True),
        (None, None, None, False),
    ]


def test_cells_with_a_trailing_line_break_fail(spark):
    df = spark.createDataFrame([("1.5\n", "2024-01-02\n", "2024-01-02 03:04:05\n")], "n string, d string, t string")
    assert df.select(parse_decimal(F.col("n")), parse_date(F.col("d")), parse_timestamp(F.col("t"))).first() == (None, None, None)


def test_generators_accept_a_leap_day(spark):
    signups = generate.customers(spark, 1, 50, as_of="2024-02-29 00:00:00").agg(F.min("signup_date"), F.max("signup_date")).first()
    assert str(signups[0]) >= "2019-02-28" and str(signups[1]) <= "2024-02-29"
    assert generate.sales(spark, 1, 50, (1, 5), (1, 5), as_of="2024-02-29 00:00:00").where("timestamp is null").count() == 0
