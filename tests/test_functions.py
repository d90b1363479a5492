import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import columns as C
from ledgerflow.functions import dates as D
from ledgerflow.sources.schemas import FACT_OVERVIEW
from ledgerflow.sources.shards import read_shard_folders


def test_name_normalisation(spark):
    df = spark.createDataFrame([("Driver-Age",), ("vehicle.make",), ("Vehicle Make",), (None,)], "n string")
    assert [r[0] for r in df.select(C.normalize_name("n")).collect()] == ["driver__age", "vehicle_make", "vehicle_make", None]


def test_change_time_parsing(spark):
    df = spark.createDataFrame(
        [("2024-01-02 03:04:05.123",), ("2024-01-02T03:04:05Z",), ("2024-01-02 03:04:05",), ("2024-01-02",),
         ("0000-00-00 00:00:00",), ("n/a",), ("",), (None,), (" 2024-01-02 03:04:05",)],
        "t string",
    )
    got = [r[0] for r in df.select(C.parse_change_time("t")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5, 123000), dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5),
                   None, None, None, None, None, None]


def test_epoch_millis(spark):
    df = spark.createDataFrame([("1704153600123",), (" 0 ",), ("1.5",), ("x",), (None,)], "m string")
    got = [r[0] for r in df.select(C.epoch_millis_to_timestamp("m")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 0, 0, 0, 123000), dt.datetime(1970, 1, 1), None, None, None]


def test_date_helpers(spark):
    assert D.days_between(dt.date(2024, 1, 3), dt.date(2024, 1, 1)) == []
    assert D.month_end(dt.date(2024, 2, 10)) == dt.date(2024, 2, 29)
    assert [r.day for r in D.date_spine(spark, dt.date(2024, 1, 30), dt.date(2024, 2, 1)).collect()] == [
        dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
    assert D.date_spine(spark, dt.date(2024, 2, 1), dt.date(2024, 1, 1)).count() == 0
    bounds = spark.createDataFrame([(dt.date(2024, 1, 20), dt.date(2024, 3, 2)), (dt.date(2024, 3, 2), dt.date(2024, 1, 20))], "a date, b date")
    months = [(r.month_start, r.month_end) for r in D.month_spine(bounds, "a", "b").collect()]
    assert months == [(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                      (dt.date(2024, 3, 1), dt.date(2024, 3, 31))]
    row = spark.range(1).select(
        D.date_serial(F.lit(dt.date(1899, 12, 31))).alias("s"), D.date_from_serial(F.lit(45292)).alias("d"),
        D.date_from_yyyymmdd(F.lit(20240229)).alias("y"), D.date_from_yyyymmdd(F.lit("2024-02-29")).alias("bad"),
        D.truncate_period(F.lit(dt.datetime(2024, 1, 3, 10)), "week").alias("w"),
    ).first()
    assert (row.s, row.d, row.y, row.bad, row.w) == (1, dt.date(2024, 1, 1), dt.date(2024, 2, 29), None, dt.date(2024, 1, 1))


def test_shard_folders_skip_missing_days(spark, tmp_path):
    root = str(tmp_path)
    data = [f for f in FACT_OVERVIEW.fields if f.name != "shard_date"]
    for day, site in [("20240209", 1), ("20240211", 2), ("20240301", 3)]:
        spark.range(1).select(
            *[(F.lit(site) if f.name == "site_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in data]
        ).write.parquet(f"{root}/fact_overview_{day}")
    months = D.months_between(dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    got = read_shard_folders(spark, root, "fact_overview", months, FACT_OVERVIEW)
    assert sorted((r.shard_date, r.site_id) for r in got.collect()) == [(dt.date(2024, 2, 9), 1), (dt.date(2024, 2, 11), 2)]
    assert read_shard_folders(spark, root, "fact_overview", D.months_between(dt.date(2024, 5, 1), dt.date(2024, 5, 2)), FACT_OVERVIEW) is None


@pytest.mark.parametrize("change", [lambda df: df.drop("bets_eur"), lambda df: df.withColumn("bets_eur", F.lit("text"))])
def test_faulty_shards_raise(spark, tmp_path, change):
    data = [f for f in FACT_OVERVIEW.fields if f.name != "shard_date"]
    rows = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in data])
    rows.write.parquet(f"{tmp_path}/fact_overview_20240209")
    change(rows).write.parquet(f"{tmp_path}/fact_overview_20240210")
    with pytest.raises(ValueError, match="bets_eur"):
        read_shard_folders(spark, str(tmp_path), "fact_overview", D.months_between(dt.date(2024, 2, 1), dt.date(2024, 2, 29)), FACT_OVERVIEW)


def test_split_zip_string_agg_and_date_keys(spark):
    df = spark.createDataFrame([(" stg_orbit, stg_lumen", "1 ,3, 4")], "schemas string, setups string")
    pairs = [tuple(r) for r in C.split_zip(df, "schemas", "setups", ("schema", "setup")).collect()]
    assert pairs == [("stg_orbit", "1"), ("stg_lumen", "3"), (None, "4")]
    g = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None)], "k int, v string")
    got = {r.k: (r.plain, r.dist) for r in g.groupBy("k").agg(C.string_agg("v", ",").alias("plain"), C.string_agg("v", "", True).alias("dist")).collect()}
    assert got == {1: ("a,b,b", "ab"), 2: ("", "")}
    row = spark.range(1).select(*D.date_keys(F.lit(dt.date(2024, 3, 5))), *D.month_bounds(F.lit(dt.date(2024, 2, 10)))).first()
    assert tuple(row)[:6] == (2024, 3, 5, "20240305", "202403", "2024-03-05")
    assert tuple(row)[6:] == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
