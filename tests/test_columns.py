"""Column functions on hand-built values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from kwhouse import functions as K


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_first_or_scalar_and_to_id(spark):
    values = ["[7,8]", "7", "7.0", "[]", "x", None, "1.9", "-1.9", "0", "99999999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["i"] for r in df.select(K.to_id(K.first_or_scalar("v")).alias("i")).collect()]
    assert got == [7, 7, 7, None, None, None, 1, -1, 0, None]
    firsts = [r["f"] for r in df.select(K.first_or_scalar("v").alias("f")).collect()]
    assert firsts[:4] == ["7", "7", "7.0", None]


def test_pick_translation(spark):
    ddl = "items array<struct<locale:string,translation:string>>, country string"
    rows = [
        ([("en", "Garage"), ("PT", "Garagem")], "PT"),
        ([("en", "Garage"), ("pt", "Garagem")], "PT"),
        ([], "PT"),
        (None, "PT"),
        ([("en", "Garage"), ("PT", None)], "PT"),
        ([("en", "Garage")], None),
    ]
    df = spark.createDataFrame(rows, ddl)
    got = [r["t"] for r in df.select(K.pick_translation("items", "country").alias("t")).collect()]
    assert got == ["Garagem", "Garage", None, None, None, "Garage"]


def test_socket_and_sub_session_keys(spark):
    df = spark.createDataFrame([("CP-1", "2", 7, 1), ("CP-1", None, 7, 100), (None, None, 7, 9)], "n string, r string, id long, k long")
    got = df.select(K.socket_key("n", "r").alias("s"), K.sub_session_key("id", "k").alias("u")).collect()
    assert [(r["s"], r["u"]) for r in got] == [("CP-1_2", "7_01"), ("CP-1_None", "7_100"), ("None_None", "7_09")]


def test_clocks(spark):
    inst = one(spark, K.parse_instant("v"), "2024-03-01T22:00:00+01:00")
    assert inst == dt.datetime(2024, 3, 1, 21, 0)
    wall = one(spark, K.wall_clock("v"), "2024-01-01T23:30:00-02:00")
    assert wall == dt.datetime(2024, 1, 1, 23, 30)
    for bad in ["", "n/a", "2024-13-45T25:61:00Z", "0000-00-00 00:00:00", None]:
        assert one(spark, K.parse_instant("v"), bad) is None
        assert one(spark, K.wall_clock("v"), bad) is None


def test_wall_clock_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        wall = one(spark, K.wall_clock("v"), "2024-01-01T23:30:00Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert wall == dt.datetime(2024, 1, 1, 23, 30)


def test_duration_and_rounding(spark):
    df = spark.createDataFrame(
        [("2024-03-01T10:00:00Z", "2024-03-01T10:01:30Z"), ("2024-03-01T10:00:00Z", None), ("2024-03-01T10:00:00Z", "2024-03-01T09:30:00Z")],
        "a string, b string",
    )
    a, b = K.parse_instant("a"), K.parse_instant("b")
    got = df.select(K.duration(a, b, "seconds").alias("s"), K.duration(a, b, "minutes").alias("m")).collect()
    assert [(r["s"], r["m"]) for r in got] == [(90.0, 1.5), (None, None), (-1800.0, -30.0)]
    micros = spark.createDataFrame([(10_000_000,), (7_500_000,), (8_100_000,), (-7_500_000,)], "v long")
    assert [r["m"] for r in micros.select(K.round_minutes("v").alias("m")).collect()] == [0.17, 0.12, 0.14, -0.12]


def test_long_wall_clock_spans_are_exact(spark):
    ends = spark.sql("SELECT timestamp_ntz'0001-01-01 00:00:00' AS a, timestamp_ntz'9999-12-31 23:59:59.999999' AS b")
    spans = [K.elapsed_wall_micros("a", "b"), K.elapsed_wall_micros("b", "a"), K.round_minutes(K.elapsed_wall_micros("b", "a"))]
    assert tuple(ends.select(*spans).first()) == (315537897599999999, -315537897599999999, -5258964960.0)


def test_blank_to_boolean_and_nan(spark):
    df = spark.createDataFrame([("true",), ("False",), ("",), (None,), ("yes",)], "v string")
    assert [r["b"] for r in df.select(K.blank_to_boolean("v").alias("b")).collect()] == [True, False, None, None, None]
    nums = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "v double")
    assert [r["x"] for r in nums.select(K.nan_to_null("v").alias("x")).collect()] == [None, 1.5, None]


def test_strip_control_chars_keeps_letters(spark):
    # made-up names with control characters, for the test only
    value = "João\x07 Łuk\x85asz\tA\nB\rC\x7f"
    assert one(spark, K.strip_control_chars("v"), value) == "João Łukasz\tA\nB\rC"


def test_fold_case_and_kilo(spark):
    df = spark.createDataFrame([("ac", "Available", 22000.0), (None, " OCCUPIED", float("nan"))], "t string, s string, w double")
    got = df.select(K.fold_case("t", upper=True).alias("t"), K.fold_case("s").alias("s"), K.to_kilo("w").alias("k")).collect()
    assert (got[0]["t"], got[0]["s"], got[0]["k"]) == ("AC", "available", 22.0)
    assert got[1]["t"] is None and got[1]["s"] == " occupied"


def test_allocate_energy(spark):
    df = spark.createDataFrame([(4.0, 30.0, 1), (None, 30.0, 1), (None, 30.0, 2), (None, None, 1)], "m double, t double, n long")
    got = [r["e"] for r in df.select(K.allocate_energy("m", "t", "n").alias("e")).collect()]
    assert got == [4.0, 30.0, 0.0, None]


def test_wall_clocks_ignore_the_session_time_zone(spark):
    from kwhouse.functions import columns as C
    from kwhouse.operators.intervals import split_by_day

    # the clocks of Warsaw skip from 02:00 to 03:00 on this day
    rows = spark.createDataFrame([(1, "2024-03-31T02:30:00+02:00", "2024-04-01T01:15:00+02:00")], "session_id long, a string, b string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "Europe/Warsaw"):
            spark.conf.set("spark.sql.session.timeZone", name)
            walls = rows.select("session_id", C.wall_clock("a").alias("a"), C.wall_clock("b").alias("b"))
            days = split_by_day(walls, "a", "b").withColumn("hour", C.hour_label("a")).withColumn("day", C.day_label("a"))
            found.append([tuple(r) for r in days.select("n", "total_duration_min", "hour", "day").orderBy("n").collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] == [(1, 1290.0, "02:00", "2024-03-31"), (2, 75.0, "02:00", "2024-03-31")]
