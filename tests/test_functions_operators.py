"""Scalar functions and generic operators on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.functions import (
    clean_text,
    date_key,
    day_of_week,
    days_between,
    haversine_km,
    is_weekend,
    late_flag,
    month_name,
    normalize_id,
    normalize_label,
    try_double,
    try_int,
    try_money,
    try_timestamp,
)
from emporium.operators import earliest_per_key, find_orphans, latest_per_key, upsert, upsert_columns
from emporium.operators.quantiles import exact_quantile


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_try_int(spark):
    vals = ["35", "35.0", " 2", "2.5", "-2.5", "one", "12cm", "1e3", "n/d", None, "", "99999999999999999999"]
    got = [r[0] for r in one_col(spark, vals).select(try_int("v")).collect()]
    assert got == [35, 35, 2, 3, -3, None, None, None, None, None, None, None]


def test_try_money(spark):
    vals = ["12.50", "12,50", "R$ 5", "-5.00", "12.345", "99999999999.99", None]
    got = [r[0] for r in one_col(spark, vals).select(try_money("v")).collect()]
    assert got == [Decimal("12.50"), None, None, Decimal("-5.00"), Decimal("12.35"), None, None]


def test_try_timestamp(spark):
    vals = ["2018-01-01 10:00:00", "2018-01-01T10:00:00", "2018-01-01 10:00:00.250", "01/02/2018 10:00",
            "0000-00-00 00:00:00", "2018-02-30 00:00:00", "sem resposta", "2018", None]
    got = [r[0] for r in one_col(spark, vals).select(try_timestamp("v")).collect()]
    assert got[0] == dt.datetime(2018, 1, 1, 10) and got[1] == dt.datetime(2018, 1, 1, 10)
    assert got[2] == dt.datetime(2018, 1, 1, 10, 0, 0, 250000)
    assert got[3:] == [None] * 6


def test_try_double(spark):
    got = [r[0] for r in one_col(spark, ["-23.5", "-23,5", "?", None]).select(try_double("v")).collect()]
    assert got == [-23.5, None, None, None]


def test_text_normalisation(spark):
    # made-up place names for the test, with a decomposed tilde and a tab
    vals = ["são paulo", "são paulo", "maringá", "d'oeste", "health_beauty", "  Rio\t "]
    got = [r[0] for r in one_col(spark, vals).select(clean_text("v")).collect()]
    assert got == ["SÃO PAULO", "SAO PAULO", "MARING", "DOESTE", "HEALTHBEAUTY", "RIO"]
    rows = one_col(spark, [" AbC ", "\tx "]).select(normalize_id("v"), normalize_label("v")).collect()
    assert [tuple(r) for r in rows] == [("abc", "ABC"), ("\tx", "\tX")]


def test_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 23, 59), dt.datetime(2018, 1, 2, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(days_between("a", "b"), date_key("a"), date_key(F.lit(None).cast("timestamp_ntz")),
                  day_of_week("a"), is_weekend("a"), month_name("a")).first()
    assert tuple(r) == (1, 20180101, 19000101, 1, False, "Jan")


def test_late_flag_branches(spark):
    rows = [("CANCELED", None, dt.datetime(2018, 3, 1)),
            ("SHIPPED", None, dt.datetime(2018, 1, 20)),
            ("DELIVERED", dt.datetime(2018, 1, 10, 10), dt.datetime(2018, 1, 10)),
            ("SHIPPED", None, dt.datetime(2018, 2, 15)),
            ("DELIVERED", dt.datetime(2018, 1, 5), dt.datetime(2018, 1, 10)),
            ("DELIVERED", dt.datetime(2018, 1, 5), None)]
    df = spark.createDataFrame(rows, "s string, d timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(late_flag("s", "d", "e", dt.datetime(2018, 2, 1))).collect()]
    assert got == [1, 1, 1, None, 0, 0]


def test_haversine(spark):
    df = spark.createDataFrame([(-23.5, -46.5, -23.5, -46.5), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 1.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(0.0)
    assert got[1] == pytest.approx(3.141592653589793 * 6371.009)
    assert got[2] is None


def test_latest_per_key_ignores_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), rnd.choice([None, 1, 2, 3]), rnd.choice([None, "x", "y"])) for _ in range(300)]
    rows += [("hot", i % 5, str(i % 7)) for i in range(2000)]  # one key with most rows
    df = spark.createDataFrame(rows, "k string, o int, p string")
    expected = {}
    for k, o, p in rows:
        key = ((o is not None, o if o is not None else 0), (p is not None, p or ""))
        if k not in expected or key > expected[k][0]:
            expected[k] = (key, (o, p))
    for parts in (1, 7):
        got = {r["k"]: (r["o"], r["p"]) for r in latest_per_key(df.repartition(parts), "k", ["o", "p"]).collect()}
        assert got == {k: v[1] for k, v in expected.items()}


def test_earliest_per_key_puts_nulls_last(spark):
    df = spark.createDataFrame([("a", None, "z"), ("a", 5, "y"), ("a", 5, "x"), ("b", None, "w")],
                               "k string, o int, t string")
    got = {r["k"]: (r["o"], r["t"]) for r in earliest_per_key(df, "k", ["o", "t"]).collect()}
    assert got == {"a": (5, "x"), "b": (None, "w")}


def test_upserts(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 2, "old")], "k string, x int, y string")
    source = spark.createDataFrame([("a", None, "new"), ("c", 3, "new")], "k string, x int, y string")
    whole = {r["k"]: (r["x"], r["y"]) for r in upsert(target, source, ["k"]).collect()}
    assert whole == {"a": (None, "new"), "b": (2, "old"), "c": (3, "new")}
    partial = {r["k"]: (r["x"], r["y"]) for r in upsert_columns(target, source, ["k"], ["x"]).collect()}
    assert partial == {"a": (None, "old"), "b": (2, "old"), "c": (3, "new")}


def test_find_orphans_counts_null_keys(spark):
    child = spark.createDataFrame([("p1",), ("p9",), (None,)], "product_id string")
    parent = spark.createDataFrame([("p1",)], "product_id string")
    got = sorted((r[0] or "") for r in find_orphans(child, parent, "product_id").collect())
    assert got == ["", "p9"]


@pytest.mark.parametrize("q", [0.0, 0.1, 0.5, 0.9, 1.0])
def test_exact_quantile_for_groups_of_any_size(spark, q):
    # made-up values: few and many, tied, negative and missing ones, and a group without a name
    groups = {"one": [7], "two": [1, 2], "five": [5, 3, 1, 4, 2], "tied": [3] * 400 + [9] * 401, None: [-4, 8, 8],
              "many": [i * i % 10007 - 5000 for i in range(6000)]}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [("none", None)]
    found = exact_quantile(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", q, "m").collect()
    assert {r["g"] for r in found} == set(groups) and len(found) == len(groups)
    for r in found:
        values = sorted(groups[r["g"]])
        at = q * (len(values) - 1)
        low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
        assert r["m"] == pytest.approx(low + (high - low) * (at - int(at)))


def test_exact_quantile_matches_statistics(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.randint(-50, 500)) for g in ("a", "b") for _ in range(rnd.randint(1, 60))]
    rows += [("c", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r["m"] for r in exact_quantile(df, ["g"], "v", 0.5, "m").collect()}
    for g in ("a", "b", "c"):
        assert got[g] == pytest.approx(statistics.median([v for k, v in rows if k == g]))


def test_exact_quantile_of_all_rows_makes_no_cross_product(spark):
    values = spark.range(0, 1001, 1, 8).select((F.col("id") * 5 % 1001).cast("double").alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantile(values, [], "v", 0.25)
        assert [tuple(r) for r in found.collect()] == [(250.0,)]
        assert "CartesianProduct" not in found._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_global_rank_matches_window_rank(spark):
    from pyspark.sql import Window

    from emporium.operators.ranking import global_rank

    rnd = random.Random(11)
    rows = [(i, rnd.choice([None, 1.5, 2.0, 2.0, 3.25]) if i % 3 else float(rnd.randint(0, 40))) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, v double")
    want = {r["id"]: r["r"] for r in df.withColumn("r", F.rank().over(Window.orderBy(F.desc_nulls_last("v"))))
            .collect()}
    for parts in (1, 3, 8):
        got = {r["id"]: r["r"] for r in global_rank(df, "v", alias="r", partitions=parts).collect()}
        assert got == want


def test_previous_in_key_splits_hot_keys(spark):
    from pyspark.sql import Window

    from emporium.operators.ranking import previous_in_key

    rnd = random.Random(2)
    rows = [("hot", i, rnd.randint(0, 9)) for i in range(600)]  # one key with most rows
    rows += [(rnd.choice(["a", "b", None]), 1000 + i, rnd.randint(0, 9)) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    w = Window.partitionBy("k").orderBy("t")
    want = {r["t"]: r["p"] for r in df.withColumn("p", F.lag("v").over(w)).collect()}
    for parts in (1, 4, 9):
        got = {r["t"]: r["prev_v"] for r in previous_in_key(df, "k", ["t"], ["v"], partitions=parts).collect()}
        assert got == want


def test_try_int_agrees_with_a_plain_python_parser(spark):
    import re
    from decimal import ROUND_HALF_UP, InvalidOperation

    pattern = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$")

    def expected(text):
        if text is None or not pattern.match(text):
            return None
        try:
            value = int(Decimal(text.strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        except InvalidOperation:
            return None
        return value if -(2 ** 63) <= value < 2 ** 63 else None

    rnd = random.Random(17)
    alphabet = "0123456789 .+-e,x"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(600)]
    texts += ["9" * 19, "9" * 20, "-" + "9" * 18 + ".5", " 12.5 ", ".5", "5.", None]
    got = [r[0] for r in one_col(spark, texts).select(try_int("v")).collect()]
    assert got == [expected(t) for t in texts]


def test_try_timestamp_agrees_with_a_plain_python_parser(spark):
    def expected(text):
        if text is None:
            return None
        for sep in (" ", "T"):
            for fmt in ("%Y-%m-%d", f"%Y-%m-%d{sep}%H:%M", f"%Y-%m-%d{sep}%H:%M:%S", f"%Y-%m-%d{sep}%H:%M:%S.%f"):
                try:
                    return dt.datetime.strptime(text, fmt)
                except ValueError:
                    pass
        return None

    rnd = random.Random(23)
    texts = []
    for _ in range(400):
        y, m, d = rnd.choice([1999, 2016, 2018, 2020]), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        base = f"{y:04d}-{m:02d}-{d:02d}"
        texts.append(rnd.choice([base, f"{base} {h:02d}:{mi:02d}", f"{base}T{h:02d}:{mi:02d}:{s:02d}",
                                 f"{base} {h:02d}:{mi:02d}:{s:02d}.{rnd.randint(0, 999999):06d}",
                                 f"{d:02d}/{m:02d}/{y:04d} {h:02d}:{mi:02d}"]))
    got = [r[0] for r in one_col(spark, texts).select(try_timestamp("v")).collect()]
    assert got == [expected(t) for t in texts]


def test_clean_text_agrees_with_python_re(spark):
    import re

    from emporium.functions import CLEAN_TEXT_ACCENTS

    drop = re.compile("[^A-Za-z0-9 " + CLEAN_TEXT_ACCENTS + "]")
    rnd = random.Random(29)
    # made-up text for the test: letters, accents, a combining tilde, tabs, punctuation and an emoji
    alphabet = list("abcXYZ09 _-'\t.") + list("áÁãÃçÇñÑõéÉ") + ["̃", "\U0001F600", "ß"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 10))) for _ in range(400)] + [None]
    got = [r[0] for r in one_col(spark, texts).select(clean_text("v")).collect()]
    want = [None if t is None else drop.sub("", t).upper().strip(" ") for t in texts]
    assert got == want
