"""The time-text rule against a plain-Python reading of the same rule, on
generated texts: valid shapes, impossible fields, odd zones and junk."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from reelflow.functions import parse_instant

RULE = re.compile(
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$"
)


def expected_instant(text):
    if text is None:
        return None
    match = RULE.match(text.strip(" "))
    if not match:
        return None
    year, month, day, hour, minute, second, fraction, zone = match.groups()
    try:
        local = dt.datetime(
            int(year), int(month or 1), int(day or 1), int(hour or 0), int(minute or 0), int(second or 0),
            int((fraction or "").ljust(6, "0")[:6]),
        )
    except ValueError:
        return None
    if zone in (None, "Z"):
        offset = dt.timedelta(0)
    else:
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if minutes >= 60 or hours > 18 or (hours == 18 and minutes > 0):
            return None
        offset = (1 if zone[0] == "+" else -1) * dt.timedelta(hours=hours, minutes=minutes)
    if local.year < 1:
        return None
    return local - offset


def generated_texts(count, seed=7):
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        year = rng.choice(["1948", "2026", "1999", "0001", "20260"])
        text = year
        if rng.random() < 0.8:
            text += "-" + rng.choice(["01", "02", "12", "13", "00", "1"])
            if rng.random() < 0.8:
                text += "-" + rng.choice(["01", "28", "29", "30", "31", "00"])
        if rng.random() < 0.7:
            text += rng.choice(["T", " ", "t", "  "])
            text += rng.choice(["00", "12", "23", "24", "25"]) + ":" + rng.choice(["00", "59", "60", "61"])
            if rng.random() < 0.9:
                text += ":" + rng.choice(["00", "07", "59", "60"])
                if rng.random() < 0.5:
                    text += "." + rng.choice(["1", "123", "123456", "1234567", ""])
        if rng.random() < 0.5:
            text += rng.choice(["Z", "+05:30", "-03:00", "+18:00", "+18:30", "+19:00", "+01:60", "+0100", "z"])
        if rng.random() < 0.2:
            text = rng.choice([" ", "  "]) + text + rng.choice(["", " "])
        if rng.random() < 0.05:
            text = rng.choice(["unknown", "", "22/01/2026 16:28", "02.03.1948"])
        texts.append(text)
    return texts + [None]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_parse_instant_matches_the_rule(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = generated_texts(600)
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select("t", F.unix_micros(parse_instant(F.col("t"))).alias("micros")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    epoch = dt.datetime(1970, 1, 1)
    mismatches = []
    for row in rows:
        want = expected_instant(row["t"])
        want_micros = None if want is None else (want - epoch) // dt.timedelta(microseconds=1)
        if want_micros != row["micros"]:
            mismatches.append((row["t"], want, row["micros"]))
    assert not mismatches, mismatches[:10]


def test_sql_reading_matches_the_rule():
    import duckdb

    from reelflow.plans.vendor import instant_sql

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    texts = generated_texts(600)
    con.execute("CREATE TABLE t (t VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(x,) for x in texts])
    rows = con.sql(f"SELECT t, epoch_us({instant_sql('t')}) FROM t").fetchall()
    epoch = dt.datetime(1970, 1, 1)
    mismatches = []
    for text, micros in rows:
        want = expected_instant(text)
        want_micros = None if want is None else (want - epoch) // dt.timedelta(microseconds=1)
        if want_micros != micros:
            mismatches.append((text, want, micros))
    assert not mismatches, mismatches[:10]


def expected_whole_number(text, low=-(2**63), high=2**63 - 1):
    import decimal

    if text is None:
        return None
    stripped = text.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", stripped):
        return None
    value = int(decimal.Decimal(stripped))
    return value if low <= value <= high else None


def generated_numbers(count, seed=11):
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        sign = rng.choice(["", "", "-", "+"])
        whole = rng.choice(["0", "1", "4", "231", "9223372036854775807", "9223372036854775808", "99999999999999999999", ""])
        fraction = rng.choice(["", "", ".5", ".999", ".", ".0001"])
        text = sign + whole + fraction
        if rng.random() < 0.2:
            text = rng.choice([" ", "  "]) + text + rng.choice(["", " "])
        if rng.random() < 0.1:
            text = rng.choice(["unknown", "five", "", "4,5", "1 2"])
        texts.append(text)
    return texts + [None]


def test_parse_whole_number_matches_the_rule(spark):
    from reelflow.functions import parse_whole_number

    texts = generated_numbers(400)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_whole_number(F.col("t"), "bigint").alias("n")).collect()
    mismatches = [(r["t"], expected_whole_number(r["t"]), r["n"]) for r in rows if expected_whole_number(r["t"]) != r["n"]]
    assert not mismatches, mismatches[:10]


def test_sql_number_reading_matches_the_rule():
    import duckdb

    from reelflow.plans.vendor import whole_number_sql

    con = duckdb.connect()
    con.execute("CREATE TABLE t (t VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(x,) for x in generated_numbers(400)])
    rows = con.sql(f"SELECT t, {whole_number_sql('t', 'BIGINT')} FROM t").fetchall()
    mismatches = [(t, expected_whole_number(t), n) for t, n in rows if expected_whole_number(t) != n]
    assert not mismatches, mismatches[:10]
