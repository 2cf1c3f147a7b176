import datetime
import tempfile

from degreegrid.sources import trust as S

# Made-up raw rating rows for the test, with the kinds of dirt the export contains.
RAW = [
    ("1", "2", "3", "1704068095"),
    (" 1", "2 ", "+3", "1704071777.57820"),
    ("1", "2", "3.0", "2024-03-17T20:27:33Z"),
    ("1", "2", "3.0", "-1"),
    ("1", "2", "-10", ""),
    ("1", "2", "10", None),
    ("1", "2", "11", "5"),
    ("1", "2", "-11", "5"),
    ("1", "2", "0", "5"),
    ("1", "2", "NaN", "5"),
    ("1", "2", "ten", "5"),
    ("1", "2", "", "5"),
    ("1", "2", None, "5"),
    ("1", "2", "+-7", "5"),
    ("u5", "2", "1", "5"),
    ("123.0", "2", "1", "5"),
    ("1", None, "1", "5"),
    ("1", "99999999999999999999", "1", "5"),
    ("7", "7", "2", "x"),
    ("7", "7", "2", "x"),
    ("1", "2", "-0", "5"),
    ("1", "2", "3.5", "5"),
]


def _raw(spark):
    return spark.createDataFrame(RAW, S.RAW_RATING_SCHEMA)


def test_valid_rows_and_times(spark):
    rows = S.valid_ratings(_raw(spark)).collect()
    got = [(r.src, r.dst, r.rating) for r in rows]
    # a '+' in front of a negative rating counts as the optional leading '+'
    assert got == [(1, 2, 3)] * 4 + [(1, 2, -10), (1, 2, 10), (1, 2, -7), (7, 7, 2), (7, 7, 2)]
    times = [r.rated_at for r in rows]
    utc = datetime.timezone.utc
    assert times[0].replace(tzinfo=utc) == datetime.datetime(2024, 1, 1, 0, 14, 55, tzinfo=utc)
    assert times[1].replace(tzinfo=utc) == datetime.datetime(2024, 1, 1, 1, 16, 17, 578200, tzinfo=utc)
    assert times[2].replace(tzinfo=utc) == datetime.datetime(2024, 3, 17, 20, 27, 33, tzinfo=utc)
    assert times[3:6] == [None, None, None]
    assert times[6].replace(tzinfo=utc) == datetime.datetime(1970, 1, 1, 0, 0, 5, tzinfo=utc)
    assert times[7] is None


def test_quarantine_has_every_invalid_row_with_a_reason(spark):
    q = S.quarantined_ratings(_raw(spark)).collect()
    assert len(q) == len(RAW) - 9
    assert all(r.reason for r in q)
    assert {r.reason for r in q} == {"invalid src", "invalid dst", "invalid rating"}


def test_trust_edges_are_positive_valid_ratings(spark):
    got = [(r.src, r.dst) for r in S.trust_edges(_raw(spark)).collect()]
    assert got == [(1, 2)] * 4 + [(1, 2), (7, 7), (7, 7)]


def test_csv_round_trip_keeps_nulls_and_empty_text(spark):
    raw = _raw(spark)
    path = tempfile.mkdtemp(prefix="ratings-csv-") + "/csv"
    S.write_ratings_csv(raw, path)
    back = S.read_ratings_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(RAW, key=str)
    assert sorted(map(tuple, S.trust_edges(back).collect())) == sorted(map(tuple, S.trust_edges(raw).collect()))


def test_ingest_writes_valid_and_quarantine_tables(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    valid, quarantine = S.ingest_ratings(_raw(spark), out)
    assert spark.read.parquet(valid).count() == 9
    assert spark.read.parquet(quarantine).count() == len(RAW) - 9


def test_times_do_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F

    from degreegrid.functions.text import parse_epoch_or_iso

    # Made-up times; the last three are invalid or before 1970.
    texts = ["100", "1970-01-01T00:01:40", "1970-01-01 00:01:40", "1970-01-01T02:01:40+02:00", "1970-01-02", "-1", "", "1969-12-31"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(parse_epoch_or_iso(F.col("t"))).alias("s"))
        assert [r.s for r in df.collect()] == [100, 100, 100, 100, 86400, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
