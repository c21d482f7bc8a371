import datetime as dt

from ordermill.functions.dates import utc_date, utc_month


def test_utc_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Taipei", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            day, month = df.select(utc_date("ts"), utc_month("ts")).first()
            assert (day, month) == (dt.date(2025, 1, 31), dt.date(2025, 1, 1)), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
