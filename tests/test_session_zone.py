"""Results do not depend on the session time zone: every time is zone-free."""

import pytest
from orderpulse.plans import orders


@pytest.fixture()
def southern_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_days_have_24_hours_when_clocks_change(southern_zone):
    from pyspark.sql import functions as F

    from orderpulse.functions.times import micros_between, parse_time_text

    rows = southern_zone.createDataFrame([("2017-10-15", "2017-10-16"), ("2017-10-14 23:59:59.5", "2017-10-15 00:00:00.25")], "a string, b string")
    found = [r[0] for r in rows.select(micros_between(parse_time_text("a"), parse_time_text("b"))).collect()]
    assert found == [86_400_000_000, 750_000]
