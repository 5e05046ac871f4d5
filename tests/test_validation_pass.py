"""Validating the event store reads it once, and logs what it counted on the way."""

from orderpulse.plans import quality


def test_one_read_counts_and_filters(spark, small, caplog):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("validate", "")
    with caplog.at_level("INFO", logger="orderpulse.plans.quality"):
        valid = quality.validate_events(spark, small)
    jobs = tracker.getJobIdsForGroup("validate")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    report = {r.check: r for r in quality.quality_report(spark, small).collect()}["validate_events"]
    (line,) = [r.args for r in caplog.records if r.msg.startswith("%s: ")]
    assert line[1:] == (report.passed, report.total, report.dropped, report.dropped_pct)
    # The file's schema takes a small job of its own.
    assert valid.count() == report.passed and len(jobs) <= 2
