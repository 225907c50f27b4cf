"""Successive detection ticks build on each other's incidents and blocks."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from threatlens.plans import response
from threatlens.sources.versions import current, publish


def test_newest_complete_snapshot_counts(spark, tmp_path):
    folder = str(tmp_path)
    assert current(spark, folder, "t") is None
    for n in (3, 5):
        assert publish(spark.range(n), folder, "t").count() == n
    (tmp_path / "t" / "v=000000000003").mkdir()  # a run that died while writing
    assert current(spark, folder, "t").count() == 5
    publish(spark.range(7), folder, "t")
    assert current(spark, folder, "t").count() == 7


def test_second_tick_extends_the_first_ticks_incidents(spark, sf001, tmp_path):
    folder, tick = str(tmp_path), datetime(2026, 3, 3, 14, 2)
    first = response.detection_cycle(spark, sf001, tick, folder).collect()
    opened = {r.id: r for r in first if r.change == "opened"}
    assert opened and len({(r.site_id, r.attack_type, r.source_ip) for r in opened.values()}) == len(opened)
    assert len({r.id for r in first}) == len(first)
    stored = current(spark, folder, "incidents")
    before = {r.id: r.event_count for r in stored.collect()}
    assert opened.keys() <= before.keys()
    blocked = {r.source_ip for r in opened.values() if r.auto_blocked}
    enforced = current(spark, folder, "ip_blocklist").filter("is_active").select("ip").collect()
    assert blocked <= {r.ip for r in enforced}

    again = response.detection_cycle(spark, sf001, tick, folder).collect()
    assert not [r for r in again if r.change == "opened"]
    assert {r.id: r.event_count for r in current(spark, folder, "incidents").collect()} == before

    later = tick + timedelta(seconds=30)
    second = response.detection_cycle(spark, sf001, later, folder).collect()
    grown = {r.id for r in second if r.change == "updated"} & opened.keys()
    assert grown
    after = current(spark, folder, "incidents").filter(F.col("id").isin(*grown)).collect()
    assert all(r.event_count > before[r.id] and r.last_seen == later for r in after)
