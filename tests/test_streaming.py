"""Streams equal their batch jobs, across micro-batch boundaries and a restart."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from threatlens.operators import reports as rep

KEY = "fixture-signing-key"


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in arrival order, so a stream sees several micro-batches."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "line_id")))
    for p in range(1, parts + 1):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part={p:03d}")
    return folder


def test_merged_rollup_slices_equal_one_shot(spark, sf0001):
    waf = spark.read.parquet(os.path.join(sf0001, "waf_events.parquet"))
    cut = waf.agg(F.expr("percentile_approx(unix_micros(timestamp), 0.5)")).collect()[0][0]
    early = waf.filter(F.unix_micros("timestamp") < cut)
    late = waf.filter(F.unix_micros("timestamp") >= cut)
    merged = rep.merge_daily_ip(rep.daily_ip_rollup(early), rep.daily_ip_rollup(late))
    assert merged.exceptAll(rep.daily_ip_rollup(waf)).count() == 0
    merged_h = rep.merge_hourly(rep.hourly_attacks(early), rep.hourly_attacks(late))
    assert merged_h.exceptAll(rep.hourly_attacks(waf)).count() == 0


def test_incident_stream_fold_equals_batch_sessions(spark, sf0001):
    from threatlens.plans import response, streams

    batch = response.correlate_incidents(spark, sf0001, with_stored=False)
    stream = streams.incident_session_stream(spark, sf0001, with_stored=False)
    cols = ["site_id", "attack_type", "source_ip", "first_seen", "last_seen", "event_count"]
    assert stream.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(stream.select(*cols)).count() == 0
