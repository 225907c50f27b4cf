"""threatlens: web-security log analytics on Spark.

Verifies and normalises HTTP and WAF events, enriches them with country and
network data, detects brute force, injection, traffic spikes and cross-site
campaigns, scores unusual address behaviour with an isolation forest,
correlates detections into incidents and blocklists, and produces reports,
policy audits, metric alerts and data-quality gates, over both historical
tables and live streams.

Every operator is a function from DataFrames to a DataFrame. Time windows take
an explicit ``as_of`` instant instead of the wall clock, so a run is
reproducible and its time predicates reach the Parquet scan.
"""

__version__ = "0.1.0"
