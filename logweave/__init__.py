"""logweave: Spark jobs that clean and analyse web access logs.

Two families of input are supported:

* tracker hits, one JSON object per line, as the app and web trackers write them;
* web-server request lines in Common Log Format (optionally with the Combined suffix).

Every job is a plain DataFrame transformation: parsing, filtering, windows,
joins and aggregates run inside Spark, so the same code runs on a laptop and on
a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
