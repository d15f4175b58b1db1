"""postlens: sentiment, hashtag and term analytics over short public posts, on Spark.

The package is a set of ``Column -> Column`` expressions (:mod:`postlens.functions`),
``DataFrame -> DataFrame`` operators (:mod:`postlens.operators`), sources and sinks
(:mod:`postlens.sources`), batch jobs over a folder of tables (:mod:`postlens.plans`) and
Structured Streaming jobs (:mod:`postlens.streaming`).  Nothing runs at import time.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
