"""Jobs about where posts come from: places where they crowd together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.density import density_clusters
from postlens.plans.report_jobs import scored_current
from postlens.sources.tables import stored


def hot_spots(spark: SparkSession, root: str, radius_km: float = 1.0, min_posts: int = 5) -> DataFrame:
    """Clusters of located posts, with their authors, tone, and most crowded point."""
    on_earth = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90) & ~((F.col("lon") == 0) & (F.col("lat") == 0))
    posts = stored(scored_current(spark, root, on_earth).select("post_id", "user_id", (F.col("lon") + 0.0).alias("lon"), (F.col("lat") + 0.0).alias("lat"), "compound"), "hot_spots")
    places = stored(density_clusters(posts.select(F.col("post_id").alias("id"), "lon", "lat"), radius_km, min_posts), "hot_spots")
    found = posts.join(places.select("lon", "lat", "spot_id"), ["lon", "lat"]).groupBy("spot_id").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("users"), F.avg("compound").alias("mean_compound"))
    middle = places.where("dense").groupBy("spot_id").agg(F.max(F.struct("near", (-F.col("id")).alias("first"), "lon", "lat")).alias("p"))
    return found.join(middle, "spot_id").select("spot_id", "posts", "users", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"), "mean_compound")
