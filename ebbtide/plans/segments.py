"""Behavioural segmentation jobs: the standardised matrix, clusterings, quality and naming."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.time import parse_cutoff
from ebbtide.operators import features as feat
from ebbtide.operators import segments as sg
from ebbtide.operators.encoding import FeatureEncoder
from ebbtide.plans.customers import rfm_segments_full
from ebbtide.plans.models import remember
from ebbtide.session import materialize
from ebbtide.sources.store import data_store
from ebbtide.sources.tables import Tables

DEFAULT_DATE = "2025-12-31"


def _features(spark: SparkSession, data_dir: str, cutoff) -> DataFrame:
    t = Tables(spark, data_dir)
    return feat.feature_matrix(t.customers, t.purchases, t.products, t.support_tickets, cutoff)


def _cluster_features(spark: SparkSession, data_dir: str, cutoff) -> DataFrame:
    """The nine raw features; the encoder reads them several times, so they are built once."""
    return materialize(_features(spark, data_dir, cutoff).select("customer_id", *sg.CLUSTER_FEATURES))


def matrix(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE) -> DataFrame:
    """customer_id, the nine raw features and ``features``: the standardised vector (materialised)."""
    def build():
        fm = _cluster_features(spark, data_dir, cutoff)
        enc = FeatureEncoder(numericCols=list(sg.CLUSTER_FEATURES)).fit(fm)
        return materialize(enc.transform(fm))
    return remember(spark, data_dir, f"cluster_matrix@{parse_cutoff(cutoff).isoformat()}", build)


def _encoder_long(spark: SparkSession, data_dir: str, cutoff) -> DataFrame:
    fm = _cluster_features(spark, data_dir, cutoff)
    enc = FeatureEncoder(numericCols=list(sg.CLUSTER_FEATURES)).fit(fm)
    return enc.long_form(fm).withColumn("feature", F.regexp_replace("feature", "^numeric__", ""))


def cluster_matrix(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE) -> DataFrame:
    """Median-filled, standardised nine-feature matrix of all customers (long form)."""
    return _encoder_long(spark, data_dir, cutoff)


def kmeans_model(spark: SparkSession, data_dir: str, k: int = 4, cutoff=DEFAULT_DATE):
    return remember(spark, data_dir, f"kmeans{k}@{cutoff}",
                    lambda: sg.best_kmeans(matrix(spark, data_dir, cutoff), k))


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 4, cutoff=DEFAULT_DATE) -> DataFrame:
    """k behavioural clusters of all customers (best of 10 k-means starts)."""
    model, _ = kmeans_model(spark, data_dir, k, cutoff)
    return model.transform(matrix(spark, data_dir, cutoff)).select("customer_id", F.col("cluster").cast("int"))


def select_k(spark: SparkSession, data_dir: str, k_values=range(2, 9), cutoff=DEFAULT_DATE) -> DataFrame:
    """Inertia, exact silhouette and smallest cluster for each k."""
    labelled, costs = matrix(spark, data_dir, cutoff), {}
    for k in k_values:
        model, costs[f"k{k}"] = kmeans_model(spark, data_dir, k, cutoff)
        labelled = model.transform(labelled).withColumnRenamed("cluster", f"k{k}")
    labelled = materialize(labelled)
    silhouettes = {r["label"]: r["silhouette"] for r in sg.exact_silhouettes(labelled, "customer_id", list(costs), "features").collect()}
    rows = []
    for name, cost in costs.items():
        smallest = labelled.groupBy(name).count().agg(F.min("count")).first()[0]
        rows.append((int(name[1:]), float(cost), silhouettes[name], int(smallest)))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, smallest_cluster bigint")


def _stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    segs = Tables(spark, data_dir).customer_segments
    dates = [r["as_of"] for r in segs.select("as_of").distinct().collect()]
    as_of = max(dates) if dates else dt.date.fromisoformat(DEFAULT_DATE)
    return matrix(spark, data_dir, as_of).join(segs.select("customer_id", "segment"), "customer_id")


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the stored segments on the standardised matrix."""
    return sg.exact_silhouette(_stored_points(spark, data_dir), "customer_id", "segment", "features")


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled mean silhouette of the stored segments, for populations too large for all pairs."""
    return sg.sampled_silhouette(_stored_points(spark, data_dir), "customer_id", "segment", "features")


def hierarchical_segments(spark: SparkSession, data_dir: str, k: int = 4, cutoff=DEFAULT_DATE) -> DataFrame:
    """Divisive (bisecting 2-means) clustering into k groups."""
    pts = matrix(spark, data_dir, cutoff)
    return sg.bisecting(pts, k).transform(pts).select("customer_id", F.col("cluster").cast("int"))


def cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table and adjusted Rand index of stored segments against RFM rule segments."""
    segs = Tables(spark, data_dir).customer_segments
    dates = [r["as_of"] for r in segs.select("as_of").distinct().collect()]
    as_of = max(dates) if dates else DEFAULT_DATE
    rule = rfm_segments_full(spark, data_dir, as_of).select("customer_id", F.col("segment").alias("segment_b"))
    table = (segs.select("customer_id", F.col("segment").alias("segment_a")).join(rule, "customer_id")
             .groupBy("segment_a", "segment_b").agg(F.count(F.lit(1)).cast("long").alias("n")))
    cells = [(r["segment_a"], r["segment_b"], r["n"]) for r in table.collect()]
    ari = sg.adjusted_rand_index(cells)
    return table.withColumn("ari", F.lit(float(ari)))


def pca_projection(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE) -> DataFrame:
    """Two-dimensional principal component coordinates of every customer."""
    return sg.pca_projection(matrix(spark, data_dir, cutoff), "customer_id", "features", len(sg.CLUSTER_FEATURES))


PROFILE_COLUMNS = ("recency_days", "frequency", "monetary", "engagement_ratio", "category_breadth", "tenure_days")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean behaviour of each stored segment at the segments' dates."""
    t = Tables(spark, data_dir)
    segs = t.customer_segments
    dates = [r["as_of"] for r in segs.select("as_of").distinct().collect()]
    if not dates:
        return spark.createDataFrame([], "segment string, size bigint, " +
                                     ", ".join(f"{c} double" for c in PROFILE_COLUMNS))
    fm = feat.feature_matrix(t.customers, t.purchases, t.products, t.support_tickets, dates, keep_cutoff=True)
    joined = segs.withColumn(feat.CUTOFF, F.col("as_of").cast("timestamp_ntz")).join(
        fm, ["customer_id", feat.CUTOFF])
    return joined.groupBy("segment").agg(F.count(F.lit(1)).cast("long").alias("size"),
                                         *[F.avg(c).alias(c) for c in PROFILE_COLUMNS])


def _names_for(profile: DataFrame, cluster: str) -> DataFrame:
    rows = [(str(r[cluster]), r["mean_recency_days"], r["mean_tenure_days"]) for r in profile.collect()]
    names = sg.name_clusters(rows)
    return profile.sparkSession.createDataFrame([(c, n) for c, n in names.items()], "cluster string, name string")


def name_segments(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE) -> DataFrame:
    """Business names for clusters from mean recency and tenure (RFM rule segments as the clusters)."""
    t = Tables(spark, data_dir)
    segs = rfm_segments_full(spark, data_dir, cutoff).select("customer_id", F.col("segment").alias("cluster"))
    ten = feat.tenure(t.customers, cutoff)
    rec = feat.rfm(t.customers, t.purchases, cutoff).select("customer_id", "recency_days")
    profile = (segs.join(ten, "customer_id").join(rec, "customer_id").groupBy("cluster")
               .agg(F.avg("recency_days").alias("mean_recency_days"), F.avg("tenure_days").alias("mean_tenure_days")))
    return profile.join(_names_for(profile, "cluster"), "cluster")


def segmentation_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_DATE, k: int = 4) -> DataFrame:
    """Cluster all customers into k named segments at the date and store the assignment."""
    pts = matrix(spark, data_dir, as_of)
    model, _ = kmeans_model(spark, data_dir, k, as_of)
    labelled = model.transform(pts).withColumn("cluster", F.col("cluster").cast("string"))
    profile = labelled.groupBy("cluster").agg(F.avg("recency_days").alias("mean_recency_days"),
                                              F.avg("tenure_days").alias("mean_tenure_days"))
    # One row per cluster: k rows.
    names = F.broadcast(_names_for(profile, "cluster"))
    day = parse_cutoff(as_of).date()
    out = labelled.join(names, "cluster").select("customer_id", F.col("name").alias("segment"),
                                                 F.lit(day).alias("as_of"))
    out = materialize(out)
    out.write.mode("overwrite").parquet(data_store(spark, data_dir).path("customer_segments"))
    return out


MIGRATION_DATES = ("2025-03-31", "2025-06-30", "2025-09-30", "2025-12-31", "2026-03-31", "2026-06-30")


def segment_migration(spark: SparkSession, data_dir: str, dates: Sequence[str] = MIGRATION_DATES, defined_at: str = DEFAULT_DATE,
                      k: int = 4) -> DataFrame:
    """Each customer's segment at every date, with the one before; segments are those of one date throughout.

    Medians, scales, cluster centres and names are fitted to the customers signed up by ``defined_at``, one of the dates, and
    applied unchanged at all of them. How many customers moved between which segments is stored as ``segment_moves``.
    """
    t = Tables(spark, data_dir)
    known = feat.feature_matrix(t.customers, t.purchases, t.products, t.support_tickets, list(dates), keep_cutoff=True).where("tenure_days >= 0")
    features = materialize(known.select("customer_id", F.to_date(feat.CUTOFF).alias("as_of"), *sg.CLUSTER_FEATURES))
    reference = features.where(F.col("as_of") == F.lit(defined_at).cast("date"))
    encoder = FeatureEncoder(numericCols=list(sg.CLUSTER_FEATURES)).fit(reference)
    model, _ = sg.best_kmeans(materialize(encoder.transform(reference)), k)
    labelled = materialize(model.transform(encoder.transform(features)).withColumn("cluster", F.col("cluster").cast("string")).drop("features"))
    profile = labelled.where(F.col("as_of") == F.lit(defined_at).cast("date")).groupBy("cluster").agg(
        F.avg("recency_days").alias("mean_recency_days"), F.avg("tenure_days").alias("mean_tenure_days"))
    # One row per cluster: k rows.
    named = labelled.join(F.broadcast(_names_for(profile, "cluster")), "cluster")
    history = Window.partitionBy("customer_id").orderBy("as_of")
    out = materialize(named.select("as_of", "customer_id", F.col("name").alias("segment"), F.lag("name").over(history).alias("previous_segment")))
    (out.groupBy("as_of", "previous_segment", "segment").agg(F.count("*").alias("customers"))
     .write.mode("overwrite").parquet(data_store(spark, data_dir).path("segment_moves")))
    return out
