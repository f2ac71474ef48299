"""Inflation similarity across economies: peer groups, nearest neighbours, common factor and regime clustering."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroledger.operators.hot_keys import HotKeys
from macroledger.operators.latest import monthly_values
from macroledger.operators.links import cluster_by_similarity
from macroledger.operators.neighbours import nearest_neighbours
from macroledger.operators.tiles import TILE_ROWS
from macroledger.operators.vectors import (
    build_complete_year_vectors,
    gram_matrix,
    standardize,
)
from macroledger.settings import IPC, today
from macroledger.sources.files import materialize
from macroledger.sources.inputs import read_observations

COMPARISON_YEARS = 3
REGIME_FEATURES = ("mean_rate", "sd_rate")


def get_comparison_years(as_of: date | None = None) -> range:
    """Return the full calendar years before `as_of` (default: today) over which economies are compared."""
    year = (as_of or today()).year
    return range(year - COMPARISON_YEARS, year)


def build_inflation_vectors(observations: DataFrame, years: range) -> DataFrame:
    """Build a standardized `vector` of monthly rates for each entity (`id`) with no missing months in `years`."""
    in_years = F.col("fecha").between(date(years[0], 1, 1), date(years[-1], 12, 31))
    rates = monthly_values(observations.where((F.col("indicador") == IPC) & in_years))
    return standardize(
        build_complete_year_vectors(rates, years), "vector"
    ).withColumnRenamed("entity", "id")


def find_peer_groups(
    vectors: DataFrame, min_correlation: float = 0.9, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find connected components of highly correlated entities, naming each group after its smallest entity ID."""
    members = materialize(
        cluster_by_similarity(materialize(vectors), min_correlation, tile_rows)
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_name"), F.count("*").alias("group_size")
    )
    labelled_members = HotKeys.of(groups, "component", "group_size").join(
        members, groups, F.col("id")
    )
    return labelled_members.select(
        F.col("id").alias("entity"), "group_name", "group_size", "n_links"
    )


def find_most_similar(
    vectors: DataFrame, count: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find each entity's top `count` neighbours by correlation. Recall is guaranteed at correlations of 0.8 or more."""
    neighbours = nearest_neighbours(materialize(vectors), count, tile_rows=tile_rows)
    return neighbours.withColumnsRenamed({"id": "entity", "similarity": "correlation"})


def compute_common_factor(vectors: DataFrame, years: range) -> DataFrame:
    """Compute the first principal component of the vectors, one row per month, and its explained variance ratio."""
    gram, n_entities = gram_matrix(vectors, "vector", 12 * len(years))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factor = eigenvectors[:, -1]
    factor = factor * np.sign(factor[np.abs(factor).argmax()])
    loadings = F.posexplode(F.lit(factor.tolist())).alias("month", "factor")
    monthly_loadings = vectors.sparkSession.range(1 if n_entities else 0).select(
        loadings
    )
    return monthly_loadings.select(
        F.add_months(F.lit(date(years[0], 1, 1)), "month").alias("fecha"),
        "factor",
        F.lit(float(eigenvalues[-1]) / max(n_entities, 1)).alias("explained_share"),
        F.lit(n_entities).cast("bigint").alias("n_entities"),
    )


def cluster_regimes(
    rates: DataFrame, n_clusters: int = 4, min_months: int = 24
) -> DataFrame:
    """Cluster entities with k-means on the mean and standard deviation of their rates, both scaled to unit variance."""
    # Scale each entity's rates by a power of two so that extreme values cannot overflow the aggregates.
    magnitude = F.max(F.abs("valor")).over(Window.partitionBy("entity"))
    scale = F.pow(2.0, F.floor(F.log2(F.greatest(magnitude, F.lit(2.0)))) - 1)
    scaled_rate = F.col("valor") / F.col("unit")
    entity_stats = (
        rates.withColumn("unit", scale)
        .groupBy("entity", "unit")
        .agg(
            F.count("*").alias("months"),
            F.avg(scaled_rate).alias("mean_rate"),
            F.stddev_samp(scaled_rate).alias("sd_rate"),
        )
    )
    entities = materialize(
        entity_stats.where(F.col("months") >= min_months).drop("months")
    )
    unscaled_stats = [
        (F.col(name) * F.col("unit")).alias(name) for name in REGIME_FEATURES
    ]
    n_entities, max_scale = entities.agg(F.count("*"), F.max("unit")).first()
    if n_entities < 2:
        return entities.select("entity", *unscaled_stats, F.lit(0).alias("cluster_id"))

    features = [F.col(name) * (F.col("unit") / max_scale) for name in REGIME_FEATURES]
    stddevs = entities.agg(*map(F.stddev_pop, features)).first()
    scaled_features = [
        feature / (stddev or 1.0) for feature, stddev in zip(features, stddevs)
    ]
    features_df = entities.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # Each initialization step selects at least one more distinct point, so no cluster starts out empty.
    k_means = KMeans(
        k=n_clusters,
        predictionCol="cluster_id",
        initSteps=n_clusters,
        maxIter=100,
        tol=1e-3,
        seed=1,
    )
    return (
        k_means.fit(features_df)
        .transform(features_df)
        .select("entity", *unscaled_stats, "cluster_id")
    )


def inflation_peer_groups(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group entities that are linked, directly or transitively, by highly correlated monthly inflation."""
    return find_peer_groups(
        build_inflation_vectors(
            read_observations(spark, data_dir), get_comparison_years(as_of)
        ),
        tile_rows=tile_rows,
    )


def approx_similar_economies(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each entity's three approximate nearest neighbours by monthly inflation correlation."""
    return find_most_similar(
        build_inflation_vectors(
            read_observations(spark, data_dir), get_comparison_years(as_of)
        ),
        tile_rows=tile_rows,
    )


def common_inflation_factor(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Extract the dominant common factor in monthly inflation across entities."""
    years = get_comparison_years(as_of)
    return compute_common_factor(
        build_inflation_vectors(read_observations(spark, data_dir), years), years
    )


def cluster_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities into four regimes by the level and volatility of their monthly inflation."""
    return cluster_regimes(monthly_values(read_observations(spark, data_dir, IPC)))
