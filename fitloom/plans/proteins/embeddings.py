"""Jobs that profile, flatten, split, project and cluster protein embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    lit,
    map_values,
    nanvl,
    posexplode,
    size,
    try_element_at,
)

from fitloom.functions.labels import label_by_value
from fitloom.functions.vectors import feature_name, is_finite_vector
from fitloom.operators import splits
from fitloom.operators.bounded import collect_bounded, create_empty_df, create_small_df
from fitloom.operators.clustering import kmeans, microclusters
from fitloom.operators.clustering.density import Density
from fitloom.operators.clustering.vector_density import cluster_vectors
from fitloom.operators.clustering.vector_pairs import find_vector_pairs
from fitloom.operators.clustering.vector_ward import (
    cut_dendrogram,
    build_ward_dendrogram,
)
from fitloom.operators.groups import ensure_parallelism
from fitloom.operators.learning.svd import dense_spectrum, project_vectors
from fitloom.operators.moments import compute_vector_moments
from fitloom.operators.profiling import compute_value_stats
from fitloom.operators.reshape import explode_embeddings
from fitloom.operators.splits import TEST, VAL
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table
from fitloom.sources.wide_csv import to_wide_csv_lines

__all__ = [
    "column_stats",
    "covariance_matrix",
    "embedding_svd_projection",
    "kmeans_embeddings",
    "embedding_neighbors",
    "dbscan_embeddings",
    "ward_embeddings",
    "embedding_merge_tree",
    "random_split",
    "stratified_split",
    "embedding_table_job",
]

EMBEDDING_COLUMN = "mean_representations"
LAYER, WIDTH = "6", 64
COHORT_LABELS = {"low": 0, "med": 1}
# The layers define the wide table's header, which every task must hold in full.
MAX_LAYERS = 1_000_000


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min, max, mean and population standard deviation per layer and position."""
    elements = explode_embeddings(
        _read_embeddings(spark, data_dir).select(EMBEDDING_COLUMN), EMBEDDING_COLUMN
    )
    return compute_value_stats(elements, ["layer", "position"], "value")


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample covariance of each feature pair. Returns no rows for fewer than two valid records."""
    moments = compute_vector_moments(_vectors(spark, data_dir), "features")
    rows = []
    if moments is not None and moments.mass > 1:
        matrix = moments.sample_covariance.tolist()
        rows = [
            (i, j, int(moments.mass), value)
            for i, row in enumerate(matrix)
            for j, value in enumerate(row)
        ]
    return create_small_df(
        spark, rows, "i int, j int, n_rows bigint, covariance double"
    )


def embedding_svd_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the embeddings onto the fewest uncentred SVD components that explain 95% of their variance."""
    vectors = _vectors(spark, data_dir)
    spectrum = dense_spectrum(vectors, "features")
    if spectrum is None:
        return create_empty_df(spark, "record_id bigint, component int, value double")
    projected = project_vectors(
        vectors, "features", spectrum.vectors["weights"][:, : spectrum.count_reaching()]
    )
    return projected.select(
        "record_id", posexplode("features").alias("component", "value")
    )


def kmeans_embeddings(
    spark: SparkSession, data_dir: str, k: int = 6, max_steps: int = 50
) -> DataFrame:
    """Standardise the embeddings and cluster them with k-means++; ``seed_no`` marks the initial centroids."""
    vectors = _vectors(spark, data_dir)
    moments = compute_vector_moments(vectors, "features")
    runs = []
    if moments is not None:
        with kmeans.cache_point_blocks(
            vectors, "record_id", "features", moments.standardise
        ) as blocks:
            seed_sets = kmeans.init_kmeans_plus_plus(blocks, k)
            runs = kmeans.run_lloyd(
                blocks, [kmeans.Run(seeds.vectors, max_steps) for seeds in seed_sets]
            )
    if not runs:
        return create_empty_df(
            spark, "record_id bigint, seed_no int, cluster int, distance double"
        )
    assignments = kmeans.assign_vectors(
        vectors, "features", runs[0].centres, moments.standardise
    )
    seed_index = kmeans.seed_index_column("record_id", seed_sets[0]).alias("seed_no")
    return assignments.select("record_id", seed_index, "cluster", "distance")


def embedding_neighbors(
    spark: SparkSession, data_dir: str, radius: float = 3.0, width: int = WIDTH
) -> DataFrame:
    """Find all ordered pairs of embeddings within ``radius`` by exact search, including self-pairs."""
    return find_vector_pairs(
        _vectors(spark, data_dir, width), "record_id", "features", radius
    )


def dbscan_embeddings(
    spark: SparkSession,
    data_dir: str,
    eps: float = 3.5,
    min_points: int = 4,
    width: int = WIDTH,
) -> DataFrame:
    """Cluster the embeddings with exact DBSCAN and label each as a core, border or noise point."""
    return cluster_vectors(
        _vectors(spark, data_dir, width),
        "record_id",
        "features",
        Density(eps, min_points),
    )


def ward_embeddings(
    spark: SparkSession, data_dir: str, k: int = 6, width: int = WIDTH
) -> DataFrame:
    """Cluster the embeddings with Ward linkage and return each record's distance to its cluster mean.

    Results are approximate for large inputs. For exact clusters at any size, see the ``labels``
    output of :func:`embedding_merge_tree`.
    """
    assignments = microclusters.agglomerate(
        _vectors(spark, data_dir, width), "record_id", "features", k, ["ward"]
    )
    return assignments.selectExpr(
        "record_id", "ward_cluster AS cluster", "ward_distance AS distance"
    )


def embedding_merge_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 6,
    width: int = WIDTH,
) -> DataFrame:
    """Build the exact Ward dendrogram of the embeddings and return each merge with its height.

    Writes ``labels``: each record's cluster when the dendrogram is cut into ``k`` clusters.
    """
    vectors = _vectors(spark, data_dir, width)
    dendrogram = build_ward_dendrogram(vectors, "record_id", "features")
    OutputFolder(spark, output_dir).write_table(
        "labels", cut_dendrogram(dendrogram, vectors, "record_id", k)
    )
    return dendrogram.selectExpr(
        "step", "name_a", "name_b", "size AS n_records", "sqrt(2 * cost) AS height"
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the records as a reproducible random test set."""
    assignments, split_sizes = splits.random_split(
        _read_embeddings(spark, data_dir).select("record_id"), "record_id"
    )
    return assignments.withColumn("n_test", lit(split_sizes[TEST]).cast("bigint"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records into train, validation and test sets of exact sizes, stratified by cohort."""
    records = _read_embeddings(spark, data_dir).select("record_id", "cohort")
    assignments, split_sizes = splits.stratified_split(records, "record_id", "cohort")
    return assignments.withColumns(
        {f"n_{split}": lit(split_sizes[split]).cast("bigint") for split in (TEST, VAL)}
    )


def embedding_table_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten both cohorts' embedding maps into one labelled row per record and named feature.

    Writes the same data in wide format to the CSV ``labelled_features``, and records with no label
    or no non-empty vector to ``rejected_records``.
    """
    output = OutputFolder(spark, output_dir)
    has_values = exists(map_values(EMBEDDING_COLUMN), lambda vector: size(vector) > 0)
    valid_records = output.set_aside(
        "rejected_records",
        _read_embeddings(spark, data_dir),
        label().isNotNull() & has_values,
    )
    records = ensure_parallelism(
        valid_records.select("record_id", label().alias("label"), EMBEDDING_COLUMN),
        "record_id",
    )

    vectors = valid_records.select(
        explode(EMBEDDING_COLUMN).alias("layer", "vector")
    ).filter(size("vector") > 0)
    layer_lengths = collect_bounded(
        vectors.groupBy("layer").agg(F.max(size("vector"))), MAX_LAYERS, "layers"
    )
    output.write_lines(
        "labelled_features", to_labelled_csv_lines(records, dict(sorted(layer_lengths)))
    )

    feature = feature_name("layer", "position").alias("feature")
    value = nanvl("value", lit(None)).alias("value")
    return explode_embeddings(records, EMBEDDING_COLUMN).select(
        "record_id", feature, "label", value
    )


def to_labelled_csv_lines(
    records: DataFrame, layer_lengths: dict[str, int]
) -> DataFrame:
    """Format records as CSV lines: ``record_id``, one field per position up to each layer's length, and ``label``."""
    return to_wide_csv_lines(
        records, "record_id", EMBEDDING_COLUMN, "label", layer_lengths
    )


def features() -> Column:
    """Return the embedding of ``LAYER``, which models use as the feature vector."""
    return try_element_at(EMBEDDING_COLUMN, lit(LAYER))


def has_valid_vector(width: int = WIDTH) -> Column:
    """Return a predicate that is true when the feature vector is present and has ``width`` finite values."""
    return is_finite_vector(features(), width)


def label() -> Column:
    """Return the class label: 0 for the ``low`` cohort, 1 for ``med``, otherwise null."""
    return label_by_value("cohort", COHORT_LABELS)


def is_trainable() -> Column:
    """Return a predicate that is true when a record has both a label and a valid feature vector."""
    return col("cohort").isin(*COHORT_LABELS) & has_valid_vector()


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protein_embeddings")


def _vectors(spark: SparkSession, data_dir: str, width: int = WIDTH) -> DataFrame:
    return (
        _read_embeddings(spark, data_dir)
        .filter(has_valid_vector(width))
        .select("record_id", features().alias("features"))
    )
