"""Logistic regression predicting high income from census fields. Results are empty if training lacks either class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, when

from fitloom.functions.numeric import sigmoid
from fitloom.operators.bounded import create_empty_df, create_small_df
from fitloom.operators.encoding import Encoder, fit_encoder
from fitloom.operators.learning.design import Design
from fitloom.operators.learning.linear import LinearSetting, fit_linear, quickest_solver
from fitloom.operators.ranking import add_global_row_number
from fitloom.operators.splits import TEST, TRAIN
from fitloom.plans.census.fields import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    distinct_profile,
    is_usable,
    prepare_labelled_rows,
    write_profile,
)
from fitloom.plans.results.reports import convergence_table
from fitloom.session import run_concurrently
from fitloom.sources import formats
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.split_files import read_lines
from fitloom.sources.tables import read_table

__all__ = [
    "income_logistic_l2",
    "income_logistic_l1",
    "income_sweep_job",
    "income_penalty_curves",
    "income_files_job",
]

# The max_iter values evaluated in the sweep.
ITERATION_CAPS = (20, 50, 100, 500, 1000, 2000, 4000, 7000)
_CONVERGENCE_SETTING = LinearSetting(max_iter=None)


def income_logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularised model on the training split and predict each person's probability of high income."""
    design, _ = _encode_features(
        read_table(spark, data_dir, "census").filter(is_usable())
    )
    with design:
        if len(design.labels(TRAIN)) < 2:
            schema = "row_id bigint, origin string, label boolean, probability double, predicted boolean"
            return create_empty_df(spark, schema)
        scored_df = fit_linear(
            design, [_CONVERGENCE_SETTING], quickest_solver(design.width)
        ).margins(design)
    probability = sigmoid(col("margins")[0])
    return scored_df.select(
        "row_id",
        col("split").alias("origin"),
        col("label").cast("boolean"),
        probability.alias("probability"),
        (probability > 0.5).alias("predicted"),
    )


def income_logistic_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L1-regularised model and return its feature weights, which are 0 for unselected features."""
    design, encoder = _encode_features(
        read_table(spark, data_dir, "census").filter(is_usable())
    )
    with design:
        if len(design.labels(TRAIN)) < 2:
            return create_empty_df(spark, "feature string, weight double")
        model = fit_linear(
            design,
            [_CONVERGENCE_SETTING],
            quickest_solver(design.width, "l1"),
            penalty="l1",
        )
    return model.named_weights(encoder.feature_names())


def income_sweep_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    caps: Sequence[int] = ITERATION_CAPS,
    solver: str = "lbfgs",
) -> DataFrame:
    """Profile and encode the census data, and return the L2 model's accuracy for each iteration limit.

    ``caps`` lists the ``max_iter`` values for ``solver`` (``lbfgs`` or ``newton``). Writes ``rejected_rows``,
    ``distinct_profile`` as CSV, and ``accuracies`` as a headerless matrix.
    """
    output = OutputFolder(spark, output_dir)
    valid_df = output.set_aside(
        "rejected_rows", read_table(spark, data_dir, "census"), is_usable()
    )
    encoded, _ = run_concurrently(
        spark,
        lambda: _encode_features(valid_df),
        lambda: distinct_profile(spark, data_dir, output.root),
    )
    design, _ = encoded
    with design:
        sizes = design.size(TRAIN), design.size(TEST), design.width
        rows = [
            (max_iter, *sizes, *accuracies)
            for max_iter, *accuracies in _sweep(design, caps, solver, "l2")
        ]
    schema = "max_iter int, n_train bigint, n_test bigint, n_features bigint, train_acc double, test_acc double"
    result_df = create_small_df(spark, rows, schema)
    output.write_matrix(
        "accuracies", result_df.select("max_iter", "train_acc", "test_acc")
    )
    return result_df


def income_penalty_curves(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = (1, 2, 3, 5, 10, *ITERATION_CAPS),
    solver: str = "newton",
) -> DataFrame:
    """Return L1 and L2 convergence curves for ``solver``: accuracy by penalty, iteration limit and split."""
    design, _ = _encode_features(
        read_table(spark, data_dir, "census").filter(is_usable())
    )
    with design:
        rows = [
            (penalty, max_iter, split, accuracy)
            for penalty in ("l1", "l2")
            for max_iter, *accuracies in _sweep(design, caps, solver, penalty)
            for split, accuracy in zip((TRAIN, TEST), accuracies)
        ]
    return create_small_df(
        spark, rows, "penalty string, max_iter int, split string, accuracy double"
    )


def income_files_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str = "",
    solver: str = "lbfgs",
) -> DataFrame:
    """Train and save an L2 model from raw census files, and predict each valid line's probability of high income.

    Reads from ``files_dir`` if given, otherwise from ``landed_files``. Lines whose income value ends in a
    period form the test split. Writes ``rejected_lines``, ``distinct_profile``, ``accuracies`` by iteration
    limit and their ``convergence`` table, and the final ``model`` with its ``feature_layout``.
    """
    output = OutputFolder(spark, output_dir)
    files_df = (
        read_lines(spark, files_dir, "*census.txt")
        if files_dir
        else read_table(spark, data_dir, "landed_files")
    )
    valid_df = output.quarantine(
        "rejected_lines", formats.census_lines(files_df, require_numbers=True)
    ).filter("ok")
    origin = when(col("income").endswith("."), TEST).otherwise(TRAIN)
    census_df, row_count = add_global_row_number(
        valid_df.withColumn("origin", origin), ["file_path", "line_no"], "row_id"
    )
    labelled_df = prepare_labelled_rows(census_df).withColumnRenamed("origin", "split")
    encoder = fit_encoder(
        labelled_df.filter(col("split") == TRAIN), NUMERIC_FIELDS, CATEGORICAL_FIELDS
    )
    write_profile(census_df, output)
    encoder.save(output)

    sweep_rows = []
    weights_df = create_empty_df(spark, "feature string, weight double")
    scored_df = create_empty_df(
        spark, "row_id bigint, split string, label int, margins array<double>"
    )
    with Design(
        encoder.with_slots(labelled_df), "row_id", encoder.width, row_count
    ) as design:
        if len(design.labels(TRAIN)) > 1:
            models = fit_linear(
                design,
                [LinearSetting(max_iter=max_iter) for max_iter in ITERATION_CAPS],
                solver,
            )
            sweep_rows = zip(
                ITERATION_CAPS, *models.accuracies(design, (TRAIN, TEST)).values()
            )
            weights_df = models.named_weights(
                encoder.feature_names(), len(ITERATION_CAPS) - 1
            )
            scored_df = models.margins(design)
    output.write_table("model", weights_df)
    output.write_matrix(
        "accuracies",
        create_small_df(
            spark, sweep_rows, "max_iter int, train_acc double, test_acc double"
        ),
    )
    convergence_table(
        formats.parse_sweeps(output.as_landed("accuracies", f"l2_{solver}_sweep.csv")),
        output,
    )

    probability = sigmoid(element_at("margins", -1))
    prediction_columns = (
        col("label").cast("boolean"),
        probability.alias("probability"),
        (probability > 0.5).alias("predicted"),
    )
    return census_df.join(scored_df, "row_id").select(
        "file_path", "line_no", "split", *prediction_columns
    )


def _encode_features(valid_df: DataFrame) -> tuple[Design, Encoder]:
    labelled_df = prepare_labelled_rows(valid_df).withColumnRenamed("origin", "split")
    encoder = fit_encoder(labelled_df, NUMERIC_FIELDS, CATEGORICAL_FIELDS)
    return (
        Design(
            encoder.with_slots(labelled_df),
            "row_id",
            encoder.width,
            labelled_df.count(),
        ),
        encoder,
    )


def _sweep(
    design: Design, caps: Sequence[int], solver: str, penalty: str
) -> list[tuple]:
    if len(design.labels(TRAIN)) < 2:
        return []
    models = fit_linear(
        design,
        [LinearSetting(max_iter=max_iter) for max_iter in caps],
        solver,
        penalty=penalty,
    )
    accuracies = models.accuracies(design, (TRAIN, TEST))
    return list(zip(caps, accuracies[TRAIN], accuracies[TEST]))
