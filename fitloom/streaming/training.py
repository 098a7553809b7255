"""Streaming monitor for the epoch logs of training runs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    max_by,
    struct,
    when,
)

from fitloom.functions.numeric import is_finite
from fitloom.operators.joins import lookup_join, measured
from fitloom.operators.ranking import get_last_per_group
from fitloom.operators.stopping import LOSS_PATIENCE
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.stored import IncrementalTable
from fitloom.sources.tables import stream_table
from fitloom.streaming.runner import run_available_now

__all__ = ["stream_training_monitor"]


def stream_training_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor incoming epoch logs and flag training runs whose validation loss has stopped improving.

    Epochs are upserted: a newer log replaces the earlier row even if its loss is worse, so a run's best
    epoch can revert to an earlier one. All epochs are therefore stored, and each micro-batch recomputes
    ``run_states`` only for the runs it affects.
    """
    output = OutputFolder(spark, output_dir)
    epoch_schema = "run_id bigint, epoch_no int, log_id bigint, val_loss double"
    state_schema = (
        "run_id bigint, n_epochs bigint, last_epoch int, best_epoch int, best_loss double, "
        "since_best bigint, stalled boolean, batch_no bigint"
    )
    epochs_table = IncrementalTable(output, "epochs", epoch_schema, _get_latest_epochs)
    states_table = IncrementalTable(
        output,
        "run_states",
        state_schema,
        lambda df: get_last_per_group(df, ["run_id"], ["batch_no"]),
    )

    def write_batch(logs: DataFrame, batch_id: int) -> None:
        affected_runs_df = epochs_table.put(batch_id, logs).select("run_id").distinct()
        candidate_epochs_df = epochs_table.read().filter(
            build_range_filter(affected_runs_df, "run_id")
        )
        affected_epochs_df = lookup_join(
            candidate_epochs_df, measured(affected_runs_df), "run_id", "left_semi"
        )
        states_table.put(
            batch_id,
            run_states(affected_epochs_df).withColumn("batch_no", lit(batch_id)),
        )

    logs = stream_table(spark, data_dir, "epoch_logs").select(
        "run_id", "epoch_no", "log_id", "val_loss"
    )
    run_available_now(logs, output, write_batch)
    return states_table.publish("* EXCEPT (batch_no)")


def build_range_filter(ids_df: DataFrame, id_col: str, max_ranges: int = 32) -> Column:
    """Build a filter of up to ``max_ranges`` tight ranges covering all ids, for Parquet predicate pushdown.

    Active runs have ids that are close together, and a late row for an old run adds only its own range.
    """
    min_id, max_id = ids_df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return lit(False)
    bucket = floor(
        (col(id_col).cast("double") - float(min_id))
        * (max_ranges - 1)
        / float(max_id - min_id + 1)
    )
    bounds = ids_df.groupBy(bucket).agg(F.min(id_col), F.max(id_col)).collect()
    return reduce(
        or_, (col(id_col).between(lower, upper) for _, lower, upper in bounds)
    )


def run_states(epochs_df: DataFrame) -> DataFrame:
    """Compute each run's epoch count, best epoch and epochs since the best, given one row per run and epoch."""
    best = F.min(when(is_finite("val_loss"), struct("val_loss", "epoch_no")))
    best_epochs_df = epochs_df.groupBy("run_id").agg(
        best["epoch_no"].alias("best_epoch"), best["val_loss"].alias("best_loss")
    )
    joined_df = lookup_join(epochs_df, measured(best_epochs_df), "run_id")
    since_best = count_if(expr("best_epoch IS NULL OR epoch_no > best_epoch"))
    return joined_df.groupBy("run_id", "best_epoch", "best_loss").agg(
        count("*").alias("n_epochs"),
        F.max("epoch_no").alias("last_epoch"),
        since_best.alias("since_best"),
        (since_best >= LOSS_PATIENCE.patience).alias("stalled"),
    )


def _get_latest_epochs(logs: DataFrame) -> DataFrame:
    latest_aggs = F.max("log_id").alias("log_id"), max_by("val_loss", "log_id").alias(
        "val_loss"
    )
    return (
        logs.groupBy("run_id", "epoch_no")
        .agg(*latest_aggs)
        .sortWithinPartitions("run_id")
    )
