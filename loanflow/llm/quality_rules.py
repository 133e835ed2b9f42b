"""Quality filtering using two fixed rules and an isolation forest trained on text statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.frames import Columns, sample_per_group, map_batches, with_label
from loanflow.llm.isolation_forest import IsolationForest
from loanflow.llm.text_statistics import RATIOS, ratio, compute_text_statistics
from loanflow.sources.storage import materialize_to_parquet

# Number of equal steps from 0 to 1 in the threshold search grid.
_THRESHOLD_STEPS = 1000


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_training_rows: int = 25_600,
) -> DataFrame:
    """Return each row's text statistics, ``base_failed``, ``anomaly_score`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty
    texts), or if more than ``max_repeat_percent`` of its words are in repeated windows. Other texts
    are kept unless their anomaly score exceeds the threshold from ``calibrate_threshold``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). The forest is trained only on good
    documents, up to ``max_training_rows``, because low-quality ones form clusters that would mask
    them as anomalies. Without at least two good documents and one bad one, only the base rules
    apply. Every input row gets a result, even with a null or duplicate id.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    statistics = materialize_to_parquet(
        compute_text_statistics(docs).withColumn("base_failed", base_failed)
    )
    features = statistics.withColumn("point", F.array(*map(ratio, RATIOS)))

    positives = with_label(
        features.filter("NOT base_failed"), labels, "quality"
    ).filter("label = 1")
    sample = sample_per_group(
        positives.select("doc_id", "label", "point"), max_training_rows, "label"
    )
    forest = IsolationForest.fit(
        np.array(sorted(sample.toArrow()["point"].to_pylist()))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            matrix = batch["point"].flatten().to_numpy().reshape(-1, len(RATIOS))
            yield dict(
                zip(batch.column_names, batch.columns),
                anomaly_score=forest.scores(matrix),
            )

    schema = f"{statistics.schema.toDDL()}, anomaly_score double"
    scored = materialize_to_parquet(map_batches(features, score_batches, schema))
    threshold = calibrate_threshold(
        with_label(scored.filter("NOT base_failed"), labels, "quality")
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    )


def calibrate_threshold(labelled: DataFrame) -> float:
    """Return the ``anomaly_score`` threshold that misclassifies the fewest labelled rows.

    Ties resolve to the middle candidate, or to 1 if rejecting nothing is also optimal.
    """
    score_bin = F.ceil(F.col("anomaly_score") * _THRESHOLD_STEPS).alias("step")
    counts = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for label, bin_idx, count in labelled.groupBy("label", score_bin).count().collect():
        counts[label, bin_idx] = count
    false_positives, true_positives = counts.cumsum(axis=1)
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return (
        1.0
        if best_bins[-1] == _THRESHOLD_STEPS
        else float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)
    )
