"""Jobs that run the text operators on a folder with ``documents``, ``labels`` and ``benchmark``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm.decontamination import find_benchmark_items
from loanflow.llm.jaccard_join import find_similarity_groups
from loanflow.llm.language import LanguageDictionaries
from loanflow.llm.licenses import scan_licenses
from loanflow.llm.mixing import mix_sources
from loanflow.llm.passages import remove_repeated_passages
from loanflow.llm.quality_rules import apply_quality_rules
from loanflow.llm.secret_examples import generate_synthetic_findings
from loanflow.llm.secret_scan import SecretScanner
from loanflow.llm.toxicity import ToxicityClassifier
from loanflow.llm.weak_labels import QualityScorer

__all__ = [
    "near_duplicate_groups",
    "benchmark_leaks",
    "document_languages",
    "source_mix",
    "license_report",
    "deduplicated_passages",
    "quality_verdicts",
    "toxicity_scores",
    "quality_scores",
    "redacted_secrets",
]

TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as text, modulo ``folds``, is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the documents whose 5-word shingles have a Jaccard similarity of 0.75 or more."""
    return find_similarity_groups(read_corpus_table(spark, input_dir))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair each benchmark item with documents containing at least 75% of its 5-word shingles."""
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    return find_benchmark_items(read_corpus_table(spark, input_dir), benchmark)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language with dictionaries built from a 75% training split.

    ``lang_pred`` is the top prediction and ``score`` its margin. ``rejected`` flags predictions
    whose margin is too small to be reliable.
    """
    docs = read_corpus_table(spark, input_dir)
    held_out = in_fold(2, 4)
    predictions = LanguageDictionaries.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") != F.col("best_lang")).alias("rejected"),
    )


def source_mix(
    spark: SparkSession,
    input_dir: str,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    size: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle the documents so that each source has its target share.

    Without ``weights``, a source's share is proportional to the square root of its size.
    """
    return mix_sources(
        read_corpus_table(spark, input_dir), weights, epochs, seed=seed, size=size
    )


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each document's licence phrases and recognised notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the phrase matches.
    ``labels`` also includes the notice labels, and ``score`` is the highest notice score, or 0.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, input_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start_word").alias("first_word"),
        F.array_max("phrases.start_word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that already appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, input_dir))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the documents that pass the base rules and are not isolation forest outliers."""
    labels = read_corpus_table(spark, input_dir, "labels")
    return apply_quality_rules(read_corpus_table(spark, input_dir), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, input_dir)
    held_out = in_fold(1, 3)
    labels = read_corpus_table(spark, input_dir, "labels").filter(~held_out)
    scores = ToxicityClassifier.fit(docs, labels).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality with a model trained only on heuristic weak labels."""
    docs = read_corpus_table(spark, input_dir)
    return QualityScorer.fit(docs).score(docs)


def redacted_secrets(
    spark: SparkSession, input_dir: str, findings: str | None = None
) -> DataFrame:
    """Redact the credentials in every document, using its ``source`` as the file path.

    The scanner is trained on the reviewed findings at the ``findings`` path, or on synthetic
    findings if no path is given.
    """
    training_findings = (
        spark.read.parquet(findings) if findings else generate_synthetic_findings(spark)
    )
    scanner = SecretScanner.fit(training_findings)
    redacted = scanner.redact(read_corpus_table(spark, input_dir), path="source")
    return redacted.select("doc_id", "n_candidates", "n_secrets", "secrets", "text")
