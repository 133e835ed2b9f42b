"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from sample text. A text compresses best
with the dictionary whose words and spellings it shares.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm.frames import (
    Columns,
    Texts,
    rows_to_columns,
    sample_per_group,
    map_texts,
)
from loanflow.session import create_small_dataframe
from loanflow.sources.storage import replace_table

UNDETERMINED = "und"
MAX_LANGUAGES = 300
# Map ASCII digits and punctuation to spaces, as they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Zstandard stores a short text raw unless compression saves space; padding ensures that it does.
_PADDING = bytes(64)
# A frame cannot reference the dictionary beyond its window, so texts are compressed in segments.
_SEGMENT_BYTES = 1 << 14


@dataclass(frozen=True)
class LanguageDictionaries:
    """Sample text keyed by language, in descending order of language frequency."""

    contents: dict[str, bytes]

    @classmethod
    def fit(
        cls, docs: DataFrame, docs_per_language: int = 500, excerpt_chars: int = 500
    ) -> Self:
        """Build dictionaries from rows with a non-null ``lang`` and a text containing a letter.

        Each dictionary concatenates excerpts from at most ``docs_per_language`` documents. Both the
        documents and the excerpt offsets are sampled by hash. Raises ``ValueError`` if there are
        more than ``MAX_LANGUAGES`` languages.
        """
        valid_docs = docs.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        num_offsets = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
        start = F.pmod(F.xxhash64("text"), num_offsets).cast("int") + 1
        excerpt = (
            F.substring("text", start, excerpt_chars).cast("binary").alias("excerpt")
        )
        excerpts = valid_docs.select("doc_id", "lang", excerpt)
        languages = (
            sample_per_group(
                excerpts, docs_per_language, per="lang", keys=("doc_id", "excerpt")
            )
            .groupBy("lang")
            .agg(F.sort_array(F.collect_set("excerpt")).alias("excerpts"))
            .join(docs.groupBy("lang").count(), "lang")
            .orderBy(F.desc("count"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        return cls(
            {
                row.lang: _normalise_text(b" ".join(row.excerpts)) + _PADDING
                for row in languages
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Predict each row's language by compressing all its text segments with every dictionary.

        ``best_lang`` has the smallest compressed size; ties go to the more frequent language.
        ``margin`` is the fraction of bytes it saves over the runner-up or over using no dictionary,
        whichever is smaller. ``language`` is ``best_lang``, or ``und`` if the margin is below
        ``min_margin``.

        A text that is null or has no letters is ``und`` with a margin of 0, as is any text if no
        language was learned. Every row gets a prediction, even if its id is null or duplicated.
        """
        predictions = map_texts(docs, self._guesses, "best_lang string, margin double")
        accepted_lang = F.when(F.col("margin") >= min_margin, F.col("best_lang"))
        return predictions.withColumn("language", accepted_lang.otherwise(UNDETERMINED))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        rows = [(rank, *entry) for rank, entry in enumerate(self.contents.items())]
        table = create_small_dataframe(
            spark, rows, "rank int, lang string, content binary"
        )
        replace_table(table, model_dir, "language_dictionaries")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        rows = spark.read.parquet(
            f"{model_dir}/language_dictionaries.parquet"
        ).collect()
        return cls({lang: bytes(content) for _, lang, content in sorted(rows)})

    def _guesses(self, texts: Texts) -> Columns:
        languages = list(self.contents)
        compressors = [
            _build_compressor(content) for content in (*self.contents.values(), None)
        ]

        def predict_language(text: bytes | None) -> tuple[str, float]:
            if not (
                languages
                and text
                and any(map(str.isalpha, text.decode(errors="replace")))
            ):
                return UNDETERMINED, 0.0
            segments = _split_into_segments(_normalise_text(text))
            sizes = [
                sum(len(compressor.compress(segment)) for segment in segments)
                for compressor in compressors
            ]
            best_index = int(np.argmin(sizes[:-1]))
            best_size = sizes.pop(best_index)
            return languages[best_index], max(1 - best_size / min(sizes), 0.0)

        return rows_to_columns(
            ("best_lang", "margin"), [predict_language(text) for text in texts]
        )


def _normalise_text(text: bytes) -> bytes:
    return b" ".join([b"", *text.lower().translate(_LETTERS_ONLY).split(), b""])


def _split_into_segments(text: bytes) -> list[bytes]:
    starts = range(0, len(text), _SEGMENT_BYTES)
    return [text[start : start + _SEGMENT_BYTES] + _PADDING for start in starts]


def _build_compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    """Build a compressor that indexes the whole dictionary and finds matches as short as a word."""
    dictionary = content and zstandard.ZstdCompressionDict(
        content, zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        window_log=19,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=4,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
