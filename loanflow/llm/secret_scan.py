"""Detect credentials: broad regexes find candidates and a random forest filters false positives.

The forest is trained with MLlib and shipped to the executors, so scanning needs no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise, product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm.frames import Columns, Texts, map_batches, map_text_column
from loanflow.llm.portable_forest import PortableForest
from loanflow.llm.saved_models import load_arrays, save_arrays
from loanflow.sources.storage import materialize_to_parquet

# A reviewed finding: the candidate, its surrounding text, its source path and its label.
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
# Words commonly used in identifiers and placeholders.
DICTIONARY = tuple("""
    access account admin api app application auth base bucket buffer build cache change check class
    client cloud code config connection content context controller create data database default
    delete demo dev dummy email enter error event example factory fake file format get handler here
    home host http index input insert internal item key list load local login main manager message
    model name new node number object output page password path placeholder private production
    project provider public query read replace request resource response result sample secret server
    service session set source state storage string system table test text the this time token type
    update user value version view with write your
    """.split())
# Documented key prefixes of well-known services.
CLOUD_KEY_PREFIXES = ("AKIA", "ASIA")
TOKEN_PREFIXES = (
    "AIza",
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "pypi-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Keywords that follow a credential name in code and config in place of an actual value.
KEYWORDS = (
    "null",
    "none",
    "nil",
    "undefined",
    "true",
    "false",
    "yes",
    "no",
    "on",
    "off",
    "str",
    "string",
    "int",
    "bytes",
    "required",
    "optional",
    "redacted",
    "hidden",
    "todo",
)
_PROVIDER_KEY_PATTERN = re.compile(
    f"({'|'.join(CLOUD_KEY_PREFIXES)})[A-Z0-9]{{16}}|({'|'.join(TOKEN_PREFIXES)}).{{16,}}"
)
# Context words that indicate a credential, and those that indicate a non-secret value.
_CONTEXT_PATTERNS = (
    re.compile(r"token|secret|key$|passw|pwd|credential|auth$|authoriz|bearer|private"),
    re.compile(
        r"^(commit|sha|md|checksum|digest|hash|etag|revision|id|uuid|build|version|public|image"
        r"|fingerprint|integrity)$"
    ),
)
# Path fragments that indicate real config, and those that indicate samples or generated files.
_PATH_PATTERNS = (
    re.compile(r"config|\.env|setting|credential|secret|deploy"),
    re.compile(r"test|example|sample|fixture|mock|lock"),
)
_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NON_WORD_PATTERN = re.compile(r"\d[+/_-]*[A-Za-z]|[A-Za-z][+/_-]*\d|[a-z][A-Z]")
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[=:][ \t]*(?:["']([^\s"']{8,})["']|(?!//)([!#-&(-~]{8,}))"""
)
_ASSIGNMENT_OPERATOR_PATTERN = re.compile(r":=|=>|=+|:")
# The value after a credential name: a quoted string, or one word after any HTTP auth scheme.
_NAMED_VALUE_PATTERN = re.compile(
    r"""[ \t]*+(?:"((?:\\.|[^"\\\n])++)"|'((?:\\.|[^'\\\n])++)'"""
    r"""|(?!//)(?:(?:Basic|Bearer|Token)[ \t]+)?["']?([^\s"']+))"""
)
_URL_USER_PATTERN = r"://[^\s:/@]*:"
_URL_PASSWORD_PATTERN = re.compile(rf"{_URL_USER_PATTERN}([^\s/@]+)@")
_PEM_KEY_PATTERN = re.compile(
    r"PRIVATE KEY-----\s++((?:\s*+[A-Za-z0-9+/=]++)++)\s++-----END"
)
_CONTEXT_CHARS = 60
_CONTEXT_WORDS = 3
_CANDIDATE_BATCH_SIZE = 1000
_SPANS_TYPE = "array<struct<start int, end int, probability double>>"
_TRANSITIONS = list(product("aA0.", repeat=2))


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return sorted spans of long non-words, assigned values, URL passwords and PEM key bodies.

    Only values assigned to a credential name may overlap other spans, so that a key inside a phrase
    is still scored separately.
    """
    spans = [
        match.span()
        for match in _TOKEN_PATTERN.finditer(text)
        if _NON_WORD_PATTERN.search(match[0])
        or _PROVIDER_KEY_PATTERN.fullmatch(match[0])
    ]
    for pattern in (_URL_PASSWORD_PATTERN, _PEM_KEY_PATTERN):
        spans += [match.span(1) for match in pattern.finditer(text)]
    for match in _ASSIGNED_VALUE_PATTERN.finditer(text):
        if match[1] or _follows_credential(text, match.start()):
            spans.append(match.span(match.lastindex))
    disjoint_spans = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not disjoint_spans or start >= disjoint_spans[-1][1]:
            disjoint_spans.append((start, end))
    return sorted({*disjoint_spans, *_find_credential_values(text)})


def _find_credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each non-empty value assigned to a credential name."""
    end = 0
    for operator in _ASSIGNMENT_OPERATOR_PATTERN.finditer(text):
        if operator.start() >= end and _follows_credential(text, operator.start()):
            if value := _NAMED_VALUE_PATTERN.match(text, operator.end()):
                # A quoted string may contain nested assignments.
                end = value.end() if value[3] else operator.end()
                yield value.span(value.lastindex)


def _follows_credential(text: str, offset: int) -> bool:
    name = _tokenize(text[max(offset - _CONTEXT_CHARS, 0) : offset])[-1:]
    return any(map(_CONTEXT_PATTERNS[0].search, name))


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[a-z]+", text.lower())


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else "."


class CandidateFeatures:
    """Extracts a candidate's length, character, dictionary, path and context features."""

    def __init__(self, dictionary: Sequence[str]):
        self.words = tuple(dictionary)
        longest_first = sorted(dictionary, key=len, reverse=True)
        self._dictionary = re.compile(
            "|".join(map(re.escape, longest_first)), re.IGNORECASE
        )

    def __call__(self, value: str, before: str, after: str, path: str) -> list[float]:
        length = max(len(value), 1)
        num_bigrams = max(len(value) - 1, 1)
        transitions = Counter(pairwise(map(_character_class, value)))
        entropy = -sum(
            n / length * math.log2(n / length) for n in Counter(value).values()
        )
        words_before = _tokenize(before[-_CONTEXT_CHARS:])
        words_after = _tokenize(after[:_CONTEXT_CHARS])
        contexts = (
            words_before[-1:],
            words_before[-_CONTEXT_WORDS:],
            words_after[:_CONTEXT_WORDS],
        )
        return [
            len(value),
            entropy,
            sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(value)) / num_bigrams,
            sum(count for (a, b), count in transitions.items() if a != b) / num_bigrams,
            *(transitions[pair] / num_bigrams for pair in _TRANSITIONS),
            sum(map(len, self._dictionary.findall(value))) / length,
            float(bool(_PROVIDER_KEY_PATTERN.fullmatch(value))),
            *(float(bool(pattern.search(path.lower()))) for pattern in _PATH_PATTERNS),
            float(bool(re.search(f"{_URL_USER_PATTERN}$", before))),
            *(
                sum(bool(pattern.search(word)) for word in words)
                for pattern, words in product(_CONTEXT_PATTERNS, contexts)
            ),
            value.count(" "),
            float(before.rstrip(" \t").endswith(("=", '"', "'"))),
            float(any("passw" in word or "pwd" in word for word in words_before[-1:])),
            float(value.lower().rstrip(",;:)}") in KEYWORDS),
        ]


@dataclass(frozen=True)
class SecretScanner:
    features: CandidateFeatures
    forest: PortableForest | None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        num_trees: int = 40,
    ) -> Self:
        """Train on all ``findings``, which have the columns of ``FINDINGS_SCHEMA``.

        Null strings are treated as empty, and unlabelled rows are dropped. Unless both classes are
        present, no model is trained and every candidate is reported as a secret.
        """
        features = CandidateFeatures(dictionary)

        def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                strings = (column.to_pylist() for column in batch.columns[:4])
                yield {
                    "label": batch["label"],
                    "features": list(map(features, *strings)),
                }

        label = F.col("is_secret").cast("double").alias("label")
        labelled_df = (
            findings.select("value", "before", "after", "path", label)
            .fillna("")
            .dropna()
        )
        train_df = materialize_to_parquet(
            map_batches(
                labelled_df, extract_features, "label double, features array<double>"
            )
        )
        if train_df.select("label").distinct().count() < 2:
            return cls(features, None)
        # Coarse bins would group placeholders with random keys that repeat a few characters.
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=10,
            maxBins=128,
            featureSubsetStrategy="onethird",
            seed=0,
        )
        forest = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        return cls(features, PortableForest.of(findings.sparkSession, forest))

    def scan(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return each candidate's ``doc_id``, ``start``, ``end`` and secret ``probability``.

        Positions are zero-based character offsets. ``path`` names the source path column.
        Null and empty texts have no candidates, null paths are treated as empty, and rows with
        null or duplicate ids are still scanned.
        """

        def score_texts(texts: Texts, paths: Sequence[str]) -> list[list[tuple]]:
            return [
                list(self._rated(_decode_text(text), doc_path))
                for text, doc_path in zip(texts, paths)
            ]

        return docs.select(
            "doc_id",
            F.inline(
                map_text_column(docs, score_texts, _SPANS_TYPE, _path_column(path))
            ),
        )

    def redact(
        self,
        docs: DataFrame,
        path: str | None = None,
        threshold: float = 0.5,
        mask: str = "[SECRET]",
    ) -> DataFrame:
        """Replace each candidate whose probability is at least ``threshold`` with ``mask``.

        Preserves all rows and columns. Adds ``n_candidates``, ``n_secrets`` and ``secrets`` (spans
        in the original text), overwriting any columns with those names. Overlapping secrets are
        merged and counted once.
        """

        def redact_text(
            data: bytes | None, doc_path: str
        ) -> tuple[int, list[tuple], bytes | None]:
            text = _decode_text(data)
            scored_spans = list(self._rated(text, doc_path))
            secrets = _merged([span for span in scored_spans if span[2] >= threshold])
            if not secrets:
                return len(scored_spans), secrets, None
            offsets = [
                0,
                *(offset for secret in secrets for offset in secret[:2]),
                len(text),
            ]
            masked = mask.join(text[start:end] for start, end in batched(offsets, 2))
            return len(scored_spans), secrets, masked.encode(errors="surrogateescape")

        schema = f"struct<candidates long, spans {_SPANS_TYPE}, masked binary>"
        result_col = map_text_column(
            docs,
            lambda *columns: list(map(redact_text, *columns)),
            schema,
            _path_column(path),
        )
        return docs.withColumn("secrets", result_col).withColumns(
            {
                "text": F.coalesce(F.col("secrets.masked").cast("string"), "text"),
                "n_candidates": F.col("secrets.candidates"),
                "n_secrets": F.size("secrets.spans").cast("long"),
                "secrets": F.col("secrets.spans"),
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the dictionary and trees. No values from the findings are stored."""
        nodes = vars(self.forest) if self.forest else {}
        save_arrays(
            spark, folder, "secret_scanner", dictionary=self.features.words, **nodes
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        nodes = load_arrays(spark, folder, "secret_scanner")
        features = CandidateFeatures(nodes.pop("dictionary").tolist())
        return cls(features, PortableForest(**nodes) if nodes else None)

    def _rated(self, text: str, path: str) -> Iterator[tuple[int, int, float]]:
        def extract_features(start: int, end: int) -> list[float]:
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            return self.features(
                text[start:end], before, text[end : end + _CONTEXT_CHARS], path
            )

        for spans in batched(find_candidate_spans(text), _CANDIDATE_BATCH_SIZE):
            feature_matrix = np.array([extract_features(*span) for span in spans])
            probabilities = (
                self.forest.probabilities(feature_matrix)
                if self.forest
                else np.ones(len(spans))
            )
            yield from (
                (*span, probability) for span, probability in zip(spans, probabilities)
            )


def _merged(secrets: Sequence[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    merged = []
    for start, end, probability in secrets:
        if merged and start < merged[-1][1]:
            start, prev_end, prev_probability = merged.pop()
            end = max(end, prev_end)
            probability = max(probability, prev_probability)
        merged.append((start, end, probability))
    return merged


def _decode_text(text: bytes | None) -> str:
    return (text or b"").decode(errors="surrogateescape")


def _path_column(column: str | None) -> Column:
    path_col = F.col(column).cast("string") if column else F.lit("")
    return F.coalesce(path_col, F.lit("")).alias("path")
