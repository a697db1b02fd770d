"""Secret scanning: broad regexes find candidate credentials, and a random forest filters out false positives.

The forest is trained on labelled findings. Its features include a candidate's length, character-class transitions,
dictionary coverage, path words and surrounding words.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    transform,
    xxhash64,
)

from ordermill.llm.corpus import clean_text, store

# One regex per candidate kind, whose only capture group is the candidate. On overlap, the earlier kind has priority.
_PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=]{16,}(?:\s+[A-Za-z0-9+/=]{4,})*)",
    "url_password": r"://[^\s/:@]*:([^\s/@]{4,})@",
    "assignment": r"""(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth)["']?[ \t]*(?:=>|:=|[:=])[ \t]*["']?([^\s"',;]{6,})""",
    "token": r"([A-Za-z0-9_+/-]{16,}(?:\.[A-Za-z0-9_+/-]{8,})*={0,2})",
}
_COMPILED = {kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()}

# A long natural-language word is not a candidate unless it is assigned to a credential name.
_PLAIN_WORD = re.compile("[A-Z]?[a-z]+")

_CONTEXT_CHARS = 60
_WORDS_BEFORE = 3
_WORDS_AFTER = 2
_SHORTEST_WORD, _LONGEST_WORD = 4, 16
_TRANSITIONS = tuple(product(("lower", "upper", "digit", "other"), repeat=2))

_FINDING_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        *((name, pa.string()) for name in ("kind", "value", "before", "after")),
        ("shape", pa.list_(pa.float64())),
    ]
)


def load_vocabulary_words(tokenizer_path: str) -> frozenset[str]:
    """Load a dictionary of whole words from a ``tokenizers`` vocabulary that uses end-of-word markers."""
    vocabulary = json.loads(Path(tokenizer_path).read_bytes())["model"]["vocab"]
    return frozenset(
        entry.removesuffix("</w>")
        for entry in vocabulary
        if re.fullmatch("[a-z]+</w>", entry)
    )


def find_candidate_spans(
    text: str, kinds: Iterable[str] = _PATTERNS
) -> list[tuple[int, int, str]]:
    """Return non-overlapping ``(start, end, kind)`` candidate spans, sorted by position."""
    spans, matched_mask = [], bytearray(len(text))
    for kind in kinds:
        for match in _COMPILED[kind].finditer(text):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0 and not (
                kind == "token" and _PLAIN_WORD.fullmatch(match[1])
            ):
                matched_mask[start:end] = b"\1" * (end - start)
                spans.append((start, end, kind))
    return sorted(spans)


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by dictionary words, using greedy longest matching."""
    covered = 0
    for letters in re.findall(f"[a-z]{{{_SHORTEST_WORD},}}", value.lower()):
        pos = 0
        while pos < len(letters):
            lengths = range(
                min(_LONGEST_WORD, len(letters) - pos), _SHORTEST_WORD - 1, -1
            )
            length = next(
                (
                    length
                    for length in lengths
                    if letters[pos : pos + length] in dictionary
                ),
                0,
            )
            covered, pos = covered + length, pos + max(length, 1)
    return covered / max(len(value), 1)


def extract_shape_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Return length, entropy in bits per character, dictionary coverage and character-class transition frequencies."""
    char_classes = (
        (
            "lower"
            if c.islower()
            else "upper" if c.isupper() else "digit" if c.isdigit() else "other"
        )
        for c in value
    )
    transition_counts = Counter(pairwise(char_classes))
    entropy = sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )
    transition_freqs = (
        transition_counts[transition] / max(len(value) - 1, 1)
        for transition in _TRANSITIONS
    )
    return [
        len(value),
        entropy,
        dictionary_coverage(value, dictionary),
        *transition_freqs,
    ]


def _context_terms() -> Column:
    """Return a finding's surrounding words, assignment operators, value prefix and path words, tagged by role."""

    def tokenize(text: Column) -> Column:
        normalized = lower(
            regexp_replace(coalesce(text, lit("")), r"(\p{Ll})(\p{Lu})", "$1 $2")
        )
        return regexp_extract_all(normalized, lit(r"\p{L}+"), 0)

    def tag_terms(role: str, terms: Column) -> Column:
        return transform(terms, lambda term: concat(lit(f"{role}:"), term))

    return concat(
        tag_terms(
            "before", F.slice(reverse(tokenize(col("before"))), 1, _WORDS_BEFORE)
        ),
        tag_terms(
            "sign",
            regexp_extract_all(
                right(coalesce("before", lit("")), lit(4)), lit("[=:]"), 0
            ),
        ),
        tag_terms("after", F.slice(tokenize(col("after")), 1, _WORDS_AFTER)),
        tag_terms("opening", array(left("value", lit(3)))),
        tag_terms("path", tokenize(col("path"))),
    )


def _with_features(findings: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    def encode_multi_hot(terms: Column) -> Column:
        return transform(
            lit(list(vocabulary)),
            lambda term: array_contains(terms, term).cast("double"),
        )

    # Bind the terms to a lambda argument to evaluate them once. A column would be inlined and recomputed for every
    # vocabulary term.
    term_features = transform(array(_context_terms()), encode_multi_hot)[0]
    return findings.withColumn(
        "features", array_to_vector(concat("shape", term_features))
    )


@dataclass(frozen=True)
class SecretFilter:
    """A trained false-positive filter, returned by :func:`fit_secret_filter`."""

    forest: RandomForestClassificationModel
    vocabulary: tuple[str, ...]
    dictionary: Broadcast


def fit_secret_filter(
    labelled: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = 50_000,
    max_terms: int = 128,
    trees: int = 40,
    max_depth: int = 12,
) -> SecretFilter:
    """Train a filter on findings with a ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.

    At most ``max_findings`` are sampled by hash, and their ``max_terms`` most frequent context terms become features.
    Findings are deduplicated, and those with a null value or label are dropped. Both classes must be present.
    """
    dictionary_bc = labelled.sparkSession.sparkContext.broadcast(frozenset(dictionary))

    @arrow_udf("array<double>")
    def shape_udf(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_shape_features(value, dictionary_bc.value)
                for value in values.to_pylist()
            ],
            _FINDING_TYPE.field("shape").type,
        )

    valid_findings = labelled.select(
        "value", "before", "after", "path", "is_secret"
    ).dropna(subset=["value", "is_secret"])
    sample = (
        valid_findings.distinct()
        .orderBy(xxhash64(*valid_findings.columns))
        .limit(max_findings)
    )
    sample = store(
        sample.withColumns(
            {"shape": shape_udf("value"), "label": col("is_secret").cast("double")}
        ),
        "findings",
    )
    if sample.select("label").distinct().count() < 2:
        raise ValueError(
            "the labelled findings must include both secrets and false alarms"
        )
    term_counts = (
        sample.select(explode(_context_terms()).alias("term")).groupBy("term").count()
    )
    vocabulary = tuple(
        row.term for row in term_counts.orderBy(desc("count"), "term").take(max_terms)
    )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=0
    )
    return SecretFilter(
        classifier.fit(_with_features(sample, vocabulary)), vocabulary, dictionary_bc
    )


def _extract_candidates(
    batches: Iterator[pa.RecordBatch], dictionary: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Prefilter with Arrow's linear-time regex engine. It rules out most texts per kind but gives no match offsets.
        match_masks = [
            pc.match_substring_regex(batch["text"], pattern).to_pylist()
            for pattern in _PATTERNS.values()
        ]
        row_indices, findings = [], []
        for row_idx, flags in enumerate(zip(*match_masks)):
            text = batch["text"][row_idx].as_py() if any(flags) else ""
            for start, end, kind in find_candidate_spans(
                text, (kind for kind, flag in zip(_PATTERNS, flags) if flag)
            ):
                context = (
                    text[max(start - _CONTEXT_CHARS, 0) : start],
                    text[end : end + _CONTEXT_CHARS],
                )
                row_indices.append(row_idx)
                findings.append(
                    (
                        start,
                        end,
                        kind,
                        text[start:end],
                        *context,
                        extract_shape_features(text[start:end], dictionary),
                    )
                )
        source_rows = batch.select(["doc_id", "path"]).take(
            pa.array(row_indices, pa.int64())
        )
        yield source_rows.append_column("found", pa.array(findings, _FINDING_TYPE))


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan the full texts and return one row per candidate, with its ``probability`` and ``is_secret`` prediction.

    Each row has ``doc_id``, zero-based ``start`` and ``end`` code point offsets, ``kind``, and the input columns of
    :func:`fit_secret_filter`, so that reviewed rows can be used for retraining. ``path_col`` is the column of ``docs``
    that identifies each text's source.

    Null or empty texts yield no candidates, and a null path yields no path terms. The threshold is inclusive.
    Duplicate rows produce duplicate findings, ids may be null, other columns are ignored, and empty input produces
    an empty result.
    """
    dictionary_bc = model.dictionary
    texts = docs.select(
        col("doc_id").cast("long"),
        col(path_col).alias("path"),
        clean_text().alias("text"),
    )
    finding_schema = "start: long, end: long, kind: string, value: string, before: string, after: string, shape: array<double>"
    candidates = texts.mapInArrow(
        lambda batches: _extract_candidates(batches, dictionary_bc.value),
        f"doc_id long, path string, found struct<{finding_schema}>",
    )
    scored = model.forest.transform(
        _with_features(candidates.select("doc_id", "path", "found.*"), model.vocabulary)
    )
    scored = scored.withColumn("probability", vector_to_array("probability")[1])
    is_secret = (col("probability") >= threshold).alias("is_secret")
    return scored.select(
        "doc_id",
        "start",
        "end",
        "kind",
        "probability",
        is_secret,
        "value",
        "before",
        "after",
        "path",
    )
