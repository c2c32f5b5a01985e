"""Two-stage language identification: one-vs-rest over language families, then one-vs-one within the family.

Related languages share most of their n-grams, so a single model over all languages misses what distinguishes them.
Instead, one linear SVM per family separates it from the rest, and one per language pair within a family learns only
the differences between those two. All classifiers use the same hashed byte n-gram features.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from millrace.frames import extend, create_small_dataframe, project, aggregate_by
from millrace.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    from_strings,
    offsets_to_row_indices,
    to_lists,
)
from millrace.llm.storage import MaterializedTable
from millrace.llm.svm import fit_log_odds
from millrace.llm.texts import with_computed_columns

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

# Caps the model size: each family and each pair of related languages takes 64 kB.
MAX_CLASSIFIERS = 1000

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_BYTES = 4
_TEXTS_AT_ONCE, _BYTES_AT_ONCE = 32, 1 << 18
# Lowercase ASCII letters, keep non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32
    for byte in range(256)
)
_HAS_LETTER = r"coalesce(string(text) RLIKE r'\p{L}', false)"
# Train on the first few words of each example as well as its full text, so the model also handles short texts.
_EXCERPT = (
    r"regexp_extract(text, concat(r'\p{L}\S*+(?:\s++\S++){0,', place % 8, '}'), 0)"
)


@dataclass(frozen=True)
class _BinaryClassifier:
    """The languages in a classifier's positive (`first`) and negative (`second`) classes."""

    first: tuple[str, ...]
    second: tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its languages grouped by family, and a weight matrix with one column per classifier."""

    families: Mapping[str, tuple[str, ...]]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        families: Mapping[str, Collection[str]] = FAMILIES,
        max_examples: int = 1000,
    ) -> LanguageModel:
        """Train on the `text` and `lang` of at most `max_examples` documents per language.

        Documents are sampled by a hash of doc_id and text, so the model does not depend on row order or partitioning.
        Duplicates count once, and rows with no language or no letters are ignored. Each classifier is trained in its
        own task, on at most about `max_examples` documents per class.
        """
        spark = docs.sparkSession
        examples = MaterializedTable(_build_training_examples(docs, max_examples)).rows
        family_by_lang = {
            lang: family for family, langs in families.items() for lang in langs
        }
        langs_by_family = defaultdict(tuple)
        for (lang,) in sorted(
            examples.select("lang").distinct().take(MAX_CLASSIFIERS + 1)
        ):
            langs_by_family[family_by_lang.get(lang, lang)] += (lang,)
        classifiers = _build_classifiers(langs_by_family)
        if len(classifiers) > MAX_CLASSIFIERS:
            raise ValueError(
                f"These languages need more than {MAX_CLASSIFIERS} machines; are the labels languages?"
            )

        def fit_classifier(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by(
                [(name, "ascending") for name in ("lang", "place", "is_whole")]
            )
            (features, offsets), (values, _) = from_lists(rows["features"]), from_lists(
                rows["values"]
            )
            spans = zip(pairwise(offsets), rows["side"].to_pylist())
            samples = [
                (features[start:stop], values[start:stop], label)
                for (start, stop), label in spans
            ]
            weights = fit_log_odds(
                samples, rows["place"].to_numpy() % 2 == 0, _NUM_FEATURES
            )
            return pa.table(
                {
                    "machine": rows["machine"][:1],
                    "weights": [weights.astype(np.float32).tobytes()],
                }
            )

        quotas = [
            (index, lang, label, -(-max_examples // len(langs)))
            for index, classifier in enumerate(classifiers)
            for label, langs in ((1, classifier.first), (-1, classifier.second))
            for lang in langs
        ]
        quotas_df = broadcast(
            create_small_dataframe(
                spark, quotas, "machine int, lang string, side int, share int"
            )
        )
        training_df = (
            examples.join(quotas_df, "lang")
            .where("place <= share")
            .repartition(max(len(classifiers), 1), "machine")
        )
        weights = np.zeros((_NUM_FEATURES + 1, len(classifiers)), np.float32)
        for index, weight_bytes in (
            training_df.groupBy("machine")
            .applyInArrow(fit_classifier, "machine int, weights binary")
            .collect()
        ):
            weights[:, index] = np.frombuffer(weight_bytes, np.float32)
        return cls(dict(langs_by_family), weights)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `family`, `lang_pred` and `score` columns, using only each row's `text`.

        Predicts the language with the most one-vs-one votes in the most likely family, breaking ties by probability
        and then by name. The score is P(family) * P(language | family).

        Texts are never truncated, and duplicate rows get the same prediction. A text that is null or has no letters
        gets `und`, a null family and a score of 0, as does every text if the model has no languages. Empty input
        produces empty output.
        """
        predict_batch = partial(_predict_languages, self.families, self.weights)
        return with_computed_columns(
            docs,
            predict_batch,
            "family string, lang_pred string, score double",
            expr(_HAS_LETTER),
        )


def _predict_languages(
    families: Mapping[str, tuple],
    weights: np.ndarray,
    texts: pa.Array,
    has_letter: pa.Array,
) -> tuple:
    """Return the predicted family, language and score for each text."""
    pred_families = np.full(len(texts), None)
    pred_langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if not families:
        return pred_families, pred_langs, scores
    weights = weights.astype(float)
    logits = np.vstack(
        [vectors @ weights[:-1] + weights[-1] for vectors in _feature_vectors(texts)]
    ).round(9)
    logits_by_classifier = dict(zip(_build_classifiers(families), logits.T))
    family_probs = np.exp(-np.logaddexp(0, -logits[:, : len(families)]))
    for index, (family, members) in enumerate(families.items()):
        rows = np.flatnonzero(
            (family_probs.argmax(axis=1) == index)
            & has_letter.to_numpy(zero_copy_only=False)
        )
        pairwise_logits = np.zeros((len(rows), len(members), len(members)))
        for (i, first), (j, second) in combinations(enumerate(members), 2):
            pairwise_logits[:, i, j] = logits_by_classifier[
                _BinaryClassifier((first,), (second,))
            ][rows]
        pairwise_logits -= pairwise_logits.transpose(0, 2, 1)
        # Pairwise coupling (Price et al., 1994): the odds of all languages against language i sum to 1 / P(i).
        lang_probs = np.exp(-np.logaddexp.reduce(-pairwise_logits, axis=2))
        lang_probs /= lang_probs.sum(axis=1, keepdims=True)
        best_indices = ((pairwise_logits > 0).sum(axis=2) + lang_probs / 2).argmax(
            axis=1
        )
        pred_families[rows], pred_langs[rows] = (
            family,
            np.array(members, object)[best_indices],
        )
        scores[rows] = (
            family_probs[rows, index]
            / family_probs[rows].sum(axis=1)
            * lang_probs[np.arange(len(rows)), best_indices]
        )
    return pred_families, pred_langs, scores


def _build_classifiers(
    families: Mapping[str, tuple[str, ...]],
) -> list[_BinaryClassifier]:
    """Return a one-vs-rest classifier per family, followed by the one-vs-one classifiers within each family."""
    langs = [lang for members in families.values() for lang in members]
    one_vs_rest = [
        _BinaryClassifier(members, tuple(lang for lang in langs if lang not in members))
        for members in families.values()
    ]
    pairs = (pair for members in families.values() for pair in combinations(members, 2))
    return one_vs_rest + [
        _BinaryClassifier((first,), (second,)) for first, second in pairs
    ]


def _build_training_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample texts per language, numbered by `place`, and return sparse vectors for each text and its excerpt."""
    valid_docs = docs.where(f"lang IS NOT NULL AND {_HAS_LETTER}")
    hashed = project(
        valid_docs,
        lang="string(lang)",
        text="string(text)",
        draw="xxhash64(doc_id, text) / pow(2, 64) + 0.5",
    )
    # Prefilter to about twice the sample size to avoid sorting all the texts of a large language.
    lang_counts = MaterializedTable(
        aggregate_by(hashed, ["lang"], size="approx_count_distinct(draw)")
    ).rows
    candidates = hashed.join(lang_counts, "lang").where(
        f"draw * size <= {2 * max_examples + 20}"
    )
    deduplicated = aggregate_by(candidates, ["lang", "text"], draw="min(draw)")
    ranked = extend(
        deduplicated, place="row_number() OVER (PARTITION BY lang ORDER BY draw)"
    )
    text_and_excerpt_sql = (
        f"stack(2, true, text, false, {_EXCERPT}) AS (is_whole, text)"
    )
    texts = project(
        ranked.where(f"place <= {max_examples}"), "lang", "place", text_and_excerpt_sql
    )
    return with_computed_columns(
        texts, _sparse_vectors, "features array<int>, values array<float>"
    ).drop("text")


def _sparse_vectors(texts: pa.Array) -> list[pa.Array]:
    features, values = [], []
    for vectors in _feature_vectors(texts):
        rows, columns = np.nonzero(vectors)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(vectors)))
        features.append(to_lists(columns.astype(np.int32), offsets))
        values.append(to_lists(vectors[rows, columns].astype(np.float32), offsets))
    return [pa.concat_arrays(features), pa.concat_arrays(values)]


def _feature_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of feature vectors: square roots of the relative frequencies of hashed 1- to 4-byte n-grams."""
    for batch_start in range(0, len(texts), _TEXTS_AT_ONCE):
        batch = (
            texts[batch_start : batch_start + _TEXTS_AT_ONCE]
            .cast(pa.binary())
            .fill_null(b"")
        )
        data, text_offsets = from_strings(
            pc.binary_join_element_wise(b" ", batch, b" " * _MAX_NGRAM_BYTES, b"")
        )
        counts = np.zeros(len(batch) * _NUM_FEATURES, np.int64)
        for start in range(0, len(data), _BYTES_AT_ONCE):
            window = (
                data[start : start + _BYTES_AT_ONCE + _MAX_NGRAM_BYTES]
                .tobytes()
                .translate(_NORMALIZATION_TABLE)
            )
            row_indices = offsets_to_row_indices(
                text_offsets.clip(start, start + _BYTES_AT_ONCE)
            )
            max_ngrams = np.ndarray(
                len(row_indices), "<u4", window + b" " * _MAX_NGRAM_BYTES, strides=1
            )
            # Skip n-grams that start with two spaces, since they are not part of a word.
            in_word = (max_ngrams & 0xFFFF) != 0x2020
            max_ngrams = max_ngrams[in_word]
            row_offsets = row_indices[in_word].astype(np.uint32) << _FEATURE_BITS
            ngrams = max_ngrams & np.array(
                [[256**size - 1] for size in range(1, _MAX_NGRAM_BYTES + 1)], np.uint32
            )
            features = ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
            counts += np.bincount(
                (row_offsets | features).ravel(), minlength=len(counts)
            )
        counts = counts.reshape(len(batch), _NUM_FEATURES)
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
