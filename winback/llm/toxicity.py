"""Document toxicity scoring and toxic sentence detection, trained on document-level labels.

Each document is a bag of sentences combined by noisy-OR, so a toxic sentence is not diluted in a long document.
Sentence features are lowercased words and their prefixes (stems), which generalize to unseen inflections.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log, when, xxhash64

from winback.llm.batches import (
    WHITESPACE_MASK,
    TextBatch,
    to_list_array,
    to_struct_array,
    build_byte_mask,
    offsets_to_parent_indices,
    slices,
    iter_text_slices,
)
from winback.llm.corpus import sample_labelled_docs, sanitize_text, expand_struct
from winback.llm.noisy_or import Bags, NoisyOr
from winback.plans.execution import materialize
from winback.plans.joins import first_per_key

STEM_LENGTHS = range(4, 9)

_SEPARATORS = build_byte_mask(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_SENTENCE_MARKS = build_byte_mask(b".!?")
# Non-ASCII punctuation to trim from both ends of a word.
_EDGE_PUNCTUATION = " ¡«»¿–—‘’“”„…"


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level toxicity features and their weights. Stem features have a trailing ``-``."""

    features: tuple[str, ...]
    scorer: NoisyOr


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_samples: int = 30_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Train a toxicity model using only the document text and ``labels.toxic``.

    Uses at most ``max_samples`` labelled documents, deduplicated to one text per id. Spark counts features by label
    and selects the ``max_features`` most strongly associated with toxic documents. Only their occurrences are
    collected to the driver to fit the weights. If there are no toxic examples, every score is near 0.
    """
    sample = first_per_key(
        sample_labelled_docs(docs, labels, "toxic", max_samples),
        ["doc_id"],
        [xxhash64("text")],
    )
    sample = materialize(sample, "labelled")
    features = _select_features(sample, max_features)

    def extract_sentence_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            bags, _ = _Sentences(texts).bags(features)
            offsets = np.searchsorted(
                bags.bag[bags.instance], np.arange(len(texts) + 1)
            )
            is_sentence_start = np.diff(bags.instance, prepend=-1) > 0
            yield to_struct_array(
                opens=to_list_array(offsets, is_sentence_start),
                feature=to_list_array(offsets, bags.feature),
            )

    features_udf = arrow_udf(
        extract_sentence_features, "opens array<boolean>, feature array<int>"
    )
    rows = (
        expand_struct(sample, features_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    is_sentence_start = pc.list_flatten(rows["opens"]).to_numpy()
    bag_indices = pc.list_parent_indices(rows["opens"]).to_numpy()[is_sentence_start]
    bags = Bags(
        len(rows),
        bag_indices,
        np.cumsum(is_sentence_start) - 1,
        pc.list_flatten(rows["feature"]).to_numpy(),
    )
    scorer = NoisyOr.fit(bags, rows["label"].to_numpy(), len(features))
    nonzero_indices = np.flatnonzero(scorer.weights)
    return ToxicityModel(
        tuple(features[index] for index in nonzero_indices),
        NoisyOr(scorer.weights[nonzero_indices], scorer.leak),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``toxic_sentences``, an array of ``(start, end, score)`` with code point offsets.

    A sentence ends at a newline, or at ``.``, ``!`` or ``?`` followed by whitespace; its span runs from its first word
    to its last. Null or empty text gets the minimum possible score. Rows are scored independently, without a shuffle.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            sentences = _Sentences(texts)
            bags, sentence_indices = sentences.bags(model.features)
            doc_scores, sentence_scores = model.scorer.scores(bags)
            is_toxic = sentence_scores >= min_sentence_score
            starts, ends = texts.character_spans(
                *sentences.byte_spans(sentence_indices[is_toxic]), bags.bag[is_toxic]
            )
            spans = to_struct_array(
                start=starts, end=ends, score=sentence_scores[is_toxic]
            )
            offsets = np.searchsorted(bags.bag[is_toxic], np.arange(len(texts) + 1))
            yield to_struct_array(
                score=doc_scores, toxic_sentences=to_list_array(offsets, spans)
            )

    result_schema = "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
    return expand_struct(docs, arrow_udf(score_batches, result_schema)(sanitize_text()))


def _select_features(sample: DataFrame, max_features: int) -> tuple[str, ...]:
    """Select the top features by likelihood ratio among those at least twice as frequent in toxic documents."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, pc.binary_length(batch["text"])):
                yield _Sentences(TextBatch.of(rows["text"])).document_counts(
                    rows["label"].to_numpy(False)
                )

    label_counts = dict(sample.groupBy("label").count().collect())
    n_toxic = label_counts.get(True, 0)
    n_clean = label_counts.get(False, 0)
    if not n_toxic:
        return ()
    counts = sample.select("text", "label").mapInArrow(
        count_batches, "feature string, toxic long, clean long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood_term(count: Column, total: int) -> Column:
        return when(
            count > 0,
            count * log(count / (toxic + clean) * (n_toxic + n_clean) / total),
        ).otherwise(0)

    candidates = counts.filter((toxic >= 2) & (toxic * n_clean >= 2 * clean * n_toxic))
    ranked = candidates.orderBy(
        (
            log_likelihood_term(toxic, n_toxic) + log_likelihood_term(clean, n_clean)
        ).desc(),
        "feature",
    )
    return tuple(row.feature for row in ranked.limit(max_features).collect())


class _Sentences:
    """A batch of texts, tokenized into words and segmented into sentences."""

    def __init__(self, texts: TextBatch) -> None:
        self._words = words = texts.words(_SEPARATORS)
        mark_positions = np.flatnonzero(_SENTENCE_MARKS[texts.data[:-1]])
        sentence_ends = np.concatenate(
            [
                mark_positions[WHITESPACE_MASK[texts.data[mark_positions + 1]]],
                np.flatnonzero(texts.data == ord("\n")),
            ]
        )
        is_sentence_start = np.zeros(len(words.codes) + 1, bool)
        is_sentence_start[np.searchsorted(words.starts, sentence_ends)] = (
            is_sentence_start[words.bounds]
        ) = True
        self._first_words = np.flatnonzero(is_sentence_start)
        self._bounds = np.searchsorted(self._first_words, words.bounds)

    def bags(self, features: tuple[str, ...]) -> tuple[Bags, np.ndarray]:
        """Return the texts encoded as bags over ``features``, and the sentence index of each instance."""
        vocabulary = pa.array(features, pa.string())
        codes = self._words.codes
        features_by_word = np.stack(
            [
                pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
                for forms in self._spellings()
            ]
        )
        match_positions = np.flatnonzero((features_by_word >= 0).any(axis=0)[codes])
        match_sentences = (
            np.searchsorted(self._first_words, match_positions, "right") - 1
        )
        feature_ids = features_by_word[:, codes[match_positions]]
        packed_keys = np.unique((match_sentences << 32 | feature_ids)[feature_ids >= 0])
        sentence_indices, instance_indices = np.unique(
            packed_keys >> 32, return_inverse=True
        )
        bag_indices = np.searchsorted(self._bounds, sentence_indices, "right") - 1
        return (
            Bags(
                len(self._bounds) - 1,
                bag_indices,
                instance_indices,
                packed_keys.astype(np.int32),
            ),
            sentence_indices,
        )

    def byte_spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._words.starts[self._first_words[sentence_indices]],
            self._words.ends[self._first_words[sentence_indices + 1] - 1],
        )

    def document_counts(self, is_toxic: np.ndarray) -> pa.RecordBatch:
        """Count the toxic and clean documents that contain each feature."""
        word_forms = self._spellings()
        encoded = pa.concat_arrays(word_forms).dictionary_encode()
        feature_ids = encoded.indices.to_numpy().reshape(len(word_forms), -1)[
            :, self._words.codes
        ]
        packed_keys = np.sort(
            offsets_to_parent_indices(self._words.bounds).astype(np.int64) << 32
            | feature_ids,
            axis=None,
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        feature_label_bins = (
            2 * packed_keys.astype(np.int32) + is_toxic[packed_keys >> 32]
        )
        counts = np.bincount(feature_label_bins, minlength=2 * len(encoded.dictionary))
        return pa.record_batch(
            {"feature": encoded.dictionary, "toxic": counts[1::2], "clean": counts[::2]}
        )

    def _spellings(self) -> list[pa.Array]:
        """Return the normalized form of each distinct word, followed by one array of stems per stem length.

        Stems are proper prefixes, so a benign word does not inherit the weight of toxic words that start with it. A
        word that is too short for a given stem length falls back to the full word.
        """
        words = pc.utf8_lower(
            pc.utf8_trim(self._words.distinct.view(pa.string()), _EDGE_PUNCTUATION)
        )
        lengths = pc.utf8_length(words)

        def extract_stems(length: int) -> pa.Array:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "", "-"
            )
            return pc.if_else(pc.greater(lengths, length), stems, words)

        return [words, *map(extract_stems, STEM_LENGTHS)]
