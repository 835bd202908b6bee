"""Language identification using unigram models over a fixed vocabulary (based on Kudo, 2018).

Each language has its own probability for every piece in a public tokenizer's lowercased vocabulary;
the vocabulary itself is not trained. A text's likelihood is summed over all possible segmentations
(``piece_lattice``), so no language is scored using another language's segmentation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from skyledger.llm.piece_lattice import (
    Vocabulary,
    compute_expected_counts,
    compute_log_likelihoods,
    split_words,
)
from skyledger.llm.texts import iter_chunks, text_or_empty
from skyledger.plans.reuse import pushdown_barrier, materialize

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 3000
EM_ITERATIONS = 4
MIN_SCORE = 0.65

# Caps the model size, since every task holds a copy: one probability per language and piece.
MAX_LANGUAGES = 300

# Weight of the uniform distribution mixed in so that no text has zero probability in any language.
_SMOOTHING = 0.01

_LETTER = r"\p{L}"
_CHUNK_BYTES = 4 * 2**20
_SCORES_PER_BATCH = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. ``probabilities`` has one row per language and one column per piece."""

    languages: list[str]
    vocabulary: Vocabulary
    probabilities: np.ndarray

    def identify(self, text: str | Column) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its posterior, ``score``.

        The prior is uniform over the trained languages plus an unknown language with uniform piece
        probabilities, so a text that matches no trained language scores near 0. Ties are broken by
        language name. Returns ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages.
        """

        @arrow_udf("struct<lang: string, score: double>")
        def identify_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(chunk) for chunk in iter_chunks(texts, _CHUNK_BYTES)]
            )

        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return identify_texts(text_or_empty(text))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words, word_indices, text_indices = split_words(texts)
        uniform_probs = np.full(self.vocabulary.size, 1 / self.vocabulary.size)
        candidate_probs = np.vstack([self.probabilities, uniform_probs])
        batch_size = max(1, _SCORES_PER_BATCH // len(candidate_probs))
        batches = (
            words[start : start + batch_size]
            for start in range(0, max(len(words), 1), batch_size)
        )
        word_log_probs = np.hstack(
            [
                compute_log_likelihoods(batch, self.vocabulary, candidate_probs)
                for batch in batches
            ]
        )
        text_log_probs = np.array(
            [
                np.bincount(text_indices, row[word_indices], len(texts))
                for row in word_log_probs
            ]
        )
        likelihood_ratios = np.exp(text_log_probs - text_log_probs.max(axis=0))
        scores = likelihood_ratios[:-1].max(axis=0) / likelihood_ratios.sum(axis=0)
        predictions = pa.array(self.languages).take(text_log_probs[:-1].argmax(axis=0))
        has_letter = pc.match_substring_regex(texts, _LETTER)
        columns = [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    label_column: str = "lang",
    sample_documents: int | None = SAMPLE_DOCUMENTS,
    iterations: int = EM_ITERATIONS,
) -> LanguageModel:
    """Fit piece probabilities to word counts using expectation-maximisation (EM).

    Languages with more than ``sample_documents`` documents are downsampled to roughly that many by
    hashing the text; ``None`` disables sampling. Rows with a null label or null or empty text are
    skipped, and texts are deduplicated within each language. Other columns are ignored. If there
    are no valid rows, the model has no languages.
    """
    labelled_df = docs.select(
        col(label_column).cast("string").alias("lang"), col(text_column).alias("text")
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL AND text <> ''")
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    probabilities = np.full((len(languages), vocabulary.size), 1 / vocabulary.size)
    if languages:
        lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        fractions = [
            (sample_documents or doc_counts[lang]) / doc_counts[lang]
            for lang in languages
        ]
        sample_key = pmod(xxhash64("text"), lit(2**40)) / 2**40
        sample_df = labelled_df.filter(
            sample_key < get(lit(fractions), lang_index)
        ).distinct()
        word_counts = materialize(
            _count_words_by_language(
                sample_df.select(lang_index, text_or_empty("text"))
            )
        )
        for _ in range(iterations):
            probabilities = _reestimate_probabilities(
                word_counts, vocabulary, probabilities
            )
    return LanguageModel(languages, vocabulary, probabilities)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose language score is at least ``min_score``, preserving all columns.

    Rows whose text is null or has no letters are always dropped. If the model has no languages,
    it cannot score the remaining rows, so they are all kept.
    """
    if not model.languages:
        return docs.filter(col(text_column).rlike(_LETTER))
    scored_df = pushdown_barrier(
        docs.select(
            struct("*").alias("row"), model.identify(text_column).alias("guess")
        )
    )
    is_confident = (col("guess.lang") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return scored_df.filter(is_confident).select("row.*")


def _count_words_by_language(indexed_texts: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang_index, batch in _split_by_language(batches):
            for texts in iter_chunks(batch.column(1), _CHUNK_BYTES):
                words, word_indices, _ = split_words(texts)
                lang_indices = np.full(len(words), lang_index, np.int32)
                yield pa.record_batch(
                    {
                        "lang": lang_indices,
                        "word": words,
                        "n": np.bincount(word_indices),
                    }
                )

    partial_counts = indexed_texts.mapInArrow(
        count_words, "lang int, word string, n bigint"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _reestimate_probabilities(
    word_counts: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(probabilities.shape)
        for lang_index, batch in _split_by_language(batches):
            counts[lang_index] += compute_expected_counts(
                batch["word"],
                batch["n"].to_numpy(),
                vocabulary,
                probabilities[lang_index],
            )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "uses": counts.flat[flat_indices]})

    partial_counts = word_counts.mapInArrow(run_e_step, "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    expected_counts = np.zeros(probabilities.shape)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    frequencies = expected_counts / np.maximum(
        expected_counts.sum(axis=1, keepdims=True), 1
    )
    return (1 - _SMOOTHING) * frequencies + _SMOOTHING / vocabulary.size


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by the language index in its first column."""
    for batch in batches:
        for lang_index in batch.column(0).unique():
            yield lang_index.as_py(), batch.filter(
                pc.equal(batch.column(0), lang_index)
            )
