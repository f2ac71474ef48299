"""Language identification with span detection for mixed-language text.

Each word's Unicode script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then finds the best sequence of languages for the words in a text, applying a penalty for
each language switch.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroledger.llm.frames import null_to_empty, with_struct_fields
from macroledger.llm.hashing import GOLDEN
from macroledger.llm.ragged import Ragged, concat_ranges, run_start_mask, run_offsets
from macroledger.llm.texts import (
    CHUNK_BYTES,
    Words,
    character_kinds,
    code_points,
    lower_case,
    text_batch_udf,
    to_struct_array,
    split_words,
)

UNDETERMINED = "und"

# The most widely used Unicode scripts. Letters from all other scripts are treated as one additional script.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Gurmukhi",
    "Gujarati",
    "Oriya",
    "Tamil",
    "Telugu",
    "Kannada",
    "Malayalam",
    "Sinhala",
    "Thai",
    "Lao",
    "Tibetan",
    "Myanmar",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Khmer",
    "Mongolian",
    "Hiragana",
    "Katakana",
    "Han",
)
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.005
EXCLUDED_SCORE = -1e4

NGRAM_ORDERS = 3
NGRAM_HASH_BITS = 16
NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
# Each language's feature vector holds hashed n-gram counts followed by word counts per script.
NUM_FEATURES = NGRAM_BUCKETS + len(SCRIPTS) + 2
BACKGROUND_WEIGHT = 0.01
MAX_LANGUAGES = 256
SEGMENT_WORDS = 512

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables by code point: script ID (0 for non-word characters), letter flag and lowercase mapping."""

    scripts: np.ndarray
    letters: np.ndarray
    lower: np.ndarray

    def words(self, characters: Ragged) -> tuple[Words, np.ndarray]:
        """Split texts into lowercase single-script words, and return them with each vocabulary entry's script."""
        vocabulary, texts, starts = split_words(
            characters, self.scripts[characters.values]
        )
        lowercased = Ragged(self.lower[vocabulary.values], vocabulary.offsets)
        return (
            Words(lowercased, texts, starts),
            self.scripts[vocabulary.values[vocabulary.starts]],
        )


def unicode_alphabet() -> Alphabet:
    """Build an alphabet whose word characters are letters and script-specific combining marks."""
    patterns = (rf"[\p{{{script}}}&&[\p{{L}}\p{{M}}]]" for script in SCRIPTS)
    return Alphabet(
        character_kinds(*patterns, r"\p{L}"),
        character_kinds(r"\p{L}") > 0,
        lower_case(),
    )


def _ngram_buckets(vocabulary: Ragged) -> Iterator[Ragged]:
    """For each order, yield the hash buckets of the n-grams ending at each letter of a word and its trailing space."""
    offsets = vocabulary.offsets + np.arange(len(vocabulary) + 1)
    codes = np.insert(vocabulary.values, vocabulary.ends, ord(" ")).astype(np.uint64)
    prefix_hashes = np.zeros(len(codes), np.uint64)
    for order in range(1, NGRAM_ORDERS + 1):
        hashes = (prefix_hashes ^ codes) * GOLDEN
        yield Ragged((hashes >> (64 - NGRAM_HASH_BITS)).astype(np.int64), offsets)
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[offsets[:-1]] = order << 32


def _scan_states(
    texts: Ragged,
    initial: np.ndarray,
    step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    direction: int,
) -> None:
    """Scan each text's words forwards (1) or backwards (-1), updating its state with `step_fn(states, positions)`.

    Texts are split into segments that are processed in lockstep, all starting from the `initial` state. A segment
    is recomputed whenever its start state differs from the previous segment's end state, so the result matches a
    sequential scan. States converge quickly, so two passes are usually enough (Maleki et al., 2014).
    """
    segment_counts = -(-texts.sizes // SEGMENT_WORDS)
    segment_offsets = concat_ranges(0, segment_counts) * SEGMENT_WORDS
    remaining = np.repeat(texts.sizes, segment_counts) - segment_offsets
    segment_starts = (
        np.repeat(texts.starts if direction > 0 else texts.ends - 1, segment_counts)
        + direction * segment_offsets
    )
    start_states = np.tile(initial, (len(segment_starts), 1))
    stale = np.argsort(-remaining, kind="stable")
    while len(stale):
        states = start_states[stale]
        starts = segment_starts[stale]
        sizes = np.minimum(remaining[stale], SEGMENT_WORDS)
        for step, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()
        ):
            states[:n_active] = step_fn(
                states[:n_active], starts[:n_active] + direction * step
            )
        has_next = remaining[stale] > SEGMENT_WORDS
        next_segments = stale[has_next] + 1
        states = states[has_next]
        stale = next_segments[(start_states[next_segments] != states).any(axis=1)]
        start_states[next_segments] = states


def viterbi_decode(scores: np.ndarray, texts: Ragged, penalty: float) -> np.ndarray:
    """Return each word's language on the best path through its text. `scores` has one row per distinct word.

    Ties prefer the current language, then the lowest language index.
    """
    best_languages, path = np.zeros((2, len(texts.values)), np.int64)
    should_switch = np.zeros((len(texts.values), scores.shape[1]), bool)

    def forward_step(path_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        # Each language's score is relative to the best path overall. Switching caps the gap at the penalty.
        path_scores = path_scores + scores.take(texts.values[positions], axis=0)
        best_languages[positions] = best_language = path_scores.argmax(axis=1)
        path_scores -= path_scores[np.arange(len(positions)), best_language][:, None]
        should_switch[positions] = path_scores < -penalty
        return np.maximum(path_scores, -penalty)

    def backtrack_step(next_lang: np.ndarray, positions: np.ndarray) -> np.ndarray:
        next_lang = next_lang[:, 0]
        path[positions] = lang = np.where(
            (next_lang < 0) | should_switch[positions, next_lang],
            best_languages[positions],
            next_lang,
        )
        return lang[:, None]

    _scan_states(
        texts, np.zeros(scores.shape[1], scores.dtype), forward_step, direction=1
    )
    _scan_states(texts, np.array([-1]), backtrack_step, direction=-1)
    return path


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities for each n-gram bucket, and the candidate languages for each script."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    candidates: np.ndarray
    alphabet: Alphabet

    @classmethod
    def from_counts(
        cls, languages: list[str], counts: np.ndarray, alphabet: Alphabet
    ) -> "LanguageModel":
        """Build the model from a count matrix with one row per feature and one column per language."""
        ngram_freqs, script_freqs = (
            part / np.maximum(part.sum(axis=0), 1)
            for part in np.split(counts, [NGRAM_BUCKETS])
        )
        # Smooth with a shared background distribution so that unseen n-grams favour no language.
        background = (
            ngram_freqs.sum(axis=1, keepdims=True) / max(len(languages), 1)
            + 1 / NGRAM_BUCKETS
        )
        gram_scores = (
            np.log(ngram_freqs + BACKGROUND_WEIGHT * background) / NGRAM_ORDERS
        )
        uses_script = script_freqs >= MIN_SCRIPT_SHARE
        candidates = uses_script | ~uses_script.any(axis=1, keepdims=True)
        return cls(
            tuple(languages), gram_scores.astype(np.float32), candidates, alphabet
        )

    def word_scores(self, vocabulary: Ragged, scripts: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood under each language, relative to its best candidate."""
        scores = sum(
            buckets.reduce(self.gram_scores[buckets.values])
            for buckets in _ngram_buckets(vocabulary)
        )
        scores = np.where(self.candidates[scripts], scores, -np.inf)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), EXCLUDED_SCORE)

    def identify(self, texts: Ragged, penalty: float) -> pa.Array:
        """Return a `PREDICTION_SCHEMA` struct for each text."""
        characters = code_points(texts)
        n_languages = len(self.languages)
        (vocabulary, words, starts), scripts = self.alphabet.words(characters)
        scores = self.word_scores(vocabulary, scripts)
        path = viterbi_decode(scores, words, penalty)
        text_indices = words.owners()

        letter_counts = vocabulary.reduce(self.alphabet.letters[vocabulary.values])[
            words.values
        ]
        letters_by_lang = np.bincount(
            text_indices * n_languages + path, letter_counts, len(texts) * n_languages
        ).reshape(-1, n_languages)
        primary_lang = letters_by_lang.argmax(axis=1)
        total_letters = letters_by_lang.sum(axis=1)
        primary_words = words.where(path == primary_lang[text_indices])
        log_likelihoods = primary_words.reduce(scores[primary_words.values]).astype(
            np.float64
        )
        likelihood_ratios = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        confidence = likelihood_ratios[
            np.arange(len(texts)), primary_lang
        ] / likelihood_ratios.sum(axis=1)

        span_offsets = run_offsets(run_start_mask(text_indices * n_languages + path))
        has_letters = total_letters[text_indices[span_offsets[:-1]]] > 0
        first_words = span_offsets[:-1][has_letters]
        last_words = span_offsets[1:][has_letters] - 1
        text_starts = characters.starts[text_indices[first_words]]
        labels = pa.array([*self.languages, UNDETERMINED])
        spans = to_struct_array(
            start=starts[first_words] - text_starts,
            end=starts[last_words]
            + vocabulary.sizes[words.values[last_words]]
            - text_starts,
            lang=labels.take(path[first_words]),
        )
        return to_struct_array(
            lang_pred=labels.take(
                np.where(total_letters > 0, primary_lang, n_languages)
            ),
            score=confidence
            * letters_by_lang.max(axis=1)
            / np.maximum(total_letters, 1),
            spans=Ragged(
                first_words, np.searchsorted(first_words, words.offsets)
            ).to_lists(spans),
        )


def _count_features(texts: Ragged, alphabet: Alphabet) -> np.ndarray:
    words, scripts = alphabet.words(code_points(texts))
    word_counts = np.bincount(words.texts.values, minlength=len(words.vocabulary))
    ngram_counts = (
        np.bincount(buckets.values, np.repeat(word_counts, buckets.sizes), NUM_FEATURES)
        for buckets in _ngram_buckets(words.vocabulary)
    )
    return sum(ngram_counts) + np.bincount(
        scripts.astype(np.int64) + NGRAM_BUCKETS, word_counts, NUM_FEATURES
    )


def fit_language_model(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full text of every row with a non-null language.

    Counts are pre-aggregated per task, so a dominant language does not cause skew. The model uses 256 KB per
    language, and more than 256 languages raise a `ValueError`. Duplicate rows are counted each time. Languages
    whose texts contain no words are left out of the model.
    """
    training_df = docs.select(
        F.col(language_column).cast("string").alias("lang"),
        null_to_empty(text_column).alias("text"),
    ).dropna()
    languages = sorted(
        row.lang
        for row in training_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    alphabet = unicode_alphabet()

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((NUM_FEATURES, len(languages)))
        for batch in batches:
            encoded = batch["lang"].dictionary_encode()
            for index, language in enumerate(encoded.dictionary.to_pylist()):
                language_texts = Ragged.from_binary(
                    batch["text"].filter(encoded.indices.to_numpy() == index)
                )
                for _, texts in language_texts.chunks(CHUNK_BYTES):
                    totals[:, languages.index(language)] += _count_features(
                        texts, alphabet
                    )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "cell": nonzero_indices.astype(np.int32),
                "uses": totals.flat[nonzero_indices],
            }
        )

    counts_df = (
        training_df.mapInArrow(count_partition_features, "cell int, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
    )
    counts_table = counts_df.toArrow()
    counts = np.zeros((NUM_FEATURES, len(languages)))
    counts.flat[counts_table["cell"].to_numpy()] = counts_table["uses"].to_numpy()
    trained_indices = np.flatnonzero(counts.any(axis=0))
    return LanguageModel.from_counts(
        [languages[index] for index in trained_indices],
        counts[:, trained_indices],
        alphabet,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    switch_penalty: float = 25.0,
) -> DataFrame:
    """Add the primary language (`lang_pred`), its `score` and the single-language `spans` of each full text.

    The primary language is the one with the most letters, with ties broken by name. The score is its fraction of
    the letters multiplied by its probability given those words. Spans are half-open ranges [`start`, `end`) of
    zero-based code point offsets. A run of words becomes a span if its log-likelihood gain exceeds the switch
    penalties.

    Null texts and texts without letters are labelled `und` with score 0 and no spans, as are all texts if the
    model is empty. Scripts unseen in training do not restrict the candidate languages. All rows, including
    duplicates, are preserved with their other columns. Existing columns with an output column's name are replaced.
    """
    if not model.languages:
        return with_struct_fields(
            docs,
            F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                f"struct<{PREDICTION_SCHEMA}>"
            ),
        )
    return with_struct_fields(
        docs,
        text_batch_udf(
            lambda texts: model.identify(texts, switch_penalty), PREDICTION_SCHEMA
        )(null_to_empty(text_column)),
    )
