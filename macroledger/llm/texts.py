"""Utilities for decoding and tokenizing text batches within a task, and for applying them to Spark columns."""

import string
import sys
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from macroledger.llm.ragged import Ragged, offsets_from_sizes, run_start_mask

CHUNK_BYTES = 2 << 20
WHITE_SPACE = r"\x20\x09-\x0D"


def text_batch_udf(
    function: Callable[[Ragged], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Wrap a function over a batch of UTF-8 encoded texts as an Arrow UDF.

    The function receives whole texts in chunks of about `chunk_bytes`, so memory use is independent of batch size.
    Nulls are passed as empty texts.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in Ragged.from_binary(batch).chunks(chunk_bytes):
                yield function(texts)

    return F.arrow_udf(apply, result_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # `lower` is several times faster than `translate`, and equivalent unless it would change non-ASCII characters.
    needs_translate = text.rlike(r"[^\x00-\x7F\p{Ll}\p{Lo}\p{P}]")
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(needs_translate, translated).otherwise(F.lower(text))


def decode_utf8(texts: Ragged) -> list[str]:
    """Decode UTF-8 texts to Python strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_binary().to_pylist()]


def code_points(texts: Ragged) -> Ragged:
    """Decode UTF-8 texts to sequences of code points."""
    decoded = decode_utf8(texts)
    return Ragged(
        _str_to_code_points("".join(decoded)),
        offsets_from_sizes([len(text) for text in decoded]),
    )


def _str_to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@cache
def _all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def character_kinds(*classes: str) -> np.ndarray:
    """Map each code point to the 1-based index of the first regex character class it matches, or 0 if none."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for kind, char_class in reversed(list(enumerate(classes, 1))):
        for match in regex.finditer(f"{char_class}+", _all_characters(), regex.V1):
            kinds[match.start() : match.end()] = kind
    return kinds


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table mapping each code point to a single lowercase code point."""
    lookup = _str_to_code_points(_all_characters()).copy()
    for character in regex.findall(r"\p{Changes_When_Lowercased}", _all_characters()):
        lookup[ord(character)] = ord(character.lower()[0])
    return lookup


class Words(NamedTuple):
    """Tokenized texts: the vocabulary, each text as vocabulary indices, and each word's start offset."""

    vocabulary: Ragged
    texts: Ragged
    starts: np.ndarray


def word_bounds(texts: Ragged, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word, defined as a maximal run of one character kind.

    `kinds` has one entry per value, with 0 marking separators.
    """
    is_boundary = np.append(run_start_mask(kinds), True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(kinds[boundaries[:-1]])
    return boundaries[word_indices], np.diff(boundaries)[word_indices]


def split_words(texts: Ragged, kinds: np.ndarray) -> Words:
    """Tokenize texts at the boundaries given by `word_bounds`."""
    starts, lengths = word_bounds(texts, kinds)
    vocabulary, word_ids = Ragged(
        texts.values[kinds != 0], offsets_from_sizes(lengths)
    ).distinct()
    return Words(
        vocabulary, Ragged(word_ids, np.searchsorted(starts, texts.offsets)), starts
    )


def lowercase_with_word_mask(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the ASCII-lowercased UTF-8 texts and a mask of the bytes that are not ASCII whitespace."""
    data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    return Ragged(data, texts.offsets), (data != 0x20) & ((data < 0x09) | (data > 0x0D))
