"""Byte-level BPE for tokenizer files in the JSON format of the `tokenizers` library.

Each task pre-tokenises a few megabytes of text into words and applies vectorized merges to the distinct ones.
Their symbols are stored in one flat array, a binary search over sorted pair keys finds the rank of each adjacent
pair, and every pass merges the lowest-ranked pair in each word. No shuffle is required.
"""

import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroledger.llm.frames import null_to_empty, with_struct_fields
from macroledger.llm.ragged import (
    Ragged,
    offsets_from_sizes,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from macroledger.llm.texts import (
    character_kinds,
    code_points,
    text_batch_udf,
    to_struct_array,
    decode_utf8,
)

OTHER, SPACE, LETTER, NUMBER = range(4)
# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
NO_MERGE = np.iinfo(np.int32).max


@cache
def _character_classes() -> np.ndarray:
    """Return each code point's character class, using Arrow's Unicode tables as their version matches `tokenizers`."""
    codes = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(list(codes.astype("<u4").tobytes().decode("utf-32-le")))
    classes = character_kinds(r"\p{White_Space}") * np.uint8(SPACE)
    classes[codes[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[codes[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    return classes


def _byte_alphabet() -> dict[int, int]:
    """Map tokenizer file code points to bytes. Visible Latin-1 bytes map to themselves; the rest start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = sorted(set(range(256)).difference(visible))
    return {byte: byte for byte in visible} | dict(enumerate(remapped, 0x100))


def _word_start_mask(characters: Ragged, class_table: np.ndarray) -> np.ndarray:
    """Mark word starts. A word is a contraction, a same-class run with optional leading space, or other whitespace."""
    codes = np.append(characters.values, np.zeros(2, np.uint32))
    classes = class_table[codes]
    is_text_start = np.zeros(len(codes), bool)
    is_text_start[characters.offsets] = True
    is_word_start = run_start_mask(classes)

    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & is_word_start[1:] & ~is_text_start[1:]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False
    is_word_start |= is_text_start

    apostrophes = np.flatnonzero(is_word_start & (codes == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (codes[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start[:-2]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary and merge rules, stored as a few megabytes of arrays that are serialized with each task."""

    tokens: Ragged
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    neighbours: np.ndarray
    added_ids: dict[bytes, int]
    classes: np.ndarray

    def encode(self, texts: Ragged) -> Ragged:
        """Encode texts as token ids. The texts must be valid UTF-8."""
        word_offsets = self._word_offsets(texts)
        unique_words, word_indices = Ragged(texts.values, word_offsets).distinct()
        ids = self._merge(self._symbols(unique_words)).take(word_indices)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode sequences of token ids into strings."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.tokens))
        ids = ids if in_vocab.all() else ids.where(in_vocab)
        token_bytes = self.tokens.take(ids.values)
        return pa.array(
            decode_utf8(Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])),
            pa.string(),
        )

    def _added_spans(self, texts: Ragged) -> np.ndarray:
        """Return the start and end offsets of the added tokens found in the texts."""
        data = texts.values.tobytes()
        present = sorted(
            (token for token in self.added_ids if token in data), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, present)))
        bounds = zip(texts.starts, texts.ends) if present else ()
        spans = [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _word_offsets(self, texts: Ragged) -> np.ndarray:
        starts, ends = self._added_spans(texts)
        segments = Ragged(
            texts.values, np.sort(np.concatenate([texts.offsets, starts, ends]))
        )
        is_word_start = np.zeros(len(texts.values), bool)
        is_word_start[(texts.values & 0xC0) != 0x80] = _word_start_mask(
            code_points(segments), self.classes
        )
        is_word_start[concat_ranges(starts + 1, ends - starts - 1)] = False
        return run_offsets(is_word_start)

    def _symbols(self, words: Ragged) -> Ragged:
        """Return each word's initial symbols: one per byte, or a single symbol for an added token."""
        symbols = self.byte_ids[words.values]
        keep_mask = np.ones(len(words.values), bool)
        word_bytes = words.to_binary()
        for word_idx in np.flatnonzero(
            pc.is_in(word_bytes, pa.array(list(self.added_ids), pa.large_binary()))
        ):
            symbols[words.starts[word_idx]] = self.added_ids[
                word_bytes[word_idx].as_py()
            ]
            keep_mask[words.starts[word_idx] + 1 : words.ends[word_idx]] = False
        return Ragged(symbols, words.offsets).where(keep_mask)

    def _ranks(
        self, symbols: np.ndarray, is_word_start: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each symbol at `indices` paired with the next symbol in its word."""
        keys = symbols[indices] * np.int64(len(self.tokens)) + symbols.take(
            indices + 1, mode="wrap"
        )
        pair_idx = np.searchsorted(self.pair_keys, keys)
        mergeable = (self.pair_keys[pair_idx] == keys) & ~is_word_start.take(
            indices + 1, mode="wrap"
        )
        return np.where(mergeable, self.pair_ranks[pair_idx], NO_MERGE)

    def _merge(self, words: Ragged) -> Ragged:
        """Apply BPE merges to non-empty words, removing each from the working arrays once it is fully merged."""
        symbols = words.values.copy()
        positions = np.arange(len(words.values))
        output_ids = np.full(len(symbols), -1, np.int32)
        # Split long words between bytes that are never adjacent in any token, since no merge can join them.
        first_bytes = self.tokens.values[self.tokens.starts[symbols]]
        is_word_start = ~self.neighbours[np.roll(first_bytes, 1), first_bytes]
        is_word_start[words.starts] = True
        ranks = self._ranks(symbols, is_word_start, positions)
        while len(symbols):
            offsets = run_offsets(is_word_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != NO_MERGE
            done = np.flatnonzero(~is_active)
            output_ids[positions[done]] = symbols[done]

            # For overlapping pairs, as in "aaa", merge every other pair starting from the left.
            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1

            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            is_word_start = is_word_start[active]
            ranks = ranks[active]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, is_word_start, changed)
        return Ragged(output_ids, words.offsets).where(output_ids >= 0)


def _byte_adjacency_matrix(tokens: Ragged) -> np.ndarray:
    """Build a boolean matrix where [a, b] is true if byte b directly follows byte a in any token."""
    pair_starts = concat_ranges(tokens.starts, np.maximum(tokens.sizes - 1, 0))
    matrix = np.zeros((256, 256), bool)
    matrix[tokens.values[pair_starts], tokens.values[pair_starts + 1]] = True
    return matrix


def read_tokenizer(path: str) -> Tokenizer:
    """Read a tokenizer file, ignoring its truncation, padding and post-processing settings."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec)
    vocab = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    tokens = [b""] * (max([*vocab.values(), *added_ids.values()]) + 1)
    for token, token_id in vocab.items():
        tokens[token_id] = token.translate(alphabet).encode("latin-1", "replace")
    for token, token_id in added_ids.items():
        tokens[token_id] = token

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    # Append a sentinel larger than every pair key to keep binary search results in bounds.
    keys = np.array(
        [
            *(vocab[left] * len(tokens) + vocab[right] for left, right in merges),
            len(tokens) ** 2,
        ]
    )
    sort_order = np.argsort(keys)
    token_bytes = Ragged.from_binary(pa.array(tokens))
    return Tokenizer(
        tokens=token_bytes,
        byte_ids=np.array(
            [vocab[chr(code)] for code in sorted(alphabet, key=alphabet.get)], np.int32
        ),
        pair_keys=keys[sort_order],
        pair_ranks=sort_order.astype(np.int32),
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        neighbours=_byte_adjacency_matrix(token_bytes),
        added_ids=added_ids,
        classes=_character_classes(),
    )


def encode_texts(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    *,
    decoded: bool = False
) -> DataFrame:
    """Add untruncated `token_ids` for each text and, optionally, the `decoded` text in the same pass.

    Added tokens found in a text, such as an end-of-text marker, are mapped to their ids; none are appended. Null
    or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. All rows, including duplicates, and
    all other columns are preserved. An existing column with the same name as an output column is replaced.
    """

    def encode(texts: Ragged) -> pa.Array:
        ids = tokenizer.encode(texts)
        if decoded:
            return to_struct_array(
                token_ids=ids.to_lists(), decoded=tokenizer.decode(ids)
            )
        return to_struct_array(token_ids=ids.to_lists())

    schema = (
        "token_ids array<int>, decoded string" if decoded else "token_ids array<int>"
    )
    return with_struct_fields(
        df, text_batch_udf(encode, schema)(F.make_valid_utf8(null_to_empty(text_col)))
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a `decoded` column, replacing any existing one.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return tokenizer.decode(
            Ragged(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets_from_sizes(sizes)
            )
        )

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(token_ids_col))
