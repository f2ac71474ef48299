import hashlib
import os
import random
import string
import sys

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from macroledger.llm import jobs
from macroledger.llm.bpe import decode_tokens, encode_texts, read_tokenizer
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    make_edge_case_documents,
    to_ragged,
    with_clashing_columns,
)

FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "a",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "7",
    ".",
    "é",
    "漢",
    "🙂",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def encode_with_reference(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference(tokenizer, library, texts):
    ids = tokenizer.encode(to_ragged(texts))
    assert ids.to_lists().to_pylist() == encode_with_reference(library, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_arbitrary_text_matches_reference(tokenizer, library, texts):
    assert_matches_reference(tokenizer, library, texts)


def test_encoding_long_words_and_repeated_characters_matches_reference(
    tokenizer, library
):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    assert_matches_reference(
        tokenizer,
        library,
        [long_word, "a" * 9_999, "=" * 1_001, " " * 500 + "x", "ab" * 777],
    )


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters, string.punctuation, "漢字のテスト語", "éñüßжыq"]
)
def test_encoding_words_with_unmergeable_byte_pairs_matches_reference(
    tokenizer, library, alphabet
):
    word = "".join(random.Random(1).choices(alphabet, k=50_000))
    word_bytes = to_ragged([word]).values
    assert not tokenizer.neighbours[word_bytes[:-1], word_bytes[1:]].all()
    assert_matches_reference(
        tokenizer, library, [word, f"{word[:99]}<|endoftext|>{word[:99]}"]
    )


def test_character_classes_match_reference(tokenizer):
    all_characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    for class_id, pattern in enumerate((r"\s", r"\p{L}", r"\p{N}"), 1):
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(f"[^{pattern}]+"), "removed"
        )
        code_points = [
            ord(character)
            for run, _ in splitter.pre_tokenize_str(all_characters)
            for character in run
        ]
        assert code_points == list((tokenizer.classes == class_id).nonzero()[0])


def test_edge_case_documents_round_trip(spark, tokenizer, library):
    docs = with_clashing_columns(documents(spark, make_edge_case_documents()))
    rows = decode_tokens(encode_texts(docs, tokenizer), tokenizer).collect()
    assert [row.token_ids for row in rows] == encode_with_reference(
        library, [text for _, text in make_edge_case_documents()]
    )
    assert [row.decoded for row in rows] == [
        text or "" for _, text in make_edge_case_documents()
    ]
    assert_other_columns_kept(rows, "token_ids")


def test_decoding_edge_case_ids_matches_reference(spark, tokenizer, library):
    rng = random.Random(1)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(30)]
        for _ in range(50)
    ]
    rows = documents(
        spark,
        [(ids,) for ids in [*id_lists, None, [None, -5, 0]]],
        "token_ids array<int>",
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "!"]
    assert [row.decoded for row in decode_tokens(rows, tokenizer).collect()] == expected


def test_encoding_empty_table_returns_no_rows(spark, tokenizer):
    assert encode_texts(documents(spark, []), tokenizer, decoded=True).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_job_reports_token_id_and_text_digests(spark, small_dir, library):
    docs = jobs.read_table(spark, small_dir, "documents").collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = zip(docs, encode_with_reference(library, [doc.text for doc in docs]))
    expected = {
        (doc.doc_id, len(ids), digest(",".join(map(str, ids))), digest(doc.text))
        for doc, ids in encoded
    }
    assert set(jobs.token_round_trip(spark, small_dir).collect()) == expected
