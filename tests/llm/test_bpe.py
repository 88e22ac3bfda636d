import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, read_dicts
from tillhouse.llm import bpe, jobs

FRAGMENTS = [
    *" \n\t \x1c\x85'stmd1٣½.é語😀՘\0",
    "re",
    "ll",
    "ve",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def codec():
    return bpe._Codec(jobs.vocabulary())


def encode_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_matches_reference_for_arbitrary_text(library, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_reference(library, text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_encode_matches_reference_for_repeated_and_concatenated_tokens(
    library, codec, monkeypatch
):
    monkeypatch.setattr(bpe, "_MAX_REMEMBERED", 100)
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in codec.vocabulary.tokens]
    repeated = [
        unit * count
        for unit in ("a", "-", "ab", " ", "0", "\n", "=")
        for count in range(140)
    ]
    concatenated = [
        "".join(token.strip() for token in rng.choices(tokens, k=4))
        for _ in range(5000)
    ]
    for texts in (tokens, repeated, concatenated):
        expected = library.encode_batch(texts, add_special_tokens=False)
        assert codec.encode(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


def test_trie_branches_share_common_prefixes():
    branches = list(bpe._trie_branches([b"tea", b"team", b"ten", b"a"]))
    assert branches == [(b"a", 0), (b"tea", 0), (b"team", 3), (b"ten", 2)]


def test_round_trips_edge_case_rows(spark, library, codec):
    long_text = generate_text(random.Random(2), 50_000) + "z" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"ids": lit("old"), "fields": lit("mine")}
    )
    result_df = bpe.decode(bpe.encode(docs, codec.vocabulary), codec.vocabulary)
    assert_same_rows(
        result_df.select("doc_id", "ids", "decoded", "fields"),
        [
            (doc_id, encode_reference(library, text), text or "", "mine")
            for doc_id, text in rows
        ],
    )
    assert bpe.round_trip(create_documents_df(spark, []), codec.vocabulary).isEmpty()


def test_decode_matches_reference_for_invalid_ids(spark, library, codec):
    truncated_ids = encode_reference(library, "a😀")[:-1]
    ids_df = create_df(
        spark,
        "ids ARRAY<INT>",
        [(truncated_ids,), (None,), ([64, None, -1, 99_999, 65],)],
    )
    assert_same_rows(
        bpe.decode(ids_df, codec.vocabulary).select("decoded"),
        [(library.decode(truncated_ids),), ("",), ("ab",)],
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_digests_job_matches_reference(spark, library, small_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc["doc_id"],
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids, False)),
        )
        for doc in read_dicts(small_dir, "documents")
        for ids in [encode_reference(library, doc["text"])]
    ]
    assert_same_rows(jobs.token_digests(spark, small_dir), expected)
