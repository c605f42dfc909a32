import hashlib
import os
import pickle
import struct
import weakref
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm.bpe import VOCABULARY_FILE, Codec, decode_tokens, encode_texts
from tallymill.llm.merges import BacktrackingEncoder
from tallymill.llm.queries import token_digests
from tallymill.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def codec():
    return Codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def assert_matches_reference_tokenizer(codec, reference, texts):
    assert [ids.tolist() for ids in codec.encode_many(texts)] == [
        codec.encode(text).tolist() for text in texts
    ]
    for text, expected in zip(
        texts, reference.encode_batch(texts, add_special_tokens=False)
    ):
        assert codec.encode(text).tolist() == expected.ids, ascii(text[:50])
        assert codec.decode(expected.ids) == reference.decode(
            expected.ids, skip_special_tokens=False
        )


def apply_merges(tokens, merges):
    while candidates := [
        (merges[pair], index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        token, index = min(candidates)
        tokens[index : index + 2] = [token]
    return tokens


def test_backtracking_encoder_matches_naive_bpe_on_random_merges():
    rng = Random(1)
    for _ in range(60):
        merges = {}
        while len(merges) < 25:
            merges.setdefault(
                tuple(rng.choices(range(3 + len(merges) // 2), k=2)), 3 + len(merges)
            )
        encoder = BacktrackingEncoder("abc", list(merges))
        for _ in range(60):
            symbols = rng.choices(range(3), weights=[5, 2, 1], k=rng.randint(1, 30))
            assert encoder.encode(
                "".join("abc"[symbol] for symbol in symbols)
            ) == apply_merges(symbols, merges)


def test_codec_matches_reference_on_edge_case_texts(codec, library):
    specials = [
        "a<|endoftext|>b <|startoftext|><|endoftext|>",
        "<|ENDOFTEXT|> <|endoftext|",
        "e<|endoftext|>\u0301",
    ]
    texts = [
        "It's they'RE ''s 'LL 12,5%",
        "e\u0301 \u0301x Å ﬁ",
        "word</w> </w>",
        "a\x85b\u2028c\u200bd\ufeff",
    ]
    assert_matches_reference_tokenizer(
        codec,
        library,
        [
            *EDGE_CASE_TEXTS[1:],
            *specials,
            *texts,
            "a" * 50_001,
            "hahe" * 20_000,
            "!" * 9999,
        ],
    )


def test_codec_matches_reference_on_first_unicode_blocks(codec, library):
    assert_matches_reference_tokenizer(
        codec,
        library,
        [f"a{chr(code)}B {chr(code) * 2}. 1{chr(code)}'s" for code in range(0x3100)],
    )


def test_codec_matches_reference_on_ascii_vocabulary(codec, library):
    tokens = [
        token.removesuffix("</w>") for token in library.get_vocab() if token.isascii()
    ]
    assert_matches_reference_tokenizer(
        codec,
        library,
        [" ".join(sorted(tokens)), "".join(sorted(filter(str.isalpha, tokens)))],
    )


@settings(max_examples=100)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" 'sAe")),
        max_size=20,
    )
)
def test_codec_matches_reference_on_arbitrary_text(codec, library, texts):
    assert_matches_reference_tokenizer(codec, library, texts)


def test_codec_is_picklable_after_use(codec):
    ids = codec.encode("café 東京").tolist()
    assert pickle.loads(pickle.dumps(codec)).encode("café 東京").tolist() == ids


def test_used_codec_is_freed_when_last_reference_is_deleted():
    used_codec = Codec()
    used_codec.encode("word")
    codec_ref = weakref.ref(used_codec)
    del used_codec
    assert codec_ref() is None


def test_cache_eviction_does_not_change_encoding(library, monkeypatch):
    monkeypatch.setattr("tallymill.llm.bpe._REMEMBERED_BYTES", 500)
    monkeypatch.setattr("tallymill.llm.merges._PAIRS_REMEMBERED", 3)
    assert_matches_reference_tokenizer(
        Codec(), library, [f"{generate_text(n % 3, 20)}<|endoftext|>" for n in range(9)]
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        Codec(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def test_handles_edge_case_rows(spark, codec):
    docs = with_clashing_columns(
        documents(spark, [(1, None), (2, " "), *[(None, "Hello!")] * 2]), "Token_Ids"
    )
    decoded = decode_tokens(encode_texts(docs, codec), codec)
    assert decoded.columns == [*docs.columns[:-1], "token_ids", "decoded"]
    assert_rows_equal(
        decoded.select("doc_id", "decoded"),
        [(1, ""), (2, ""), *[(None, "hello</w> !</w>")] * 2],
    )
    token_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 0, 99_999],)], "token_ids array<int>"
    )
    assert_rows_equal(decode_tokens(token_ids_df, codec, keep=[]), [("",), ("!",)])
    assert encode_texts(docs.limit(0), codec).count() == 0


def test_token_digests_match_reference_tokenizer(spark, data_dir, library):
    def expected_row(row):
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        return (
            row.doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    assert_rows_equal(
        token_digests(spark, data_dir),
        map(expected_row, read_table(spark, data_dir, "documents").collect()),
    )
