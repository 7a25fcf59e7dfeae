"""Test forced-boundary BPE encoding against the `tokenizers` package, and verify lossless round trips."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoreloom.llm.bpe import Vocabulary, decode_documents, encode_documents
from scoreloom.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.rows import index_by_key, collect_rows

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "</w>",
    "́",
    "aaaa",
    "12",
    "ΑΣ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def both(path) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary.load(path), Tokenizer.from_file(path)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=10
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    vocab, reference = both
    ids = pa.concat_arrays(vocab.encode(Texts.of(pa.array(texts)).portions(8)))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocab.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_splits_words_between_unmergeable_characters(both):
    vocab, reference = both
    word = "".join(random.Random(1).choices("qxzjv~^`", k=400))
    boundaries = np.flatnonzero(
        vocab.merges.forced_cuts(np.array([ord(char) for char in word]))
    )
    assert len(boundaries) > 50
    assert set(boundaries.tolist()) <= {
        token.offsets[0] for token in reference.model.tokenize(word)
    }


def test_encodes_edge_case_and_long_documents(spark, path, both):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 6000),
        "a" * 5001,
        "".join(rng.choices("etaoinshr", k=20_000)),
        "=" * 65,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]

    encoded = collect_rows(
        encode_documents(documents(spark, rows, clashing=True), path, decoded=True)
    )
    expected_ids = [
        both[1].encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (doc_id, ids, both[1].decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(rows, expected_ids)
    ]
    assert sorted((tuple(row.values()) for row in encoded), key=str) == sorted(
        expected, key=str
    )


def test_byte_level_vocabulary_round_trips_losslessly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "".join(EDGE_CASE_FRAGMENTS)]))
    invalid_df = spark.createDataFrame(
        [(-1, None), (-2, [None, -1, 10**6, 64])], "doc_id long, ids array<int>"
    )

    decoded = decode_documents(
        encode_documents(documents(spark, texts.items()), path).union(invalid_df), path
    )
    assert index_by_key(collect_rows(decoded), "doc_id", "text") == {
        n: text or "" for n, text in texts.items()
    } | {-1: "", -2: "a"}


def test_handles_empty_input_and_rejects_unsupported_vocabulary(spark, path, tmp_path):
    assert encode_documents(documents(spark, []), path).isEmpty()
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.load(str(tmp_path / "random.json"))
