"""Test BPE against the `tokenizers` library. The edge-case texts are synthetic."""

import json
import os
import struct
import subprocess
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from bidwright.llm import queries
from bidwright.llm.bpe import BpeCodec, decode_documents, encode_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_df,
    get_sample_folder,
    read_sample_rows,
)

TEXT_FRAGMENTS = [
    *"the aaa ING 's 'LL ΟΣ İ 12 !! </w> <|endoftext|>".split(),
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "\u0301",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return path, BpeCodec(path), Tokenizer.from_file(path)


def round_trip_with_library(hf_tokenizer, texts):
    ids = [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return ids, [
        hf_tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]


def assert_same_as_library(tokenizer, texts):
    _, codec, hf_tokenizer = tokenizer
    ids = codec.encode(pa.array(texts, pa.string()))
    assert (ids.to_pylist(), codec.decode(ids).to_pylist()) == round_trip_with_library(
        hf_tokenizer, texts
    )


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.none() | TEXT_STRATEGY, min_size=1, max_size=5))
def test_matches_library_on_arbitrary_text(tokenizer, texts):
    assert_same_as_library(tokenizer, texts)


def test_matches_library_on_first_two_unicode_planes_and_long_fragments(tokenizer):
    words = [
        f"a{chr(code_point)}!"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    lines = [" ".join(words[start : start + 64]) for start in range(0, len(words), 64)]
    assert_same_as_library(
        tokenizer,
        [*lines, "thereon" * 500, "=" * 999, *("a" * size for size in range(40, 60))],
    )


def test_tokens_do_not_cross_fragment_boundaries(tokenizer):
    merges = tokenizer[1].merges
    data = np.frombuffer("qzxjñ日本ßqq".encode(), np.uint8)
    offsets = merges.fragment_offsets(data, np.array([0, len(data)]))
    (ids,) = merges.encode(pa.array([data.tobytes()])).to_pylist()
    assert len(offsets) > 2 and set(offsets[1:]) <= set(
        np.cumsum([len(merges.spellings[token_id]) for token_id in ids])
    )


def test_encode_and_decode_documents_round_trip(spark, tokenizer):
    path, _, hf_tokenizer = tokenizer
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    result = decode_documents(
        encode_documents(create_df(spark, rows, also=["ids", "decoded"]), path), path
    ).collect()
    expected = zip(
        rows, *round_trip_with_library(hf_tokenizer, [text for _, text in rows])
    )
    assert_same_rows([(row[:2], row.ids, row.decoded) for row in result], expected)
    assert_extra_columns_preserved(result)
    invalid_ids_df = create_df(
        spark, [(None,), ([None, -1, 300, 10**9],)], "ids array<int>"
    )
    assert {
        row.decoded for row in decode_documents(invalid_ids_df, path).collect()
    } == {"", hf_tokenizer.decode([300])}
    assert encode_documents(create_df(spark, []), path).collect() == []


def test_pickled_codec_works_without_package_installed(tokenizer):
    script = (
        "import pickle, sys, pyarrow; sys.modules['bidwright'] = None; "
        "print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['far away'])).to_pylist())"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(tokenizer[1])
    )
    assert json.loads(stdout) == round_trip_with_library(tokenizer[2], ["far away"])[0]


def test_rejects_unsupported_tokenizer_file(tmp_path):
    spec = json.loads(Path(queries.default_tokenizer()).read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not plain BPE"):
        BpeCodec(str(tmp_path / "random.json"))


def test_query_digests_match_library(spark):
    docs = read_sample_rows("documents")
    ids, decoded = round_trip_with_library(
        Tokenizer.from_file(queries.default_tokenizer()), [doc["text"] for doc in docs]
    )
    packed = [struct.pack(f"<{len(token_ids)}I", *token_ids) for token_ids in ids]
    expected = [
        (
            doc["doc_id"],
            len(id_bytes) // 4,
            sha256(id_bytes).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc, id_bytes, text in zip(docs, packed, decoded)
    ]
    assert_same_rows(
        queries.bpe_round_trip(spark, get_sample_folder()).collect(), expected
    )
