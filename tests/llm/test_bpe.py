"""Encoding against the tokenizers library, and exact round trips."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelhouse.llm.bpe import Codec, decode, encode, read_definition, tokenizer_file
from texts import COLUMNS, prose, rows


@pytest.fixture(scope="module")
def codec():
    return Codec(read_definition(tokenizer_file()))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


PIECES = st.sampled_from(["the", " ", "  ", "\n", "'s", "'ll", "é", "ß", "漢", "😀", "12", "²", "!!", "<|endoftext|>", "<|endof", "\x1c", "\xa0", "×"])


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.text(max_size=40), st.lists(PIECES, max_size=20).map("".join)), max_size=5))
def test_same_ids_as_the_library(codec, library, texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert codec.decode(ids).to_pylist() == texts


def test_ids_leave_in_slices(codec):
    texts = pa.array([prose(i, 2_000) for i in range(200)], pa.string())
    parts = list(codec.encode_slices(texts))
    assert max(codec.decode(part).nbytes for part in parts) < texts.nbytes / 3
    assert codec.decode(pa.concat_arrays(parts)).equals(texts)


def test_columns_round_trip(spark):
    definition = read_definition(tokenizer_file())
    docs = spark.createDataFrame(rows(), COLUMNS).select("text", encode("text", definition).alias("ids"))
    for row in docs.select("text", decode("ids", definition).alias("back")).collect():
        assert row.back == (row.text or "")
