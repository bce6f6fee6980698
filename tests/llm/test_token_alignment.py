"""Token groups and corpus counts against a plain comparison of the two libraries' tokens."""

import hashlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from reelhouse.llm.bpe import read_definition, tokenizer_file
from reelhouse.llm.token_alignment import Aligner, alignment_report, group_tokens, piece_file
from texts import COLUMNS, rows
from tokenizers import Tokenizer

# Made-up texts with special tokens as plain text, odd spaces, other scripts and signs that a tokenizer changes.
ODD = [
    "<|endoftext|> and <s>", " ", "   three  spaces ", "a\n\n b\tc\r\n", "日本語のテキスト 漢字", "naïve café ß", "▁mark", " wide　",
    "👩‍👩‍👧 emoji", "0x1F 12345678", "don't we'll", "\x00\x1f", "it's <0x0A> <unk>",
]


@pytest.fixture(scope="module")
def files():
    with open(piece_file(), "rb") as file:
        return read_definition(tokenizer_file()), file.read()


def plain_groups(text, a, b, piece_bytes, letters):
    if not text:
        return []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [piece_bytes(i) for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]), np.cumsum([len(t) for t in bytes_b])
    cuts = sorted({*ends_a.tolist()} & {*ends_b.tolist()})
    groups = {cut: ([], []) for cut in cuts}
    for side, (ids, ends) in enumerate([(ids_a, ends_a), (ids_b, ends_b)]):
        for i, end in zip(ids, ends, strict=True):
            groups[cuts[bisect_left(cuts, end)]][side].append(i)
    return list(groups.values())


def test_report_matches_the_libraries(spark, files):
    docs = rows() + [(100 + i, text, "en", "s", 1, 1, "n") for i, text in enumerate(ODD)]
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(i): i for i in visible} | {chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in visible)}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    groups = [plain_groups(d[1], a, b, piece, letters) for d in docs]
    links = [Counter((x, y) for ga, gb in g for x in ga for y in gb) for g in groups]
    count = Counter(pair for own in links for pair in own)
    most = {}
    for (x, _), n in count.items():
        most[x] = max(most.get(x, 0), n)
    want = []
    for d, g, own in zip(docs, groups, links, strict=True):
        text = ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in g)
        want.append((
            d[0], sum(len(ga) for ga, _ in g), sum(len(gb) for _, gb in g), len(g), sum(own.values()),
            sum(n for p, n in own.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in own.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    got = alignment_report(spark.createDataFrame(docs, COLUMNS), *files).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(not w[1] for w in want) == 4


def test_empty_table(spark, files):
    assert alignment_report(spark.createDataFrame([], COLUMNS), *files).collect() == []


def test_small_memory_gives_the_same_tokens(files, monkeypatch):
    import pyarrow as pa

    texts = pa.array([r[1] for r in rows()] + ODD)
    whole = pa.concat_arrays(Aligner(*files).align(texts))
    monkeypatch.setattr("reelhouse.llm.token_alignment.KEPT_WORDS", 10)
    again = Aligner(*files)
    assert all(next(again.align(texts[i : i + 1]))[0].as_py() == whole[i].as_py() for i in range(len(texts)))


@given(st.lists(st.integers(1, 5), min_size=1, max_size=40), st.randoms())
def test_groups_end_where_both_sides_cut(lengths, random):
    ends_a = np.cumsum(lengths)
    ends_b = np.array(sorted({int(ends_a[-1]), *random.sample(range(1, int(ends_a[-1]) + 1), min(len(lengths), int(ends_a[-1])))}))
    cuts = np.intersect1d(ends_a, ends_b)
    ga, gb = group_tokens(ends_a, ends_b)
    assert ga.tolist() == np.searchsorted(cuts, ends_a).tolist()
    assert gb.tolist() == np.searchsorted(cuts, ends_b).tolist()
