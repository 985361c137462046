"""Byte-level BPE and token counts against the public tokenizer libraries."""

import os
import random
import sys

import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from tillstar.llm.byte_pairs import PieceEncoder, decode, encode, read_ranks, split_text
from tillstar.llm.merging import NEVER, SPLIT_PATTERN, merge
from tillstar.llm.token_counts import TokenizerFile, count_tokens


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def entries():
    return read_ranks(_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(entries):
    return tiktoken.Encoding("multi", pat_str=SPLIT_PATTERN, mergeable_ranks={e: i for i, e in enumerate(entries)},
                             special_tokens={})


def _texts():
    rng = random.Random(5)
    alphabets = ["abcdeth in", "aábcßñ çé", "0123456789.,", "\n\t  \r 　\x1c\x85", "<|endoftext|>", "日本語テキスト", "😀👩‍🔬'sS'T"]
    mixed = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(120))) for _ in range(1500)]
    return [None, "", " ", "a" * 5000, "ab" * 4000, " " * 3000, "<|endoftext|>", "x<|endoftext|> y<|endoftext|><|endoftext|>",
            *mixed]


def test_round_trip_and_library_ids(spark, entries, library):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, decoded string")
    got = {r.doc_id: r for r in decode(encode(docs, entries), entries).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        assert got[i].token_ids == library.encode_ordinary(text or ""), text
        assert bytes(got[i].decoded) == (text or "").encode()


def test_every_character_splits_alike(entries, library):
    encoder, pattern = PieceEncoder(entries), regex.compile(SPLIT_PATTERN)
    odd = []
    for code in range(sys.maxunicode + 1):
        if 0xD800 <= code < 0xE000 or 0x20000 <= code < 0xE0000 and code % 97:
            continue
        text = f"a{chr(code)}1{chr(code)} {chr(code)} !{chr(code)}"
        if [t for p in pattern.findall(text) for t in encoder.encode(p.encode())] != library.encode_ordinary(text):
            odd.append(hex(code))
    assert odd == []


def test_counts_equal_library(spark):
    tokenizer, library = TokenizerFile(_file("byte_bpe_50k.json")), Tokenizer.from_file(_file("byte_bpe_50k.json"))
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, tokenizer).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in rows}


def test_empty_table(spark, entries):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(empty, entries), entries).collect() == []
    assert count_tokens(empty, TokenizerFile(_file("byte_bpe_50k.json"))).collect() == []


def test_ascii_texts_split_as_all_texts():
    """Random strings of awkward ASCII characters, made up for the test."""
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choices("ab's tlreLL'dvm09_-.\n\r\t\x0b\x0c\x1c\x1f\x00\x7f  ", k=draw.randrange(12)))
        assert split_text(text) == regex.findall(SPLIT_PATTERN, text)


def test_fitting_pairs_are_those_that_merging_leaves():
    """Random vocabularies over three letters. As in training, each entry joins two tokens that
    the entries before it leave side by side."""
    draw = random.Random(7)
    for _ in range(60):
        entries = [bytes([b]) for b in range(256)]
        ranks = {entry: rank for rank, entry in enumerate(entries)}

        def merged(piece):
            return merge([bytes([b]) for b in piece], lambda a, b: ranks.get(a + b, NEVER))

        for _ in range(40):
            left, right = (draw.choice([b"a", b"b", b"c", *entries[256:]]) for _ in range(2))
            if left + right not in ranks and merged(left + right) == [left, right]:
                ranks[left + right] = len(entries)
                entries.append(left + right)
        encoder = PieceEncoder(entries)
        for _ in range(200):
            piece = bytes(draw.choices(b"abc", k=draw.randrange(1, 30)))
            assert [entries[token] for token in encoder.encode(piece)] == merged(piece)
