"""Token ids, their files and packing, as exact round trips."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import document_rows, frame, odd_texts
from tidelog.llm.huffman import MAX_BITS, Code, code_lengths
from tidelog.llm.packing import pack, plan_sequences
from tidelog.llm.token_files import read_tokens, write_tokens
from tidelog.llm.tokens import encode_texts, tokenizer_path


@pytest.fixture(scope="module")
def direct():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_words_give_the_ids_of_whole_texts(direct):
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "a", "b's", "é", "1", "2.", ".", "?!", "\t", "the", "It's", "<|endoftext|>", "\x1c", "漢", "²", "a\n", "É."]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(3000)] + [None]
    with open(tokenizer_path(), encoding="utf-8") as file:
        got = encode_texts({"file": file.read()}, texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in got] == [direct(text) for text in texts]


def test_marks_after_a_word_give_the_ids_of_whole_texts(direct):
    texts = [f"so {word}{mark} {word}{mark}{mark} {mark} end" for word in ("the", "Unmemoed", "é", "漢字", "²", "a1") for mark in ".,!?;:|&$%#*"]
    with open(tokenizer_path(), encoding="utf-8") as file:
        got = encode_texts({"file": file.read()}, texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in got] == [direct(text) for text in texts]


def test_added_token_keeps_its_id():
    with open(tokenizer_path(), encoding="utf-8") as file:
        ids, = encode_texts({"file": file.read()}, ["a b <|endoftext|> c"])
    assert len(ids) == 4 * 6 and 50256 in np.frombuffer(ids, dtype="<u4")


@pytest.mark.parametrize("n", [1, 2, 3, 50, 3000])
def test_code_round_trip(n):
    draw = np.random.default_rng(n)
    ids = np.sort(draw.choice(60_000, n, replace=False))
    code = Code(ids, code_lengths(draw.integers(1, 1000, n)))
    for size in (0, 1, 255, 256, 257, 5000):
        some = draw.choice(ids, size)
        data, checkpoints = code.encode(some)
        assert (code.decode(data, checkpoints, size) == some).all()


def test_code_lengths_are_limited_and_complete():
    lengths = code_lengths(np.array([2**i for i in range(40)]))
    assert lengths.max() <= MAX_BITS and (0.5 ** lengths.astype(float)).sum() == 1


def test_token_files_round_trip(spark, tmp_path, direct):
    rows = document_rows(odd_texts())
    write_tokens(frame(spark, rows), f"{tmp_path}/files", tokenizer_path())
    got = sorted(read_tokens(spark, f"{tmp_path}/files").collect(), key=lambda row: row.start)
    want = sorted(((row[0] is None, row[0] or 0, direct(row[1])) for row in rows))
    start = 0
    for row, (_, doc_id, ids) in zip(got, want, strict=True):
        assert (row.doc_id or 0, row.start, row.ids) == (doc_id, start, ids)
        start += len(ids)


def test_packing_is_tight_and_whole(spark, direct):
    rows = document_rows(odd_texts())
    got = pack(frame(spark, rows), tokenizer_path(), capacity=64).collect()
    ids = {row[0]: direct(row[1]) for row in rows}
    filled = {}
    for row in got:
        piece = np.array(ids[row.doc_id][row.start:row.start + row.length], dtype="<u4")
        assert len(piece) == row.length and zlib.crc32(piece.tobytes()) == row.ids_crc32
        assert row.length == 64 or row.piece == 0
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(len(direct(row[1])) for row in rows)
    assert sum(row.length for row in got) == total and len(filled) <= -(-total // 64) + 3


def test_plan_places_every_piece_once():
    histogram = {7: 5, 3: 11, 10: 2, 1: 4, 5: 3}
    runs = plan_sequences(histogram, 10)
    assert {length for length, *_ in runs} == set(histogram)
    ranks = {length: sorted(rank for size, rank, *_ in runs if size == length) for length in histogram}
    assert all(found[0] == 0 and found[-1] < histogram[length] for length, found in ranks.items())


def test_empty_table(spark, tmp_path):
    assert pack(frame(spark, []), tokenizer_path()).count() == 0
    write_tokens(frame(spark, []), f"{tmp_path}/none", tokenizer_path())
    assert read_tokens(spark, f"{tmp_path}/none").count() == 0
