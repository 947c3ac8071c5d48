"""Memoised encoding, packing and token files against the tokenizers library itself."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flockstat.llm import packing, token_files
from flockstat.llm.tokens import WordEncoder, read_vocabulary, tokenizer_file

ODD_TEXTS = ["", " ", "a", "  two  spaces ", "tab\tand\nnew\n\nlines\r\n", "it's 12,345 o'clock", "é a b  x",
             "\x1c a\x1cb \x1f", "word\n", "\nword", "naïve ΣΑΣ. Σ", "日本語 テキスト", "x" * 5000, "a\x00b \x00", "end <|endoftext|> end",
             "The cat, sat. Well!! no?! don't. a.b, É, x9. Ab*** \n|", "Under_score, (brackets).", "a'. 's. it's, 'S"]


def plain(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_memo_gives_the_ids_of_the_whole_text(name):
    vocabulary = read_vocabulary(tokenizer_file(name))
    texts = ODD_TEXTS + [" ".join(pair) for pair in zip(ODD_TEXTS, ODD_TEXTS[1:])]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(vocabulary, memo_words=10).encode(texts)]
    assert got == plain(vocabulary, texts)


@settings(deadline=None, max_examples=150)
@given(st.text(alphabet=" \n\tab'sé.,A!1́\xa0\x1d", max_size=30))
def test_memo_on_any_mix_of_space_and_words(text):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        own = ENCODERS.setdefault(name, WordEncoder(read_vocabulary(tokenizer_file(name))))
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


ENCODERS = {}


def rows(spark, texts, **extra):
    return spark.createDataFrame([(i * 7, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, length string")


def test_pieces_cover_each_document_and_fill_sequences(spark):
    texts = [*ODD_TEXTS, None, "the cat sat on the mat " * 3000, *["a b c d"] * 50]
    vocabulary = read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    got = packing.pack_documents(rows(spark, texts), vocabulary).toPandas()
    want = [ids + [1] for ids in plain(vocabulary, [text or "" for text in texts])]
    for i, ids in enumerate(want):
        own = got[got.doc_id == i * 7].sort_values("piece")
        assert own.piece.tolist() == list(range(-(-len(ids) // 4096)))
        for row in own.itertuples():
            part = ids[row.start:row.start + row.length]
            assert len(part) == row.length == min(4096, len(ids) - row.start)
            assert zlib.crc32(np.array(part, "<u4").tobytes()) == row.ids_crc32
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 4096
    assert got.sequence_id.nunique() == -(-sum(map(len, want)) // 4096)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.sort(np.random.default_rng(1).integers(1, 100, 2000))[::-1]
    capacity = packing.Capacity(tokens=100, documents=4, attention=6000, weights=(1, 0.5, 0.5), rule=rule)
    lengths = lengths[lengths**2 <= 6000]
    bins, offsets = packing.place(lengths, capacity)
    for own in (bins == b for b in range(bins.max() + 1)):
        assert own.sum() <= 4 and lengths[own].sum() <= 100 and (lengths[own] ** 2).sum() <= 6000
        assert sorted(offsets[own]) == sorted(np.cumsum(lengths[own]) - lengths[own])
    with pytest.raises(ValueError):
        packing.place(np.array([101]), capacity)


def test_empty_table_packs_to_nothing(spark):
    vocabulary = read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    assert packing.pack_documents(rows(spark, ["a"]).limit(0), vocabulary).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_words_decode_to_the_values_encoded(values):
    words, escapes = token_files.encode(np.array(values, np.uint64))
    assert token_files.decode(words, escapes, len(values)).tolist() == values


def test_files_give_back_every_document_in_order(spark, tmp_path):
    texts = [*ODD_TEXTS, None, "the cat sat " * 9000, *["a b c d"] * 50]
    vocabulary = read_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    path = str(tmp_path / "files")
    token_files.write_token_files(rows(spark, texts).repartition(5), vocabulary, 2, path, block_ids=100)
    got = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for i, (row, ids) in enumerate(zip(got, plain(vocabulary, [text or "" for text in texts]), strict=True)):
        assert (row.doc_id, row.start, row.n_tokens) == (i * 7, start, len(ids) + 1)
        assert row.ids_crc32 == zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        start += row.n_tokens


def test_no_documents_give_no_files_rows(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(rows(spark, ["a"]).limit(0), read_vocabulary(tokenizer_file("byte_bpe_50k.json")), 2, path)
    assert token_files.read_token_files(spark, path).count() == 0
