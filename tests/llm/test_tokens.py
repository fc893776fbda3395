import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lakeload.llm import byte_bpe, token_files
from lakeload.llm.jobs import SPLIT_PATTERN
from lakeload.session import new_run_dir


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def reference(folder):
    ranks = byte_bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    return ranks, tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(n):
    rng = random.Random(7)
    parts = ["a", "b", "aa", " ", "  ", "\n", "\t", "the", "ing", "é", "日本", "😀", "1", "22", "!", "'s", "'", "ABC", "----", "\x00", " the"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_transducer_gives_the_ids_of_merging_by_rank(reference):
    ranks, expected = reference
    codec, decoder = byte_bpe.Codec(ranks, SPLIT_PATTERN), byte_bpe.Decoder({v: k for k, v in ranks.items()})
    texts = [*made_up_texts(5000), "ab" * 20_000]
    for text, found in zip(texts, codec.encode(texts), strict=True):
        ids = np.frombuffer(found, "<u4").tolist()
        assert ids == expected.encode_ordinary(text), text
        assert "".join(decoder.decode_stream([i] for i in ids)) == text


def test_new_words_are_encoded_together(reference, monkeypatch):
    """Only very long words are read on their own; the words here are made up for the test."""
    ranks, expected = reference
    codec, alone = byte_bpe.Codec(ranks, SPLIT_PATTERN), []
    encode = codec.transducer.encode
    monkeypatch.setattr(codec.transducer, "encode", lambda data: alone.append(data) or encode(data))
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(1, 20))) for _ in range(5000)] + ["z" * 128, "q" * 129]
    found = codec.encode(words)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [expected.encode_ordinary(word) for word in words]
    assert alone == [b"q" * 129]


def test_stream_decoder_waits_for_whole_characters(reference):
    decoder = byte_bpe.Decoder({v: k for k, v in reference[0].items()})
    ids = [reference[0][bytes([byte])] for byte in "é".encode()]
    assert list(decoder.decode_stream([[ids[0]], [ids[1]]])) == ["", "é", ""]
    assert "".join(decoder.decode_stream([[ids[0]]])) == "�"


def test_documents_round_trip(odd_docs, no_docs, folder, reference):
    ranks = f"{folder}/byte_bpe_50k.tiktoken"
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, ranks, SPLIT_PATTERN), ranks)
    assert sorted((r.doc_id, r.text) for r in decoded.collect()) == sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    both = byte_bpe.encode_texts(odd_docs, ranks, SPLIT_PATTERN, decoded=True)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, decoded.collect()))
    assert byte_bpe.id_digests(byte_bpe.encode_texts(no_docs, ranks, SPLIT_PATTERN).selectExpr("*", "'' text")).count() == 0


def test_word_encoder_equals_the_tokenizer(folder):
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as source:
        model = source.read()
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    texts = made_up_texts(5000) + ["one two\nthree  four", "a b\nc", "<|endoftext|> x"]
    found = token_files.WordEncoder(model, "<u2").encode(texts)
    assert [np.frombuffer(x, "<u2").tolist() for x in found] == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("count, span", [(0, 1), (1, 5), (1000, 3), (1000, 10**12), (5000, 10**4)])
def test_elias_fano_gives_back_every_value(count, span):
    values = np.sort(np.random.default_rng(0).integers(-span, span, count))
    packed = token_files.EliasFano.of(values)
    assert (packed.values() == values).all()
    assert all(packed.select(i) == values[i] for i in range(0, count, 7))


def test_token_files_hold_all_documents_in_order(spark, odd_docs, no_docs, folder):
    model = f"{folder}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(model)
    tokenizer.encode_special_tokens = True
    target = new_run_dir(spark, "test-tokens")
    manifest = token_files.write_token_files(odd_docs, target, model, partitions=3)
    found = sorted(tuple(r) for r in token_files.read_token_files(manifest, target).collect())
    start, expected = 0, []
    for row in sorted(odd_docs.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    part = manifest.orderBy("part").first()
    file = token_files.TokenFile(f"{target}/{part.file}")
    assert [file.ids(i).tolist() for i in range(part.n_docs)] == [ids.tolist() for _, _, ids in file.documents()]
    target = new_run_dir(spark, "test-tokens")
    assert token_files.read_token_files(token_files.write_token_files(no_docs, target, model), target).count() == 0
