"""Token ids, counts and the token store against the tokenizer libraries."""

import os
import random
import time
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from formledger.llm.piece_encoding import decode_pieces, encode_pieces
from formledger.llm.piece_transducer import PieceTransducer
from formledger.llm.token_counts import count_tokens
from formledger.llm.token_store import count_token, find_token, map_documents, read_documents, write_tokens
from formledger.llm.wavelet import WaveletMatrix
from tests.llm.rows import documents, no_documents, odd_texts, sentence


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


@pytest.fixture(scope="module")
def pieces():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def texts():
    rng = random.Random(6)
    signs = "abz  \t\n.,'’-–0123456789éßİſKΣσςñ한北😀\u0301\u200d\x1c\x85\xa0<>|"
    odd = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [*odd_texts(), "<|endoftext|> and <|startoftext|>x", "it's we'll I'D 3rd 1,000.50", "  two  spaces ▁ mark ▁▁", *odd, *(sentence(rng, 40) for _ in range(20))]


def test_counts_are_the_library_s(spark, model):
    rows = [*enumerate(texts()), (0, "again"), (None, "no id")]
    library = Tokenizer.from_str(model)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(tuple, count_tokens(documents(spark, rows), model).collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(no_documents(spark), model).count() == 0


def test_store_gives_back_every_document(spark, model, tmp_path):
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts())] + [(0, "again"), (None, "no id")]
    library = Tokenizer.from_str(model)
    path = str(tmp_path / "store")
    write_tokens(documents(spark, rows), model, path, end_id=2)
    found = sorted(read_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in found] == np.cumsum([0, *(len(r["ids"]) for r in found[:-1])]).tolist()
    expected = sorted((str(i), [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows)
    assert sorted((str(r["doc_id"]), r["ids"]) for r in found) == expected
    every = np.concatenate([r["ids"] for r in found])
    for token in (2, int(every[5]), 49000):
        assert count_token(spark, path, token) == (every == token).sum()
        assert sorted(r["place"] for r in find_token(spark, path, token).collect()) == np.flatnonzero(every == token).tolist()


def test_empty_store(spark, model, tmp_path):
    write_tokens(no_documents(spark), model, str(tmp_path / "store"), end_id=2)
    assert read_documents(spark, str(tmp_path / "store")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 511, 4096, 5000])
def test_wavelet_matrix(size):
    ids = np.random.default_rng(size).zipf(1.4, size).clip(max=60_000).astype(np.uint16)
    found = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert len(found) == size and found.ids().tolist() == ids.tolist()
    assert [found[i] for i in range(0, size, 97)] == ids[::97].tolist()
    for token in (1, 2, 17, 60_001):
        assert found.places(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert found.count(token, size // 3, size) == (ids[size // 3 :] == token).sum()


def test_planes_cost_a_few_passes_over_the_ids():
    """A pass is one split of all ids by a bit, with masks as indices; there are twelve planes."""
    ids = np.random.default_rng(5).integers(0, 1 << 12, 1 << 19).astype(np.uint16)
    odd = (ids & 1) != 0
    matrix = WaveletMatrix.build(ids)

    def seconds(job) -> float:
        spans = []
        for _ in range(9):
            start = time.process_time()
            job()
            spans.append(time.process_time() - start)
        return min(spans)

    one_pass = seconds(lambda: np.concatenate((ids[~odd], ids[odd])))
    assert seconds(lambda: WaveletMatrix.build(ids)) < 7 * one_pass
    assert seconds(matrix.ids) < 7 * one_pass


def test_documents_are_mapped_where_they_are_read(spark, model, tmp_path):
    rows = list(enumerate(texts()))
    write_tokens(documents(spark, rows), model, str(tmp_path / "store"), end_id=2)
    found = map_documents(
        spark, str(tmp_path / "store"), "doc_id long, n long", lambda: lambda docs: {"doc_id": docs["doc_id"], "n": np.diff(docs["ids"].offsets.to_numpy()).astype(np.int64)}
    )
    assert sorted(map(tuple, found.collect())) == sorted((r["doc_id"], len(r["ids"])) for r in read_documents(spark, str(tmp_path / "store")).collect())


def test_pieces_are_the_library_s_and_read_back(spark, pieces):
    rows = list(enumerate(texts()))
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    ids = encode_pieces(spark, F.col("text"), pieces)
    found = documents(spark, rows).select("doc_id", ids.alias("ids")).select("doc_id", "ids", decode_pieces(spark, F.col("ids"), pieces).alias("text")).collect()
    for row, (_, text) in zip(sorted(found), rows, strict=True):
        assert row["ids"] == library.encode(text or "")
        assert row["text"] == library.decode(row["ids"])
        if "▁" not in (text or ""):
            assert row["text"] == (text or "")
    assert no_documents(spark).select(ids).count() == 0


def unigram_model() -> bytes:
    """A small unigram model, made up for the test: its pieces overlap, so costs decide."""
    model = sentencepiece_model_pb2.ModelProto()
    kinds = model.SentencePiece
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model.trainer_spec.UNIGRAM, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    scores = {"a": -3.1, "b": -3.4, "c": -4.3, "▁": -2.2, "ab": -4.9, "bc": -5.3, "abc": -8.7, "ca": -6.1, "▁a": -4.6, "▁ab": -7.9, "cab": -8.2, "aa": -6.7}
    special = [("<unk>", 0.0, kinds.UNKNOWN), ("<s>", 0.0, kinds.CONTROL), ("</s>", 0.0, kinds.CONTROL)]
    for piece, score, kind in [*special, *((f"<0x{b:02X}>", 0.0, kinds.BYTE) for b in range(256)), *((p, s, kinds.NORMAL) for p, s in scores.items())]:
        model.pieces.add(piece=piece, score=score, type=kind)
    return model.SerializeToString()


def test_cheapest_path_of_a_unigram_model():
    library = sentencepiece.SentencePieceProcessor(model_proto=unigram_model())
    transducer = PieceTransducer(unigram_model())
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice("aabbcc xé") for _ in range(rng.randrange(1, 20)))
        assert transducer.encode(text).tolist() == library.encode(text), text
