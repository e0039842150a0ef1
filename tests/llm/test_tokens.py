import os
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import scale_dir
from wxroll.llm import mixing, token_counts, token_files

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: blanks, rare characters, byte pieces and strings that look like special tokens.
TEXTS = st.lists(st.sampled_from(list(" \n\t\r▁aeinrst.,'é漢字😀\x00\x1c\x85\xa0ABC019<s>") + ["ing ", "lower", "'ll", "<|endoftext|>", "\n\n"]), max_size=60).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=8))
def test_token_counts_equal_the_library(texts):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert token_counts.transducer(PIECES).batch(texts).tolist() == [len(x) for x in model.encode(texts)]


def test_states_and_words_can_be_forgotten(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 5)
    monkeypatch.setattr(token_counts, "MAX_WORDS", 3)
    texts = ["the cat sat on the mat with another cat", "lowering the mat", None, "", "x" * 5000]
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert token_counts.CountTransducer(PIECES).batch(texts).tolist() == [len(model.encode(x or "")) for x in texts]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_document_token_counts(spark, sf):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    docs = spark.read.parquet(f"{scale_dir(sf)}/documents.parquet").select("doc_id", "text").collect()
    found = token_counts.run_token_counts(spark, scale_dir(sf)).collect()
    counts = [(r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs]
    assert sorted(map(str, found)) == sorted(f"Row(doc_id={i}, n_bytes={b}, n_tokens={n}, over_limit={n > 4096})" for i, b, n in counts)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=8))
def test_word_encoder_equals_the_library(texts):
    encode = token_files.encoder(BYTES)
    expected = [x.ids for x in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, encode.dtype).tolist() for x in encode.batch(texts)] == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**62)).map(sorted))
def test_elias_fano_round_trip(values):
    code = token_files.EliasFano.encode(np.array(values, np.uint64))
    found, rest = token_files.EliasFano.from_buffer(memoryview(code.to_bytes() + b"rest"))
    assert bytes(rest) == b"rest"
    assert found.values().tolist() == values == [found.select(i) for i in range(len(values))]


@pytest.mark.parametrize("file_ids", [500, 8_000_000])
def test_token_files_round_trip(spark, tmp_path, file_ids):
    docs = spark.read.parquet(f"{scale_dir('odd')}/documents.parquet").limit(150).select("doc_id", "text").collect()
    docs += [(None, "no id"), (-5, None), (-5, ""), (2**62, "<|endoftext|> last")]
    table = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, place string")
    token_files.write_token_files(table, f"file://{tmp_path}/t", BYTES, end_id=2, file_ids=file_ids)
    tokenizer, start, expected = Tokenizer.from_file(BYTES), 0, []
    for doc_id, text in sorted(docs, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, ids))
        start += len(ids)
    found = token_files.read_token_files(spark, f"file://{tmp_path}/t").orderBy("start").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected


@pytest.mark.parametrize("doc_ids", [[None, None], [None, 3, 3], [3, None, -5, 2**62, 3, None], [3, 2, 1], [1, None]])
def test_document_ids_in_any_order(doc_ids):
    texts = [b"\1\0" * (i + 1) for i in range(len(doc_ids))]
    assert token_files.unpack_file(token_files.pack_file(doc_ids, texts, 2))[0] == doc_ids


def test_corpus_is_encoded_in_training_order(spark, tmp_path):
    """Made-up sources: the one that fades and the one that grows meet in the files as they were mixed."""
    rows = [(i, "b" if i % 2 else "a", f"text number {i} of its source", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    found = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").orderBy("start").collect()
    mixed = mixing.mixed_documents(mixing.plan_mix(mixing.with_word_count(docs), mixing.alternating_schedules(docs))).collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in mixed]
    assert [r.doc_id for r in found] != sorted(r.doc_id for r in found)


def test_token_file_digests(spark):
    first = token_files.run_token_files(spark, scale_dir("sf0.001")).orderBy("start").first()
    text = spark.read.parquet(f"{scale_dir('sf0.001')}/documents.parquet").orderBy("doc_id").first().text
    ids = [*Tokenizer.from_file(BYTES).encode(text, add_special_tokens=False).ids, 2]
    assert (first.start, first.n_tokens, first.ids_crc32) == (0, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_no_documents(spark, tmp_path):
    table = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(table, f"file://{tmp_path}/t", BYTES, end_id=2)
    assert token_files.read_token_files(spark, f"file://{tmp_path}/t").count() == 0
