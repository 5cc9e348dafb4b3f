"""Test lossless round trips through the tokenizer cache, entropy coder and token archive."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtledger.llm import jobs, tokenizing
from courtledger.llm.rans import RansCoder, quantise_frequencies
from courtledger.llm.token_archive import read_token_archive, write_token_archive
from courtledger.llm.tokenizing import Vocabulary, tokenize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, run_duckdb_query, to_rows


def reference_token_ids(texts, path: str | None = None) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path or jobs.get_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, jobs.EOS_TOKEN_ID] for encoding in encodings]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(jobs.get_tokenizer_path(), jobs.EOS_TOKEN_ID)


@given(st.integers(0, 3000), st.sampled_from([1, 2, 300, 70_000]), st.floats(1.1, 8))
@settings(deadline=None, database=None, max_examples=60)
def test_rans_coder_round_trips_token_ids(n_ids, vocab_size, skew):
    ids = np.random.default_rng(n_ids).zipf(skew, n_ids) % vocab_size
    coder = RansCoder(quantise_frequencies(np.bincount(ids, minlength=vocab_size)))
    assert np.array_equal(coder.decode(*coder.encode(ids), n_ids), ids)


def test_encoded_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.2, 300_000) % 5000
    counts = np.bincount(ids)
    entropy = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        entropy
        < sum(map(len, RansCoder(quantise_frequencies(counts)).encode(ids)))
        < 1.04 * entropy
    )


def test_encoding_zero_frequency_token_raises():
    with pytest.raises(ValueError, match="no frequency"):
        RansCoder(quantise_frequencies(np.array([3, 0, 1]))).encode(np.array([0, 1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_when_cache_is_full(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MEMO_WORDS", 40)
    monkeypatch.setattr(tokenizing, "_PIECE_BYTES", 2000)
    fragments = [
        *" \t\n\x0b\x1c\x85 ̸́\x00'sStT.,!#$<=1éİΣ日🙂",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = documents(spark, list(enumerate(texts)))
    result = (
        tokenize(docs, Vocabulary.from_file(path, jobs.EOS_TOKEN_ID))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = [
        np.frombuffer(packed, "<u2").tolist() for packed in result["ids"].to_pylist()
    ]
    assert ids == reference_token_ids(texts, path)


def test_plain_word_token_ids_match_reference(spark, vocabulary):
    rng = random.Random(2)
    latin_chars = [chr(n) for n in (*range(65, 123), *range(0xC0, 0x100))]
    texts = [
        "".join(
            [
                *rng.choices(latin_chars, k=1 + n % 9),
                *rng.choices("!#$%&*,.:;?'", k=n % 4),
            ]
        )
        for n in range(20_000)
    ]
    packed = tokenize(documents(spark, [(1, " ".join(texts))]), vocabulary).first().ids
    assert [np.frombuffer(packed, "<u2").tolist()] == reference_token_ids(
        [" ".join(texts)]
    )


def test_specials_as_text_prevents_eos_token_injection(spark):
    safe_vocabulary = Vocabulary.from_file(
        jobs.get_tokenizer_path(), 49407, specials_as_text=True
    )
    packed = (
        tokenize(documents(spark, [(1, "a <|endoftext|> b")]), safe_vocabulary)
        .first()
        .ids
    )
    assert np.frombuffer(packed, "<u2").tolist().count(49407) == 1


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, as_if_large, odd_docs, vocabulary, tmp_path
):
    write_token_archive(odd_docs, vocabulary, str(tmp_path), block_tokens=100)
    rows = read_token_archive(spark, str(tmp_path)).orderBy("start").collect()
    doc_ids = sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None)
    assert [row.doc_id for row in rows] == [*doc_ids, None, None]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = zip(
        (row[0] for row in EDGE_CASE_ROWS),
        reference_token_ids(row[1] for row in EDGE_CASE_ROWS),
    )
    assert sorted(decoded, key=repr) == sorted(expected, key=repr)


def test_supports_token_ids_wider_than_16_bits(spark, tmp_path):
    wide_vocabulary = Vocabulary.from_file(jobs.get_tokenizer_path(), end_id=70_000)
    write_token_archive(documents(spark, [(1, "")]), wide_vocabulary, str(tmp_path))
    assert read_token_archive(spark, str(tmp_path)).first().ids == (70_000).to_bytes(
        4, "little"
    )


def test_handles_empty_input(spark, no_docs, vocabulary, tmp_path):
    write_token_archive(no_docs, vocabulary, str(tmp_path))
    assert read_token_archive(spark, str(tmp_path)).count() == 0


def test_corrupt_block_raises(spark, vocabulary, tmp_path):
    write_token_archive(
        documents(spark, [(1, generate_text(500, 1))]), vocabulary, str(tmp_path)
    )
    path = next(Path(tmp_path, "blocks").glob("part-*"))
    (block,) = (table := pq.read_table(path)).to_pylist()
    # Flip one bit and write the corrupt block to a new file alongside the valid one.
    block["payload"] = bytes([block["payload"][0] ^ 1]) + block["payload"][1:]
    pq.write_table(
        pa.Table.from_pylist([block], table.schema), path.with_name("more.parquet")
    )
    with pytest.raises(Exception, match="is damaged"):
        read_token_archive(spark, str(tmp_path)).collect()


def test_sample_documents_round_trip(spark, sample_dir):
    docs = to_rows(
        run_duckdb_query(
            sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(docs, reference_token_ids(text for _, text in docs)):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_rows_equal(jobs.token_archive(spark, sample_dir), expected)
