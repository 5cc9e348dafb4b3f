"""Test the distributed separator scan against a sequential scan of the token stream."""

import numpy as np
import pytest

from courtledger.llm.token_counts import count_tokens
from tests.support import assert_rows_equal


def scan_documents(
    spark, data_dir, contents: dict, separator=9, dtype="<u2", **options
):
    for name, ids in contents.items():
        (data_dir / name).parent.mkdir(exist_ok=True)
        np.array(ids, dtype).tofile(data_dir / name)
    result = count_tokens(spark, str(data_dir), separator, dtype, **options)
    name = f"substring_index(file, '{data_dir.name}/', -1)"
    return result.selectExpr("document", name, "token_offset", "n_tokens", "terminated")


def reference_scan(contents: dict, separator: int) -> list[tuple]:
    rows, start, length = [], None, 0
    for name, ids in contents.items():
        for offset, token in enumerate(ids):
            start = start or (name, offset)
            length = length + 1
            if token == separator:
                rows.append((len(rows), *start, length, True))
                start, length = None, 0
    return rows + ([(len(rows), *start, length, False)] if start else [])


@pytest.mark.parametrize("block_tokens", [1, 7, 1000])
def test_counts_documents_spanning_blocks_and_files(
    spark, as_if_large, tmp_path, block_tokens
):
    rng = np.random.default_rng(block_tokens)
    contents = {
        "a 100%/part-2.bin": [9, 9, 1, 2, 3, 4, 9, 9, 5],
        "a 100%/part-9.bin": [],
        "a 100%/part-10.bin": [1] * 40,
        "b.bin": rng.integers(0, 12, 300).tolist(),
        "c.bin": [9, 1, 2],
    }
    result = scan_documents(spark, tmp_path, contents, block_tokens=block_tokens)
    assert_rows_equal(result, reference_scan(contents, 9))


def test_ignores_unaligned_and_partial_separator_matches(spark, tmp_path):
    result = scan_documents(spark, tmp_path, {"a.bin": [0x0900, 0x0000, 0x0109, 9]})
    assert_rows_equal(result, [(0, "a.bin", 0, 4, True)])


def test_handles_32_bit_ids_in_long_document(spark, tmp_path):
    contents = {"a.bin": [100_257 % 65_536] * 500_000 + [100_257]}
    result = scan_documents(
        spark, tmp_path, contents, 100_257, "<u4", block_tokens=10_000
    )
    assert_rows_equal(result, [(0, "a.bin", 0, 500_001, True)])


@pytest.mark.parametrize("contents", [{}, {"a.bin": []}])
def test_handles_empty_input(spark, tmp_path, contents):
    assert scan_documents(spark, tmp_path, contents).count() == 0


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"\x09\x00\x01")
    with pytest.raises(Exception, match="whole ids"):
        count_tokens(spark, str(tmp_path), 9)
