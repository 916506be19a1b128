"""Tests for writing flat token files and scanning them for document separators."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from kerbflow.llm import queries, token_files
from kerbflow.llm.task_files import list_files
from tests.llm.corpora import EDGE_CASE_ROWS, collect_row_counts, read_stored_rows


@pytest.fixture(scope="module")
def vocabulary():
    return token_files.Vocabulary.load(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_query_token_counts_match_tokenizer(spark, data_root, encoding):
    rows = read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, len(encoding.encode_ordinary(text))) for doc_id, text in rows
    )
    assert (
        collect_row_counts(queries.token_counts(spark, str(data_root / "sf0.01")))
        == expected
    )


def test_edge_case_rows_round_trip_using_scanned_offsets(
    corpus, tmp_path, vocabulary, encoding
):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "<|endoftext|> is only text"),
        (21, "a" + "\n" * 1_200_000 + "b"),
    ]
    manifest = token_files.write_token_files(
        corpus(rows), str(tmp_path), vocabulary, file_bytes=40
    )
    result_rows = token_files.count_tokens(
        manifest, vocabulary, block_tokens=10_007
    ).collect()
    tokens_by_file = {
        path: np.fromfile(path.removeprefix("file:"), "<u2").tolist()
        for path in {row.file for row in result_rows}
    }
    decoded = Counter(
        (
            row.doc_id,
            encoding.decode(tokens_by_file[row.file][row.start :][: row.n_tokens]),
        )
        for row in result_rows
    )
    assert decoded == Counter((row[0], row[1] or "") for row in rows) and all(
        row.terminated for row in result_rows
    )


@pytest.mark.parametrize("token_bytes, block_tokens", [(2, 1), (4, 7), (2, 1000)])
def test_scan_reassembles_documents_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    doc_sizes_by_file = {
        "closed": [0, 0, 6, 40, 0, 1, 13],
        "open": [3, 25],
        "endless": [30],
        "empty": [],
    }
    expected = []
    for name, sizes in doc_sizes_by_file.items():
        # Adjacent tokens 0x0100 and 0x0002 contain the separator's bytes (0x0201) at an unaligned offset.
        tokens = [
            token
            for size in sizes
            for token in ([0x0100, 0x0002] * size)[:size] + [0x0201]
        ]
        np.array(
            tokens if name == "closed" else tokens[:-1], f"<u{token_bytes}"
        ).tofile(tmp_path / name)
        for i, size in enumerate(sizes):
            expected.append(
                (
                    name,
                    i,
                    sum(sizes[:i]) + i,
                    size,
                    name == "closed" or i < len(sizes) - 1,
                )
            )
    result_df = token_files.scan_documents(
        list_files(spark, str(tmp_path)), 0x0201, token_bytes, block_tokens
    )
    assert sorted(
        (Path(row.file).name, *row[1:]) for row in result_df.collect()
    ) == sorted(expected)


def test_truncated_token_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="torn.bin ends within a token"):
        token_files.scan_documents(list_files(spark, str(tmp_path)), 1)


def test_handles_empty_input(corpus, tmp_path, vocabulary):
    manifest = token_files.write_token_files(corpus([]), str(tmp_path), vocabulary)
    assert token_files.count_tokens(manifest, vocabulary).isEmpty()


def test_count_tokens_does_not_broadcast_documents(
    corpus, tmp_path, vocabulary, capsys
):
    manifest = token_files.write_token_files(
        corpus(EDGE_CASE_ROWS), str(tmp_path), vocabulary
    )
    token_files.count_tokens(manifest, vocabulary).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
