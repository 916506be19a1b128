"""Write flat token files for training, and count tokens per document by scanning for separators.

A flat file contains only little-endian token ids, with an end-of-document id after each document. It has no
index, so document lengths are recovered by scanning its blocks in parallel for that id. A prefix scan over one
summary row per block then gives the number of documents before each block and the offset where the last one ended.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.batches import to_list_array
from kerbflow.llm.spans import valid_utf8_text
from kerbflow.llm.task_files import (
    commit_files,
    create_file,
    repartition_by_bytes,
    open_file,
)
from kerbflow.runtime import materialize_as_table
from kerbflow.sources.files import qualify_path

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_TOKENS = 1 << 22

# The pre-tokenizer overflows its stack at about a million consecutive whitespace characters.
_WHITESPACE_CHUNK_SIZE = 1 << 19
_LONG_WHITESPACE_PATTERN = re.compile(r"\s{1024,}")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The end-of-document id is one past the highest rank, so no text encodes to it."""

    ranks: dict[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a `.tiktoken` rank file. The ranks are serialized with the tasks, so executors do not need the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def end_of_document(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def token_bytes(self) -> int:
        return 2 if self.end_of_document < 1 << 16 else 4

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text as serialized token ids, including the trailing separator."""
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        separator = np.array([self.end_of_document], np.uint32)
        storage_dtype = f"<u{self.token_bytes}"

        def encode(text: str) -> bytes:
            tokens = [
                encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in _split_long_whitespace(text)
            ]
            return np.concatenate([*tokens, separator]).astype(storage_dtype).tobytes()

        return encode


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize documents into flat files in a new directory and return a manifest of each file's ordered `doc_ids`.

    Null or empty text is written as a single separator. Whitespace runs of over half a million characters are
    tokenized in chunks.
    """
    output_dir = qualify_path(documents.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["doc_id"].to_pylist(), batch["text"])
        )
        for first_row in rows:
            encode = vocabulary.encoder()
            path, stream = create_file(output_dir, ".bin")
            bytes_written, doc_ids = 0, []
            with stream:
                for doc_id, text in chain([first_row], rows):
                    bytes_written += stream.write(encode(text.as_py()))
                    doc_ids.append(doc_id)
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "file": [path],
                    "bytes": [bytes_written],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    return commit_files(
        texts.mapInArrow(write_files, "file string, bytes long, doc_ids array<bigint>"),
        output_dir,
    )


def scan_documents(
    files: DataFrame,
    end_of_document: int,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the flat token `files` (`file`, `bytes`).

    Output columns are `file`, `ordinal` (zero-based), `start` (token offset within the file), `n_tokens`
    (excluding the separator) and `terminated`. Consecutive separators produce an empty document. Tokens after a
    file's last separator form a document with `terminated` set to false. An empty file produces no rows, and a
    file truncated mid-token raises an error that includes its path.
    """
    blocks = materialize_as_table(
        _find_separators(files, end_of_document, token_bytes, block_tokens)
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "file",
        "first",
        F.coalesce(F.sum("found").over(preceding_blocks), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_blocks), F.lit(-1)).alias(
            "last_before"
        ),
    )
    # Force a sort-merge join: the `ends` arrays are far larger in memory than on disk and must not be broadcast.
    document_ends = blocks.join(block_offsets.hint("merge"), ["file", "first"]).select(
        "file",
        "file_tokens",
        "documents_before",
        F.posexplode(
            F.arrays_zip(
                "ends", F.array_prepend("ends", F.col("last_before")).alias("previous")
            )
        ),
    )
    return document_ends.filter(F.col("col.ends").isNotNull()).select(
        "file",
        (F.col("documents_before") + F.col("pos")).alias("ordinal"),
        (F.col("col.previous") + 1).alias("start"),
        (F.col("col.ends") - F.col("col.previous") - 1).alias("n_tokens"),
        (F.col("col.ends") < F.col("file_tokens")).alias("terminated"),
    )


def count_tokens(
    manifest: DataFrame, vocabulary: Vocabulary, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Run `scan_documents` on a manifest from `write_token_files` and add each document's `doc_id`."""
    doc_ids = manifest.select(
        "file", F.posexplode("doc_ids").alias("ordinal", "doc_id")
    )
    documents = scan_documents(
        manifest, vocabulary.end_of_document, vocabulary.token_bytes, block_tokens
    )
    # Force a sort-merge join: Spark estimates exploded arrays from their file size and would otherwise broadcast
    # them, collecting one row per document on the driver.
    return documents.join(doc_ids.hint("merge"), ["file", "ordinal"])


def _find_separators(
    files: DataFrame, end_of_document: int, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return each block's document end offsets (`ends`), their count (`found`) and their maximum (`last`).

    Blocks are keyed by `file` and the offset of their `first` token.
    """

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            with open_file(block["file"]) as source:
                content = source.read_at(block["bytes"], block["first"] * token_bytes)
            if len(content) != block["bytes"]:
                raise ValueError(f"{block['file']} is shorter than listed")
            tokens = np.frombuffer(content, f"<u{token_bytes}")
            end_offsets = block["first"] + np.flatnonzero(tokens == end_of_document)
            if (
                block["first"] + len(tokens) == block["file_tokens"]
                and tokens[-1] != end_of_document
            ):
                end_offsets = np.append(end_offsets, block["file_tokens"])
            metadata = {
                name: [block[name]] for name in ("file", "file_tokens", "first")
            }
            summary = {
                "found": [len(end_offsets)],
                "last": [int(end_offsets.max(initial=-1))],
            }
            yield pa.record_batch(
                {
                    **metadata,
                    **summary,
                    "ends": to_list_array(end_offsets, [len(end_offsets)]),
                }
            )

    count_if_aligned = F.when(
        F.col("bytes") % token_bytes == 0, F.expr(f"bytes div {token_bytes}")
    )
    token_count = count_if_aligned.otherwise(
        F.raise_error(F.concat("file", F.lit(" ends within a token")))
    )
    file_sizes = (
        files.filter(F.col("bytes") > 0)
        .select("file", token_count.alias("file_tokens"))
        .distinct()
    )
    blocks = file_sizes.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))),
    )
    blocks = blocks.withColumn(
        "bytes",
        F.least(F.lit(block_tokens), F.expr("file_tokens - first")) * token_bytes,
    )
    schema = "file string, file_tokens long, first long, found long, last long, ends array<bigint>"
    return repartition_by_bytes(blocks).mapInArrow(scan_blocks, schema)


def _split_long_whitespace(text: str) -> list[str]:
    runs = (
        _LONG_WHITESPACE_PATTERN.finditer(text)
        if len(text) > _WHITESPACE_CHUNK_SIZE
        else ()
    )
    split_points = [
        pos
        for run in runs
        for pos in range(
            run.start() + _WHITESPACE_CHUNK_SIZE, run.end(), _WHITESPACE_CHUNK_SIZE
        )
    ]
    return [
        text[start:stop]
        for start, stop in zip([0, *split_points], [*split_points, len(text)])
    ]
