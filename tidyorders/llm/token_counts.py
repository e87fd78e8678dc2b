"""Count tokens per section of a document, encoding each document once.

Encoding sections one by one gives other tokens than encoding the whole text,
because tokens may cross a border. So the whole text is encoded, every token's
byte span is computed from the length of its token, and the spans are joined to
the sections by interval.

A token belongs to the section in which it starts. A token that starts outside
every section belongs to the first section it reaches into, or to none. So each
token counts exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyorders.llm.token_ids import ByteTokens

RESULT = "doc_id long, section int, start_char long, end_char long, tokens long, doc_tokens long"


def token_sections(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The section of each token, or -1. Tokens are adjacent; sections are sorted and don't overlap."""
    token_starts = np.concatenate(([0], token_ends[:-1])).astype(np.int64)
    if not len(starts) or not len(token_ends):
        return np.full(len(token_ends), -1)
    # The first section that ends after the token's start is the one it starts in or reaches first.
    at = np.searchsorted(ends, token_starts, side="right")
    inside = at < len(starts)
    inside[inside] = starts[at[inside]] < token_ends[inside]
    return np.where(inside, at, -1)


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character spans of the lines that aren't empty, without their line breaks."""
    starts, ends, at = [], [], 0
    for line in text.split("\n"):
        if line:
            starts.append(at)
            ends.append(at + len(line))
        at += len(line) + 1
    return np.array(starts, np.int64), np.array(ends, np.int64)


def count_section_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every paragraph of every document (``doc_id``, ``text``).

    ``vocabulary`` is a file of byte-pair ranks; by default the 50k vocabulary in the
    folder that the environment variable ``TOKENIZER_DIR`` names. Returns one row per
    non-empty paragraph: its number from 0, its character span, its ``tokens`` and the
    tokens of the whole document. Tokens of line breaks alone come in one more row
    with a null section, if there are any. A null or empty text gives one row with
    a null section and no tokens. Repeated rows give repeated results; other columns
    are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(ranks.value)
        for batch in batches:
            rows: list[tuple[np.ndarray, ...]] = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                token_ends = np.cumsum(tokens.lengths[tokens.encode(text)])
                starts, ends = paragraphs(text)
                if text.isascii():
                    first, last = starts, ends
                else:
                    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
                    places = np.append(np.nonzero((raw & 0xC0) != 0x80)[0], len(raw))
                    first, last = places[starts], places[ends]
                of = token_sections(token_ends, first, last)
                counts = np.bincount(of + 1, minlength=len(starts) + 1)
                spare = counts[0] > 0 or not len(starts)
                skip = 0 if spare else 1
                n = len(starts) + 1 - skip
                rows.append(
                    (
                        np.full(n, doc_id, object),
                        np.arange(len(starts) + 1)[skip:] - 1,
                        np.concatenate(([-1], starts))[skip:],
                        np.concatenate(([-1], ends))[skip:],
                        counts[skip:],
                        np.full(n, len(token_ends)),
                    )
                )
            if not rows:
                continue
            doc_ids, section, start, end, count, total = map(np.concatenate, zip(*rows))
            none = section < 0
            yield pa.record_batch(
                [
                    pa.array(doc_ids.tolist(), pa.int64()),
                    pa.array(section.astype(np.int32), mask=none),
                    pa.array(start.astype(np.int64), mask=none),
                    pa.array(end.astype(np.int64), mask=none),
                    pa.array(count.astype(np.int64)),
                    pa.array(total.astype(np.int64)),
                ],
                ["doc_id", "section", "start_char", "end_char", "tokens", "doc_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, RESULT)
