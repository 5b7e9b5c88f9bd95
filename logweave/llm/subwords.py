"""SentencePiece encoding: neighbouring pieces of each word merged in the order of their scores.

No piece spans the start of a word, so texts are cut there and a task encodes a word that
it meets again only once.  The models at hand are merge models: their segmentation is not
the best-scoring path but what remains when no two neighbours form a piece any more.
Every text is encoded where it is read, so nothing is shuffled or stored on the way.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.pieces import SPACE, Pieces, model_path, read_pieces
from logweave.llm.tables import texts_of

# A task keeps the ids of at most this many words, none longer than LONGEST_KEPT.
KEPT_WORDS = 1 << 19
LONGEST_KEPT = 48


def words_in(text: str) -> list[str]:
    """The text cut before each run of spaces, with spaces written as in the piece table."""
    text = text.replace(SPACE, " ")
    if not text or text[0] == " " or "  " in text:
        return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)) if text else []
    return (SPACE + text.replace(" ", " " + SPACE)).split(" ")


def word_ids(word: str, pieces: Pieces) -> bytes:
    """Piece ids of ``word``: neighbours are merged, highest score and then leftmost first."""
    scores, size = pieces.scores, len(word)
    # Each part stands at its first character; a part that was merged away is empty.
    parts, before, after = list(word), list(range(-1, size - 1)), list(range(1, size + 1))
    merges = [(-scores[pair], at, pair) for at, pair in enumerate(map(str.__add__, word, word[1:])) if pair in scores]
    heapify(merges)
    while merges:
        _, at, merged = heappop(merges)
        right = after[at]
        # One of the two may have been merged with another neighbour since.
        if not parts[at] or right == size or len(parts[at]) + len(parts[right]) != len(merged):
            continue
        parts[at], parts[right], after[at] = merged, "", after[right]
        if after[at] < size:
            before[after[at]] = at
            pair = merged + parts[after[at]]
            if pair in scores:
                heappush(merges, (-scores[pair], at, pair))
        if before[at] >= 0:
            pair = parts[before[at]] + merged
            if pair in scores:
                heappush(merges, (-scores[pair], before[at], pair))
    ids = array("i")
    for part in filter(None, parts):
        if part in pieces.ids:
            ids.append(pieces.ids[part])
        else:
            # A character without a piece becomes its bytes.
            ids.extend([pieces.byte_ids[b] for b in part.encode()])
    return ids.tobytes()


class WordIds(dict):
    """Ids by word, found when a word is first asked for."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        ids = word_ids(word, self.pieces)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


def encode_documents(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: every document's piece ids, one row per input row.

    The ids are those that the SentencePiece library gives for the model.  A null or empty
    text has no ids; repeated rows are encoded once each; null ids stay null; an empty
    table gives no rows; other columns are ignored.
    """
    pieces = read_pieces(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(pieces)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                ids = [b"".join(map(known.__getitem__, words_in(text))) for text in some.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([some.column(0), lists], ["doc_id", "ids"])

    texts = texts_of(docs, id_col, text_col)
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(ids: Column, model_file: str | None = None) -> Column:
    """The text of piece ids; null for null."""

    def texts(rows: pd.Series) -> pd.Series:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path(model_file))
        return rows.map(lambda r: None if r is None else model.decode([int(i) for i in r]))

    return F.pandas_udf(texts, "string")(ids)
