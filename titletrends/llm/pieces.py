"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton holds all pieces. One pass over a text meets every
piece that ends at each position, by the automaton's output links, and a Viterbi
step keeps the best score there. Characters that no piece covers are spelled in
byte pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from titletrends.llm.tasks import columns_of, map_batches
from titletrends.llm.words import slices

SPACE_SIGN = "▁"
CACHED_WORDS = 300_000
#: Spaces stay with the word behind them; a line break stands alone.
CHUNKS = re.compile(r" *[^ \n]+|\n| +")


class Pieces(NamedTuple):
    """A model's pieces with spaces in place of SPACE_SIGN, their scores, and the id of the piece of each byte."""

    texts: list[str | None]
    scores: list[float]
    bytes_from: list[int]


def load_pieces(model_file: str) -> Pieces:
    """Reads a SentencePiece model that has a piece for every byte."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("the model has no byte pieces, so it can't spell every text")
    return Pieces([None if special(i) else model.id_to_piece(i).replace(SPACE_SIGN, " ") for i in ids],
                  [model.get_score(i) for i in ids], byte_ids)


class Codec:
    """Encodes and decodes texts. Distinct words are encoded once and kept until the store is full."""

    def __init__(self, pieces: Pieces):
        self.automaton = ahocorasick.Automaton()
        self.byte_ids = pieces.bytes_from
        self.spelling = [b"" if text is None else text.encode() for text in pieces.texts]
        for value, i in enumerate(pieces.bytes_from):
            self.spelling[i] = bytes([value])
        for i, text in enumerate(pieces.texts):
            if text:
                self.automaton.add_word(text, (len(text), pieces.scores[i], i))
        self.automaton.make_automaton()
        self.byte_score = min(pieces.scores[i] for i, t in enumerate(pieces.texts) if t) - 10
        inner = re.compile(r"[^ ] |.\n|\n.", re.S)
        #: No piece goes on from a word to the next, so words can be encoded apart.
        self.by_word = not any(inner.search(text) for text in pieces.texts if text)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers; the text is read as if a space stood before it."""
        if not text:
            return b""
        if not self.by_word:
            return self.best_pieces(" " + text)
        # A word's key is the word itself, with a line break before it in place of the space.
        words, chunk = text.replace("\n", " \n").split(" "), self._word
        if "" in words:
            words, chunk = CHUNKS.findall(" " + text), self._chunk
            return b"".join(map(chunk, words))
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in {word for word in words if word not in known}:
                known[word] = chunk(word)
            return b"".join(map(known.__getitem__, words))

    def _word(self, word: str) -> bytes:
        return self.best_pieces(word if word[0] == "\n" else " " + word)

    def _chunk(self, chunk: str) -> bytes:
        word = chunk[1:]
        if chunk[0] != " " or not word or word[0] == " ":
            return self.best_pieces(chunk)
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self.best_pieces(chunk)
        return ids

    def best_pieces(self, text: str) -> bytes:
        """The segmentation with the largest sum of scores; the longer last piece wins a tie."""
        best, back = [None] * (len(text) + 1), [None] * (len(text) + 1)
        best[0], done = 0.0, 0
        for last, (size, score, piece) in self.automaton.iter(text):
            while done < last:  # everything that ends before this place is known
                done += 1
                if best[done] is None:
                    best[done] = best[done - 1] + self.byte_score
            value = best[last + 1 - size] + score
            if best[last + 1] is None or value > best[last + 1]:
                best[last + 1], back[last + 1] = value, (size, piece)
        ids, end = [], len(text)
        while end:
            if back[end] is None:
                ids.extend(self.byte_ids[value] for value in reversed(text[end - 1].encode()))
                end -= 1
            else:
                size, piece = back[end]
                ids.append(piece)
                end -= size
        return np.array(ids[::-1], "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def _encode(batches: Iterator[pa.RecordBatch], pieces: Pieces, verify: bool) -> Iterator[pa.RecordBatch]:
    codec = Codec(pieces)
    for batch in slices(batches):
        texts = [text or "" for text in batch.column("text").to_pylist()]
        ids = [np.frombuffer(codec.encode(text), "<i4") for text in texts]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        columns = {"doc_id": batch.column("doc_id"),
                   "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))}
        if verify:
            columns["restored"] = pa.array([codec.decode(x) == text for x, text in zip(ids, texts)])
        yield pa.RecordBatch.from_pydict(columns)


def _decode(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    codec = Codec(pieces)
    for batch in batches:
        texts = [None if ids.as_py() is None else codec.decode(ids.values.to_numpy()) for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def encode_texts(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """Returns doc_id and ids (array of int) for each row of ``documents`` (doc_id, text).

    Whole texts are encoded; a null or empty text has no ids. Other columns are ignored.
    """
    return map_batches(documents.select("doc_id", "text"), lambda batches: _encode(batches, pieces, False),
                       "doc_id long, ids array<int>")


def encode_and_verify(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """``encode_texts`` with a column restored: whether decoding a row's ids gives its text back."""
    return map_batches(documents.select("doc_id", "text"), lambda batches: _encode(batches, pieces, True),
                       "doc_id long, ids array<int>, restored boolean")


def decode_ids(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds text to rows with ids, in place of any column of that name; null ids give a null text."""
    rows = encoded.drop("text")
    return map_batches(rows, lambda batches: _decode(batches, pieces), f"{columns_of(rows)}, text string")
