"""Packs documents into training sequences of a fixed length, in their order.

Each task lays its documents' tokens end to end and chooses where to cut. A
dynamic program over document and sentence ends weighs padding against cuts
inside documents; a monotone queue holds the best start of every window, so it
takes one step for each possible cut.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from titletrends.llm.tasks import map_batches
from titletrends.llm.words import slices

WIDTH = 4096
BLOCK_TOKENS = 1 << 18
SPACING = 32
SHORTEST = 256
SENTENCE_COST, TOKEN_COST, SEQUENCE_COST = 4, 12, 8
CACHED_WORDS = 300_000
COLUMNS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long")

#: The split rule of tokenizers that drop white space and mark word ends.
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same rule for lower-case text of ASCII and Latin-1 letters, and the words it can take.
LATIN_RULE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
LATIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")


class _Kept(dict):
    """Values of ``make`` by key, each made when it is first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


class Encoder:
    """Token ids of whole texts as little-endian 32-bit integers, equal to the tokenizer's own.

    A tokenizer that drops white space never joins two words, so each distinct
    word is encoded once and kept. When the store is full, a new one is begun, and
    of the earlier one only the words that are used again move there.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = self.tokenizer.model.tokenize  # each access to ``model`` makes a new object
        config = json.loads(definition)
        self.by_word = WORD_RULE in json.dumps(config["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\") \
            and config["model"].get("end_of_word_suffix") == "</w>"
        self.words, self.runs = _Kept(self._word), _Kept(self._run)
        self.earlier: dict[str, bytes] = {}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shifted = [b for b in range(256) if b not in plain]
        self.byte_signs = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(shifted)}

    def __call__(self, text: str) -> bytes:
        if not self.by_word:
            return self._ids(text)
        if len(self.words) > CACHED_WORDS:
            self.earlier, self.words = self.words, _Kept(self._word)
            self.runs.clear()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word in self.earlier:
            return self.earlier[word]
        if word.isascii() and word.isalpha():
            return self.runs[word.lower()]
        if "<|" in word or not LATIN_WORD.fullmatch(word):
            return self._ids(word)
        return b"".join(map(self.runs.__getitem__, LATIN_RULE.findall(word.lower())))

    def _run(self, run: str) -> bytes:
        signs = run if run.isascii() else "".join(map(self.byte_signs.__getitem__, run.encode()))
        ids = [token.id for token in self.split(signs)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def sentence_ends(self) -> list[int]:
        """Ids of the tokens that end a sentence."""
        found = (self.tokenizer.token_to_id(sign + end) for sign in ".!?" for end in ("</w>", ""))
        return [i for i in found if i is not None]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of ``definition``; a Python worker keeps it, with its words, for its next tasks."""
    return Encoder(definition)


def plan_cuts(places: np.ndarray, costs: np.ndarray, width: int = WIDTH) -> list[int]:
    """The cheapest cuts of a row of tokens into sequences of at most ``width``.

    ``places`` are the allowed cuts in order, first and last included, at most
    ``width`` apart; ``costs`` has the price of each. A sequence costs its padding up
    to ``width``, nothing if its length is a power of two from SHORTEST on.
    """
    exact: dict[int, list[int]] = {}
    power = SHORTEST
    while power < width:
        before = np.searchsorted(places, places - power)
        for j in np.flatnonzero(places[before] == places - power):
            exact.setdefault(int(j), []).append(int(before[j]))
        power *= 2
    at, price = places.tolist(), costs.tolist()
    total, previous, keys = [0] * len(at), [0] * len(at), [at[0]] + [0] * (len(at) - 1)
    window = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while here - at[window[0]] > width:
            window.popleft()
        best = window[0]
        cost = width - here + keys[best]
        for i in exact.get(j, ()):
            if total[i] < cost:
                cost, best = total[i], i
        total[j], previous[j] = cost + price[j], best
        key = keys[j] = total[j] + here
        while window and keys[window[-1]] >= key:
            window.pop()
        window.append(j)
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = previous[j]
        cuts.append(at[j])
    return cuts[::-1]


def allowed_cuts(ids: np.ndarray, ends: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document ends, one sentence end in every SPACING tokens, and plain positions where neither is near."""
    stops = np.flatnonzero(sentence[np.minimum(ids, len(sentence) - 1)]) + 1
    stops = stops[np.unique(stops // SPACING, return_index=True)[1]]
    near = np.zeros(len(ids) // SPACING + 2, bool)
    near[stops // SPACING] = near[ends // SPACING] = True
    plain = np.flatnonzero(~near[:len(ids) // SPACING + 1]) * SPACING
    places = np.concatenate([[0], ends, stops, plain])
    costs = np.repeat([SEQUENCE_COST, SEQUENCE_COST, SEQUENCE_COST + SENTENCE_COST, SEQUENCE_COST + TOKEN_COST],
                      [1, len(ends), len(stops), len(plain)])
    order = np.lexsort((costs, places))
    places, costs = places[order], costs[order]
    fresh = np.concatenate([[True], places[1:] > places[:-1]])
    return places[fresh], costs[fresh]


def split_last(length: int, width: int = WIDTH) -> list[int]:
    """A sequence's length, or powers of two that add up to it where their cuts cost less than its padding."""
    bits = [1 << i for i in range(length.bit_length() - 1, -1, -1) if length >> i & 1]
    return bits if (len(bits) - 1) * (SEQUENCE_COST + TOKEN_COST) < width - length else [length]


class _Packer:
    """Documents waiting to be cut, as [doc_id, start, ids, doc_tokens]."""

    def __init__(self, sentence_ids: list[int], first_sequence: int):
        self.waiting: list[list] = []
        self.tokens = 0
        self.sequence = first_sequence
        self.sentence = np.zeros(max(sentence_ids, default=0) + 2, bool)
        self.sentence[sentence_ids] = True

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.waiting.append([doc_id, 0, ids, len(ids) // 4])
        self.tokens += len(ids) // 4

    def cut(self, last: bool) -> Iterator[tuple]:
        """Rows of the finished sequences; unless ``last``, the newest two wait for more documents."""
        if not self.waiting:
            return
        ids = np.frombuffer(b"".join(w[2] for w in self.waiting), "<u4")
        ends = np.cumsum([len(w[2]) // 4 for w in self.waiting])
        cuts = plan_cuts(*allowed_cuts(ids, ends, self.sentence))
        sizes = np.diff(cuts if last else cuts[:-2]).tolist()
        at, piece = 0, 0
        for size in [part for size in sizes for part in split_last(size)]:
            offset = 0
            while offset < size:
                doc_id, start, rest, total = self.waiting[at]
                take = min(size - offset, len(rest) // 4 - piece)
                data = rest[4 * piece:4 * (piece + take)]
                yield doc_id, start + piece, take, zlib.crc32(data), total, self.sequence, offset
                offset, piece = offset + take, piece + take
                if 4 * piece == len(rest):
                    at, piece = at + 1, 0
            self.sequence += 1
        self.waiting = self.waiting[at:]
        if piece:
            doc_id, start, rest, total = self.waiting[0]
            self.waiting[0] = [doc_id, start + piece, rest[4 * piece:], total]
        self.tokens = sum(len(w[2]) for w in self.waiting) // 4


def _pack(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(definition)
    packer = _Packer(encode.sentence_ends(), TaskContext.get().partitionId() << 40)
    end = end_id.to_bytes(4, "little")
    names = [column.split()[0] for column in COLUMNS.split(", ")]

    def table(rows: Iterator[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    for batch in slices(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            packer.add(doc_id, encode(text.as_py() or "") + end)
            if packer.tokens >= BLOCK_TOKENS:
                yield table(packer.cut(last=False))
    yield table(packer.cut(last=True))


def pack(documents: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Packs every row of ``documents`` (doc_id, text; other columns are ignored) into sequences.

    ``tokenizer`` is the definition itself (JSON), so executors need no file. A
    document is its token ids without special tokens, then ``end_id``; a null text is
    empty. Each id lies in exactly one piece. Returns one row for each piece: doc_id,
    start (the document's ids before it), length, ids_crc32, doc_tokens, sequence_id
    and offset (its place there). A sequence has at most 4096 ids and is padded to
    4096 unless its length is a power of two.

    Documents keep their order inside an input partition, and partitions are packed
    apart, so nothing is shuffled and a task holds one block of tokens at a time.
    """
    return map_batches(documents.select("doc_id", "text"), lambda batches: _pack(batches, tokenizer, end_id), COLUMNS)
