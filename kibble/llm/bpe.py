"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The encoder reads each word once. An Aho-Corasick automaton finds every vocabulary token in it; from
left to right the encoder takes the longest token that may follow the one before, and steps back
when none fits. A pair may stand side by side when no merge crosses their border before both are
complete, so the result is exactly what applying all merges in rank order gives, in linear time.
Decoding copies token bytes out of one buffer by an offset table.

Supported are vocabularies that lower-case their text, drop white space and mark the last character
of each word with ``</w>``. Texts are encoded inside Arrow batches; a worker remembers the words it
has met, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD_END = "</w>"
#: What counts as one word before merging: English clitics, letters, single digits, other signs.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Words a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Distance between a character inside a word and the same character at its end.
FINAL = 0x10000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print in Latin-1 stand for themselves; the others follow from code point 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file (the JSON format of the ``tokenizers`` library)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._pieces = regex.compile(PIECES)
        self._byte = byte_alphabet()
        self._automaton = ahocorasick.Automaton()
        symbols = {self._symbols(token): i for token, i in vocabulary.items() if token not in self.special}
        for word, i in symbols.items():
            self._automaton.add_word(word, (len(word), i))
        self._automaton.make_automaton()
        #: Rank of each merge by its pair, and the pair and rank that make each token.
        self._rank: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self._rank[pair] = rank
            self._made.setdefault(vocabulary[left + right], (*pair, rank))
        self._fits = lru_cache(1_000_000)(self._compatible)
        self._known: dict[str, bytes] = {}
        tokens = {**vocabulary, **self.special}
        texts = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            texts[i] = token.encode() + b" "
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self._buffer = np.frombuffer(b"".join(texts), np.uint8)

    @staticmethod
    def _symbols(token: str) -> str:
        """One character per byte, the last one shifted if it ends a word."""
        if token.endswith(WORD_END) and token != WORD_END:
            body = token.removesuffix(WORD_END)
            return body[:-1] + chr(ord(body[-1]) + FINAL)
        return token

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens, in rank order, ends with exactly these two.

        Before ``left`` was complete, a smaller token touched the border, and likewise for
        ``right``. The pair fails if two such neighbours merge with each other first; of equal
        merges the leftmost goes first.
        """
        x, x_until = left, float("inf")
        while True:
            y, y_until = right, float("inf")
            while True:
                rank = self._rank.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
                if y not in self._made:
                    break
                y, _, y_until = self._made[y]
            if x not in self._made:
                return True
            _, x, x_until = self._made[x]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given as one character per symbol."""
        at: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, (size, token) in self._automaton.iter(word):
            at[end - size + 1].append((size, token))  # ever longer, as ends only grow
        ids: list[int] = []
        #: For each token taken: where it starts and how many shorter ones are left to try.
        places: list[tuple[int, int]] = []
        dead = bytearray(len(word) + 1)  # places from which no way led to the end
        start, left = 0, len(at[0])
        while start < len(word):
            while left:
                left -= 1
                size, token = at[start][left]
                if not dead[start + size] and (not ids or self._fits(ids[-1], token)):
                    ids.append(token)
                    places.append((start, left))
                    start += size
                    left = len(at[start]) if start < len(word) else 0
                    break
            else:
                dead[start] = 1
                start, left = places.pop()
                ids.pop()
        return ids

    def _piece(self, piece: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        word = "".join([self._byte[b] for b in piece.encode()])
        found = np.array(self.encode_word(word[:-1] + chr(ord(word[-1]) + FINAL)), "<u4").tobytes()
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        self._known[piece] = found
        return found

    def _plain(self, text: str) -> bytes:
        # Each letter is lowered by itself, so a final sigma is an ordinary one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        known, piece = self._known.get, self._piece
        return b"".join([known(p) or piece(p) for p in self._pieces.findall(text)])

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; the vocabulary's special strings become their own ids."""
        parts, last = [], 0
        for found in self._special.finditer(text):
            parts += [self._plain(text[last:found.start()]), np.uint32(self.special[found[0]]).tobytes()]
            last = found.end()
        return np.frombuffer(b"".join([*parts, self._plain(text[last:])]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' UTF-8 texts, joined by spaces as the vocabulary's library does."""
        if not len(ids):
            return b""
        starts, sizes = self._offsets[ids], self._offsets[ids + 1] - self._offsets[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self._buffer[places][:-1].tobytes()


@lru_cache(2)
def load(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once per worker."""
    return WordBpe(path)


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _by_batch(docs: DataFrame, doc_id: str, text: str, each, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # bounds what one step holds
                part = batch.slice(at, 256)
                columns = each([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *columns.values()],
                                                 ["doc_id", *columns])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, {schema}")


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row's whole text; NULL counts as empty."""
    def each(texts: list[str]) -> dict[str, pa.Array]:
        bpe = load(vocabulary)
        return {"ids": pa.array([bpe.encode(t).astype(np.int32) for t in texts], pa.list_(pa.int32()))}

    return _by_batch(docs, doc_id, text, each, "ids array<int>")


def encoding_digests(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Returns ``doc_id``, ``n_tokens`` (long), ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8), one row per row of
    ``docs``. NULL texts count as empty.
    """
    def each(texts: list[str]) -> dict[str, pa.Array]:
        bpe = load(vocabulary)
        coded = [bpe.encode(t) for t in texts]
        return {
            "n_tokens": pa.array([len(ids) for ids in coded], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in coded]),
            "decoded_sha256": pa.array([hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in coded]),
        }

    return _by_batch(docs, doc_id, text, each, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
