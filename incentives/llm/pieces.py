"""Piece ids of whole texts from a SentencePiece model whose vocabulary was built by merging.

A text starts as single characters.  An agenda holds every two neighbours
that together are a piece of the vocabulary; the pair with the best score is
joined first, of equal ones the leftmost, until no pair is left.  Short words
not seen before go through their agendas together, one join each at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from incentives.llm.rows import read_table

REMEMBERED = 300_000
"""A Python worker that keeps the ids of more words than this forgets them all before the next slice of texts."""
LONGEST = 48
"""Characters of the longest word that is kept."""
SLICE_CHARACTERS = 1 << 20
"""Texts are encoded in slices of about this many characters; a longer text is a slice of its own."""
SPACE = "▁"
"""Stands for a space inside pieces."""
_PLACE = (1 << 40) - 1
"""The bits of an agenda entry that hold a place in the text; those above hold the rank of the pair's score."""
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
_LETTER = r"[^\W\d_]"
_LETTERS_OR_MARKS = re.compile(f"{SPACE}*{_LETTER}+|{SPACE}*(?:(?!{SPACE})[\\W\\d_])+|{SPACE}+").findall


def model_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a model file in ``folder``, which defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, dtype=np.int32).tobytes()


class _Known(dict):
    """Ids of words and parts of words as packed 32-bit integers, found when first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self._find = find

    def __missing__(self, text: str) -> bytes:
        ids = self._find(text)
        if len(text) <= LONGEST:
            self[text] = ids
        return ids


class PieceEncoder:
    """Encodes texts to ids and decodes ids, for models with pieces for single bytes."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self._ids, scores, self._bytes, byte_ids = {}, {}, [], {}
        for i in range(self.library.get_piece_size()):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                self._bytes.append(bytes([int(piece[1:-1], 16)]))
            elif self.library.is_control(i) or self.library.is_unknown(i):
                self._bytes.append(b"")
            else:
                self._ids[piece] = _packed([i])
                scores[piece] = self.library.get_score(i)
                self._bytes.append(piece.replace(SPACE, " ").encode())
        # The place of a score among all, above the bits for a place in a text.
        places = {score: i << _PLACE.bit_length() for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._ranks = {piece: places[score] for piece, score in scores.items()}
        self._byte_ids = np.array([byte_ids[b] for b in range(256)], dtype=np.int32)
        # Characters that stand side by side in no piece are never joined, so a text can be cut between them.
        self._joined = {pair for piece in self._ids for pair in zip(piece, piece[1:])}
        self._words = None
        if all(a == SPACE for a, b in self._joined if b == SPACE):
            letter = re.compile(_LETTER).match
            marks_apart = all(a == SPACE or bool(letter(a)) == bool(letter(b)) for a, b in self._joined)
            self._words = _LETTERS_OR_MARKS if marks_apart else _WORDS
        self._known = _Known(self._ids_of)
        self._number_symbols(scores)

    def _number_symbols(self, scores: dict[str, float]) -> None:
        """Tables of symbols by number, for joining pairs in many words at once."""
        numbers = {piece: n for n, piece in enumerate(scores)}
        self._symbol_ids = np.frombuffer(b"".join(self._ids[piece] for piece in scores), dtype=np.int32)
        # One more number stands for no symbol, and its rank for an end of the agenda.
        self._symbol_ranks = np.array([*[self._ranks[p] >> _PLACE.bit_length() for p in scores], len(scores)])
        # Characters outside the vocabulary are numbered after that.
        self._characters = np.arange(0x110000) + len(scores) + 1
        pairs = {}
        for piece, n in numbers.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = n
            for i in range(1, len(piece)):
                if piece[:i] in numbers and piece[i:] in numbers:
                    pairs[numbers[piece[:i]] << 32 | numbers[piece[i:]]] = n
        self._pairs = np.array(sorted(pairs), dtype=np.int64)
        self._pairs_joined = np.array([pairs[p] for p in self._pairs.tolist()], dtype=np.int64)

    def _joins(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the symbols at ``at`` and those after them join to."""
        none = len(self._symbol_ids)
        after = np.minimum(at + 1, len(symbol) - 1)
        pair = symbol[at] << 32 | symbol[after]
        place = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        found = (self._pairs[place] == pair) & (word[at] == word[after]) & (at < after)
        return np.where(found, self._pairs_joined[place], none)

    def _learn(self, words: list[str]) -> None:
        """Find the ids of short words."""
        symbol = self._characters[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        joined = self._joins(symbol, word, np.arange(len(symbol)))
        ended = []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            agenda = self._symbol_ranks[joined] << _PLACE.bit_length() | np.arange(len(symbol))
            best = np.minimum.reduceat(agenda, starts)
            left = best & _PLACE
            going = joined[left] < len(self._symbol_ids)
            kept = np.repeat(going, np.diff(np.append(starts, len(symbol))))
            ended.append((word[~kept], symbol[~kept]))
            left = left[going]
            symbol[left] = joined[left]
            kept[left + 1] = False
            symbol, word, joined = symbol[kept], word[kept], joined[kept]
            left = np.cumsum(kept)[left] - 1
            changed = np.concatenate([left, left[left > 0] - 1])
            joined[changed] = self._joins(symbol, word, changed)
        if ended:
            word, symbol = map(np.concatenate, zip(*ended))
            order = np.argsort(word, kind="stable")
            word, ids = self._with_bytes(word[order], symbol[order])
            ids = ids.tobytes()
            ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
            self._known.update(zip(words, [ids[a:b] for a, b in zip([0, *ends], ends)]))

    def _with_bytes(self, word: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of symbols, where a character outside the vocabulary has one for each of its bytes."""
        outside = symbol > len(self._symbol_ids)
        code = np.where(outside, symbol - len(self._symbol_ids) - 1, 0)
        size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        ids = np.repeat(self._symbol_ids[np.where(outside, 0, symbol)], size)
        characters = code[outside].astype("<u4").tobytes().decode("utf-32-le")
        ids[np.repeat(outside, size)] = self._byte_ids[np.frombuffer(characters.encode(), dtype=np.uint8)]
        return np.repeat(word, size), ids

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by the agenda; characters outside the vocabulary stay single."""
        # ends[i] is where the symbol that starts at i ends, or 0 if none starts there any more.
        size, rank = len(text), self._ranks.get
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [r + i for i in range(size - 1) if (r := rank(text[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            best = heappop(agenda)
            left = best & _PLACE
            right = ends[left]
            if not 0 < right < size or rank(text[left:(end := ends[right])]) != best - left:
                continue  # One of the two has been joined with another symbol meanwhile.
            ends[left], ends[right] = end, 0
            if end < size:
                before[end] = left
                if (r := rank(text[left:ends[end]])) is not None:
                    heappush(agenda, r + left)
            if left and (r := rank(text[before[left]:end])) is not None:
                heappush(agenda, r + before[left])
        pieces, at = [], 0
        while at < size:
            pieces.append(text[at:ends[at]])
            at = ends[at]
        return pieces

    def _ids_of(self, text: str) -> bytes:
        """Ids of a text, put together from parts that nothing joins."""
        if not text[1:].isalpha():  # Plain words are seldom cut.
            joined = self._joined
            cuts = [0, *[i for i, pair in enumerate(zip(text, text[1:]), 1) if pair not in joined], len(text)]
            if len(cuts) > 2:
                return b"".join([self._known[text[a:b]] for a, b in zip(cuts, cuts[1:])])
        return b"".join([self._ids.get(p) or _packed(self._byte_ids[list(p.encode())]) for p in self.merged(text)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of every text."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        texts = map(self.library.normalize, texts)
        words = [self._words(text) if self._words else [text] for text in texts]
        self._learn([w for w in set().union(*words) - self._known.keys() if len(w) <= LONGEST])
        return [np.frombuffer(b"".join(map(self._known.__getitem__, w)), dtype=np.int32).tolist() for w in words]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, less the space that the model puts before every text."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, so that later partitions know the words of earlier ones."""
    return PieceEncoder(model)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= SLICE_CHARACTERS:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode whole texts (``doc_id``, ``text``) and decode the ids again.

    Returns ``doc_id``, ``ids``, ``decoded`` and ``agrees``: whether the
    sentencepiece library gives the same ids and the same text back, which is
    checked for every row.  A null text counts as empty and has no ids.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        library = encoder.library
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                ids = encoder.encode(texts)
                decoded = [encoder.decode(i) for i in ids]
                expected = library.encode(texts, num_threads=1)
                agrees = [a == b and library.decode(b) == t for a, b, t in zip(ids, expected, decoded)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string()),
                     pa.array(agrees)], names=["doc_id", "ids", "decoded", "agrees"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, ids array<int>, decoded string, agrees boolean")


def piece_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    pieces = encode_pieces(read_table(spark, tables_dir, "documents"), model_file("piece_bpe_32k.model"))
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
