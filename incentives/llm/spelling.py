"""Spelling variants: rare words grouped under the frequent word that they are one letter away from.

All words with one letter changed or left out would be far too many to
shuffle.  So each generated word is first looked up in Bloom filters of the
vocabulary, one for each word length, in which a word takes a few bits of a
single 64-bit block.  Only words found there are joined with the vocabulary,
which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incentives.llm.rows import store
from incentives.llm.textbytes import BYTE_CODES, mix
from incentives.sources.storage import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[a-zÀ-ÿ]+"
"""A word, once A-Z are in lower case.  Each of these letters is one byte in Latin-1."""
FILTER_WORDS = 4_000_000
"""Words that the filters hold at once, with 32 bits for each; a larger vocabulary is searched in several parts."""
BITS = 5
"""Bits that a word sets in its block."""
PROBES = 1 << 21
"""Generated words that one task holds at a time, or those of a single word."""

_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def words_of(text: Column) -> Column:
    """All words of a text, with only A-Z put in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(LETTERS), 0)


def vocabulary(docs: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """Words of at least ``letters`` letters that the texts hold at least ``least`` times: ``word`` and ``n``."""
    words = docs.select(F.explode(F.filter(words_of(F.col("text")), lambda w: F.char_length(w) >= letters)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters of the words of each length, a row of bytes for each word."""
    raw = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(w) for w in raw])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, np.frombuffer(b"".join([raw[i] for i in rows]), dtype=np.uint8).reshape(len(rows), length)


def _terms(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each letter adds to its word's hash, and the factors of the places."""
    factors = np.multiply.accumulate(np.append(np.uint64(1), np.full(letters.shape[1] - 1, _STEP, dtype=np.uint64)))
    return BYTE_CODES[letters] * factors, factors


def _place(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)


def _bit(hashes: np.ndarray, k: int) -> np.ndarray:
    return np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))


def _in_part(hashes: np.ndarray, part: int, parts: int) -> np.ndarray:
    return mix(hashes + np.uint64(1)) % np.uint64(parts) == np.uint64(part)


def _filters(words: DataFrame, blocks: dict[int, int], part: int, parts: int) -> dict[int, np.ndarray]:
    """The filter of each word length, for one part of the vocabulary."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                length = letters.shape[1]
                hashes = mix(_terms(letters)[0].sum(axis=1, dtype=np.uint64))
                hashes = hashes[_in_part(hashes, part, parts)]
                bits = np.bitwise_or.reduce([_bit(hashes, k) for k in range(BITS)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), length, dtype=np.int32)), pa.array(
                    _place(hashes, blocks[length]).astype(np.int64)), pa.array(bits.view(np.int64))], names=["length", "block", "bits"])

    found = (words.select("word").mapInArrow(scan, "length int, block long, bits long")
             .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow())
    length, block, bits = (found[c].to_numpy() for c in ("length", "block", "bits"))
    filters = {n: np.zeros(count, dtype=np.uint64) for n, count in blocks.items()}
    for n in np.unique(length):
        filters[n][block[length == n]] = bits[length == n].view(np.uint64)
    return filters


def _found(hashes: np.ndarray, blocks: np.ndarray, part: int, parts: int) -> np.ndarray:
    """Which of the hashes a filter holds."""
    hashes = mix(hashes)
    held = blocks[_place(hashes, len(blocks))]
    at = np.flatnonzero(held & _bit(hashes, 0))
    for k in range(1, BITS):
        at = at[held[at] & _bit(hashes[at], k) != 0]
    return at[_in_part(hashes[at], part, parts)] if parts > 1 else at


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray], part: int,
           parts: int) -> Iterator[tuple[int, bytes]]:
    """Row numbers of words and what they become, where a filter holds it.

    A letter is left out, or replaced by a later one of the alphabet: of any two near words, one becomes the other.
    """
    terms, factors = _terms(letters)
    length, total = letters.shape[1], terms.sum(axis=1, dtype=np.uint64)
    if length - 1 in filters:
        upto = np.cumsum(terms, axis=1, dtype=np.uint64)
        shorter = upto - terms + (total[:, None] - upto) * _STEP_BACK
        # Of equal neighbours, leaving out the first is enough.
        row, at = np.nonzero(np.append(np.ones((len(letters), 1), dtype=bool), letters[:, 1:] != letters[:, :-1], axis=1))
        for i in _found(shorter[row, at], filters[length - 1], part, parts):
            word = letters[row[i]].tobytes()
            yield row[i], word[:at[i]] + word[at[i] + 1:]
    row, at, new = np.nonzero(alphabet > letters[:, :, None])
    changed = total[row] + (BYTE_CODES[alphabet][new] - BYTE_CODES[letters[row, at]]) * factors[at]
    for i in _found(changed, filters[length], part, parts):
        word = letters[row[i]].tobytes()
        yield row[i], word[:at[i]] + alphabet[new[i]:new[i] + 1].tobytes() + word[at[i] + 1:]


def near_words(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct ``word``s with their count ``n``.  Each pair comes
    once, as ``word``, ``n``, ``other`` and ``other_n``.
    """
    spark = words.sparkSession
    lengths = {r[0]: r[1] for r in words.groupBy(F.char_length("word")).count().collect()}
    parts = -(-sum(lengths.values()) // filter_words) or 1
    blocks = {length: count // (2 * parts) + 1 for length, count in lengths.items()}
    alphabet = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()
    alphabet = np.frombuffer("".join(sorted(r[0] for r in alphabet)).encode("latin-1"), dtype=np.uint8)

    def search(filters, part: int):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, letters in _by_length(batch.column(0)):
                    step = max(1, PROBES // (letters.shape[1] * len(alphabet)))
                    for first in range(0, len(rows), step):
                        hits = list(_edits(letters[first:first + step], alphabet, filters.value, part, parts))
                        own = pa.array(rows[[first + i for i, _ in hits]] if hits else [], pa.int64())
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(
                            [w.decode("latin-1") for _, w in hits], pa.string())], names=["word", "n", "other"])
        return scan

    found = None
    for part in range(parts):
        filters = spark.sparkContext.broadcast(_filters(words, blocks, part, parts))
        hits = words.select("word", "n").mapInArrow(search(filters, part), "word string, n long, other string")
        found = hits if found is None else found.unionByName(hits)
    return found.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def spelling_variants(words: DataFrame, times: int = 10, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Find each word's usual ``form``: its most frequent near word, if at least ``times`` as frequent.

    ``words`` has distinct ``word``s of Latin letters with their count ``n``,
    as :func:`vocabulary` gives them.  Of equally frequent near words, the
    first by code point counts.  Returns ``word``, ``form``, ``root`` (the last
    form when forms are followed, or the word itself), ``n``, ``n_near`` and
    ``form_n``.
    """
    words = store(words.select("word", "n"), "vocabulary")
    pairs = near_words(words, filter_words)
    near = lambda word, n: F.struct((-F.col(n)).alias("down"), F.col(word).alias("word"))
    sides = F.array(F.struct("word", "n", near("other", "other_n").alias("near")),
                    F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), near("word", "n").alias("near")))
    best = (pairs.select(F.inline(sides)).unionByName(words, allowMissingColumns=True)
            .groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), F.min("near").alias("near")))
    usual = -F.col("near.down") >= times * F.col("n")
    found = store(best.select("word", F.when(usual, F.col("near.word")).alias("form"), "n", "n_near",
                              F.when(usual, -F.col("near.down")).alias("form_n")), "forms")
    return (found.join(_last_forms(found), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _last_forms(found: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a form.  Each step doubles how far forms have been followed."""
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                            F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots
