"""Statistics of whole texts, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incentives.llm.rows import SPACES

WINDOW = 5
"""Words in a row that count as repeated when they come again."""


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many of the words lie in a run of ``window`` words that the array holds twice or more.

    Runs are compared by 64-bit hashes.  Equal ones meet after sorting, so the
    time grows little faster than the text, however repetitive.
    """
    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))

        def places(s: Column) -> Column:
            twice = lambda x, i: (F.get(s, i - 1)["run"].eqNullSafe(x["run"])) | (F.get(s, i + 1)["run"].eqNullSafe(x["run"]))
            return F.sort_array(F.transform(F.filter(s, twice), lambda x: x["at"]))

        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words"))
        add = lambda sum_, at: F.struct(at.alias("last"), (sum_["words"] + F.least(at - sum_["last"], F.lit(window))).alias("words"))
        return F.aggregate(let(placed, places), start, add, lambda sum_: sum_["words"])

    some = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, 0).otherwise(let(let(hashed, runs), some))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line, compared by 64-bit hashes."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    return let(F.transform(lines, lambda line: F.xxhash64(line)), lambda h: F.size(h) - F.size(F.array_distinct(h)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of each ``text`` to ``docs`` (all long); a null text has none of anything.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols`` of
    ``#*$%&|<>``; ``n_marks``, exclamation and question marks; ``n_capitals``,
    letters A-Z; ``n_dup_lines`` and ``n_repeat_words``, see
    :func:`repeated_lines` and :func:`repeated_words`.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))
    counted = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                                            repeated_words(w).cast("long").alias("n_repeat_words")))
    count = lambda characters: F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")
    return (docs.withColumn("_counted", counted)
            .withColumns({"n_words": F.col("_counted.n_words"), "word_chars": F.col("_counted.word_chars"),
                          "n_symbols": count("#*$%&|<>"), "n_marks": count("!?"), "n_capitals": count("A-Z"),
                          "n_dup_lines": repeated_lines(text).cast("long"), "n_repeat_words": F.col("_counted.n_repeat_words")})
            .drop("_counted"))


RATIOS = ("chars_per_word", "symbols_per_word", "marks_per_word", "capitals_per_char", "repeat_share", "dup_lines_per_word", "log_words")


def ratios() -> dict[str, Column]:
    """Statistics that do not depend on a text's length, and the length itself, from the counts above."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    values = (F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_marks") / words, F.col("n_capitals") / chars,
              F.col("n_repeat_words") / words, F.col("n_dup_lines") / words, F.log2(words + F.lit(0.0)))
    return dict(zip(RATIOS, values))
