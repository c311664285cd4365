"""Spelling variants: rare words that are one edit away from a more frequent one.

Words one edit apart are found without comparing all pairs. One word of a pair, the
shorter, is cut into two disjoint chunks; a single edit leaves one of them whole, so the
other word holds it as a gram, shifted by at most one place. Chunks are joined with
positional grams, and only pairs that share one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartframe.llm.common import utf8
from chartframe.llm.word_tables import count_words
from chartframe.session import settle

#: Latin letters as single bytes: A-Z in lower case, a-z and U+00C0 to U+00FF stay, all others part words.
LETTERS = bytes(c if chr(c) in "abcdefghijklmnopqrstuvwxyz" or c >= 0xC0 else 0x20 for c in bytes(range(256)).lower())


def letter_runs(text: bytes) -> list[bytes]:
    """The runs of Latin letters of a UTF-8 text, A-Z in lower case, one byte for each letter."""
    return text.decode().encode("latin-1", "replace").translate(LETTERS).split()


def frequent_runs(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """``word, n`` for words of at least ``shortest`` letters that occur at least ``least`` times."""
    counts = count_words(docs.select(utf8(F.col("text")).alias("text")), letter_runs)
    counts = counts.where((F.length("word") >= shortest) & (F.col("n") >= least))
    return counts.select(F.decode("word", "ISO-8859-1").alias("word"), "n")


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """All pairs of different words that one inserted, deleted or replaced letter parts.

    ``words`` has distinct ``word`` of two letters or more, and ``n``. Returns ``word, n, other,
    other_n``, each pair once, the shorter (or else smaller) word first.
    """
    # one edit changes at most two of the letters that occur at all: most pairs fail here
    letters = F.expr("aggregate(split(word, ''), 0L, (found, c) -> found | shiftleft(1L, pmod(ascii(c), 64)))")
    words = words.select("word", "n", F.char_length("word").alias("length"), letters.alias("letters"))
    chunks = words.select("*", F.expr("""
        inline(array(
          struct(0 as part, substr(word, 1, length div 2) as gram),
          struct(1 as part, substr(word, length div 2 + 1) as gram)))
    """))
    # grams as long as the chunks of words with the same length or one letter less; those
    # further than one place from a chunk's own place cannot match and are not made
    grams = words.select(
        F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("other_letters"), F.expr("""
        inline(array_distinct(flatten(transform(sequence(0, 1), more -> flatten(transform(sequence(0, more), shift -> array(
          struct(length - more as length, 0 as part,
                 substr(word, 1 + shift, (length - more) div 2) as gram),
          struct(length - more as length, 1 as part,
                 substr(word, 1 + shift + (length - more) div 2, length - more - (length - more) div 2) as gram))))))))
    """))
    close = F.expr("""
        bit_count(letters ^ other_letters) <= 2
        and (length < char_length(other) or word < other)
        and levenshtein(word, other, 1) = 1
    """)
    pairs = chunks.join(grams, ["length", "part", "gram"]).where(close)
    # an edit between the chunks leaves both whole
    return pairs.select("word", "n", "other", "other_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the end: ``word, root`` for every word with a form.

    Forms must not lead in circles. Each round doubles the steps taken, so a chain of a
    thousand words takes ten rounds; every round is written to the shared folder.
    """
    reached = settle(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("from"), F.col("root").alias("to"))
        joined = reached.join(further, F.col("root") == F.col("from"), "left")
        reached = settle(joined.select("word", F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved")), "forms")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Group the words of all whole texts by spelling.

    Words are runs of Latin letters (A-Z in lower case) with at least ``shortest`` letters
    and ``least`` occurrences. Returns one row for each: ``word``; ``form``, the most
    frequent word one edit away (of equally frequent ones the first in code-point order) if
    it is at least ``times`` (over 1) as frequent, else null; ``root``, the last word reached
    by following forms, or the word itself; ``n``, its occurrences; ``n_near``, the number of
    words one edit away; ``form_n``, the form's occurrences.

    Null and empty texts have no words; repeated rows count each time; texts may have any
    length; columns other than ``text`` are ignored; an empty table gives an empty result.
    """
    words = settle(frequent_runs(docs, shortest, least), "words")
    pairs = settle(one_edit_pairs(words), "near-words")
    both = pairs.unionByName(pairs.select(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")
    ))
    best = F.min(F.struct(-F.col("other_n"), "other"))
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best["other"].alias("form"), (-best["col1"]).alias("form_n"))
    likelier = F.col("form_n") >= times * F.col("n")
    near = settle(near.select(
        "word", "n_near", F.when(likelier, F.col("form")).alias("form"), F.when(likelier, F.col("form_n")).alias("form_n")
    ), "near-counts")
    roots = last_forms(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
