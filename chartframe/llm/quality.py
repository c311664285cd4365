"""Quality rules whose limits follow the corpus: quantile sketches per language and source.

Each document gets a few shape measures. Their distribution is kept for every language
and source as counts of logarithmic buckets, a quantile sketch with a fixed relative
error that merges by addition. A document is rejected when a measure lies far above
what is usual among its like. What is usual is read off the lower half of the documents,
and no source may allow more than its language and the whole corpus do, so that a source
full of junk does not make junk usual. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.llm.common import SPACE
from chartframe.session import settle

#: Ratio of neighbouring bucket limits; quantiles are right within about one percent.
GAMMA = 1.02
#: A source or language with fewer documents sets no limits of its own.
MIN_DOCS = 200
#: A limit is the median plus this many spreads; a spread is twice the distance from the
#: lower quartile to the median, which junk does not widen.
FENCE = 4.0
#: Words of a text up to which a run's hash and place share one number.
PACKED_WORDS = 1 << 16
#: Measures, each with the least spread that counts. It keeps a corpus of almost equal
#: documents from rejecting every small difference, such as one repeated line of three.
MEASURES = {
    "symbol_share": 0.01,
    "dup_line_share": 0.1,
    "repeat_share": 0.1,
    "mean_word_chars": 0.5,
    "mark_share": 0.03,
}
#: Measures that differ by nature between languages: the corpus does not bound a language's limit.
OF_LANGUAGE = {"mean_word_chars"}


def repeated_words() -> Column:
    """Words covered by runs of three words that a text has at least twice.

    Expects the columns ``keys`` (each run's hash with its place in the low bits, sorted,
    so that equal runs are neighbours) and ``high`` (the mask of the hash's bits). Texts of
    more than :data:`PACKED_WORDS` words have ``runs`` instead, with hash and place apart,
    as their places would leave too few bits for the hash.
    """
    return F.expr("""
        aggregate(
          array_sort(coalesce(
            transform(
              filter(runs, (r, i) -> (i > 0 and r.hash = get(runs, i - 1).hash) or r.hash = get(runs, i + 1).hash),
              r -> r.place),
            transform(
              filter(keys, (k, i) ->
                (i > 0 and (k & high) = (get(keys, i - 1) & high)) or (k & high) = (get(keys, i + 1) & high)),
              k -> k & ~high))),
          struct(-3L as last, 0L as n),
          (s, at) -> struct(at as last, s.n + least(3L, at - s.last) as n),
          s -> s.n)
    """)


def text_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of each document's words, characters and repeats.

    Returns the columns ``keep``, ``lang``, ``source`` and ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_marks`` (words that end in two or more marks, or are a bare mark). Null
    texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keep, "lang", "source", text.alias("text"))
    rows = rows.withColumn("words", F.expr(rf"filter(split(text, '[{SPACE}]+'), w -> w <> '')".replace("\\", "\\\\")))
    rows = rows.withColumn("n_words", F.size("words").cast("long"))
    # the place of a run needs as many low bits as the number of words has
    rows = rows.withColumn("high", F.expr("shiftleft(-1L, length(bin(n_words)))"))
    rows = rows.withColumns({
        "keys": F.expr(f"""
            if(n_words <= {PACKED_WORDS}, sort_array(transform(
              slice(words, 1, greatest(size(words) - 2, 0)),
              (w, i) -> (xxhash64(w, get(words, i + 1), get(words, i + 2)) & high) | i)), null)
        """),
        "runs": F.expr(f"""
            if(n_words > {PACKED_WORDS}, sort_array(transform(
              slice(words, 1, size(words) - 2),
              (w, i) -> struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) as hash, cast(i as long) as place))), null)
        """),
    })
    lines = F.expr(rf"filter(split(text, '\n'), l -> l rlike '[^{SPACE}]')".replace("\\", "\\\\"))
    rows = rows.withColumn("lines", lines)
    marks = rf"(?<![^{SPACE}])[^\p{{L}}\p{{M}}\p{{N}}{SPACE}](?![^{SPACE}])|[^\p{{L}}\p{{M}}\p{{N}}{SPACE}]{{2}}(?![^{SPACE}])"
    counts = F.struct(
        "n_words",
        (F.length("text") - F.regexp_count("text", F.lit(f"[{SPACE}]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        repeated_words().alias("n_repeat_words"),
        F.regexp_count("text", F.lit(marks)).cast("long").alias("n_marks"),
    )
    # as a generated row the counts are computed once; a later filter would else repeat them
    return rows.select(*keep, "lang", "source", F.inline(F.array(counts)))


def measures(counts: DataFrame) -> DataFrame:
    """Add the measures of :data:`MEASURES` to the counts; documents without words have zeros."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.withColumns({k: F.coalesce(k, F.lit("")) for k in ("lang", "source")}).withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "mean_word_chars": share("word_chars", "n_words"),
        "mark_share": share("n_marks", "n_words"),
    })


def sketches(measured: DataFrame) -> DataFrame:
    """Mergeable quantile sketches: documents per bucket, measure, language and source.

    Adding up ``docs`` of equal buckets merges sketches exactly, in any order.
    """
    bucket = F.when(F.col("m.value") > 0, F.ceil(F.log("m.value") / F.log(F.lit(GAMMA)))).otherwise(-100_000)
    each = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in MEASURES))
    return measured.select("lang", "source", F.explode(each).alias("m")).groupBy(
        "lang", "source", F.col("m.measure").alias("measure"), bucket.cast("int").alias("bucket")
    ).agg(F.count("*").alias("docs"))


def limits(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Upper limit of each measure for each combination of ``keys``, and its documents."""
    merged = sketch.groupBy(*keys, "measure", "bucket").agg(F.sum("docs").alias("docs"))
    group = Window.partitionBy(*keys, "measure")
    upto = F.sum("docs").over(group.orderBy("bucket"))
    ranked = merged.select("*", upto.alias("upto"), F.sum("docs").over(group).alias("of"))
    value = F.when(F.col("bucket") == -100_000, 0.0).otherwise(F.pow(F.lit(GAMMA), F.col("bucket") - 0.5))
    at = lambda share: F.min(F.when(F.col("upto") >= share * F.col("of"), value))
    quartiles = ranked.groupBy(*keys, "measure").agg(at(0.25).alias("low"), at(0.5).alias("middle"), F.max("of").alias("of"))
    spread = F.lit(None).cast("double")
    for name, least_spread in MEASURES.items():
        spread = F.when(F.col("measure") == name, least_spread).otherwise(spread)
    limit = F.col("middle") + FENCE * F.greatest(spread, 2 * (F.col("middle") - F.col("low")))
    per = quartiles.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("measure", limit))).alias("limits"), F.max("of").alias("docs")
    )
    return per


def learn_limits(counts: DataFrame) -> DataFrame:
    """The limits of each language and source (``lang, source, limits``) from text counts:
    the lowest of its own, its language's and the corpus's."""
    sketch = settle(sketches(measures(counts)), "quantiles")
    of_source, of_lang = limits(sketch, ["lang", "source"]), limits(sketch, ["lang"])
    of_lang = of_lang.select(F.col("lang").alias("of"), F.col("limits").alias("lang_limits"), F.col("docs").alias("lang_docs"))
    overall = limits(sketch, []).select("limits").scalar()
    joined = of_source.join(of_lang, F.col("lang") == F.col("of")).withColumn("overall", overall)
    own, shared = F.col("docs") >= MIN_DOCS, F.col("lang_docs") >= MIN_DOCS

    def lowest(name: str) -> Column:
        of_all = F.col("overall")[name]
        if name in OF_LANGUAGE:
            of_all = F.when(~shared, of_all)
        return F.least(F.when(own, F.col("limits")[name]), F.when(shared, F.col("lang_limits")[name]), of_all)

    learned = F.create_map(*(part for name in MEASURES for part in (F.lit(name), lowest(name))))
    return settle(joined.select("lang", "source", learned.alias("limits")), "limits")


def judge(counts: DataFrame, learned: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of them repeated) and ``kept`` (neither that nor above a learned limit) to text counts."""
    judged = measures(counts).join(learned, ["lang", "source"], "left")
    unusual = F.lit(False)
    for name in MEASURES:
        unusual = unusual | (F.col(name) > F.col("limits")[name])
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return judged.withColumn("base_failed", base).withColumn("kept", ~base & ~F.coalesce(unusual, F.lit(False)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by fixed base rules and by limits learned from its like.

    Returns ``doc_id``, the counts of :func:`text_counts`, ``base_failed`` and ``kept``, see
    :func:`judge`. One row for each input row, repeated rows included. A null text counts as
    empty and fails the base rules; null languages and sources count as empty names; an
    empty table gives an empty result; other columns are ignored.
    """
    counts = settle(text_counts(docs, "doc_id"), "text-counts")
    return judge(counts, learn_limits(counts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns.

    Null and empty texts go, texts are judged to their end whatever their length, repeated
    rows are judged alike, and columns may have any names; an empty table stays empty.

    Texts are counted twice, once to learn the limits and once to filter: that costs less
    than moving every text to its verdict.
    """
    learned = learn_limits(text_counts(docs))
    whole = docs.select(F.struct("*").alias("_row"), "lang", "source", "text")
    return judge(text_counts(whole, "_row"), learned).where("kept").select("_row.*")
