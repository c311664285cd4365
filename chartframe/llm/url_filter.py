"""URL filter: host rules first, character language models for all other URLs.

The URLs that a rule accepts or rejects train one character model each. A model
predicts a character from the two before it and falls back to shorter contexts as far
as a context is new (Witten-Bell smoothing). A URL without a rule gets the difference
of its two log-likelihoods per character; the cut between accepted and rejected URLs is
set on rule-judged URLs that were kept out of training.

Everything runs as DataFrame expressions. The models are one table of a weight for every
sequence of three symbols; a fixed alphabet of 34 symbols bounds it to 39,304 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.llm.common import lower_ascii
from chartframe.session import settle

#: Symbols that the models tell apart; every digit counts as 0, the rest as one symbol.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_%"
EDGE = len(ALPHABET) + 1  # before the first and after the last character
SYMBOLS = EDGE + 1
GRAMS = SYMBOLS**3
#: One of this many rule-judged URLs calibrates the cut instead of training the models.
FOLDS = 5
#: Score differences are compared in steps of this size when the cut is chosen.
STEP = 0.01
MAX_STEPS = 1000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``domain/path`` that fits, or null.

    A rule fits its domain and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the longest is asked first
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_grams(urls: DataFrame) -> DataFrame:
    """Add ``grams``, the sequences of three symbols in host and path, each as one number."""
    text = F.translate(F.lower(F.concat("host", "path")), "123456789", "000000000")
    edge = F.array(F.lit(EDGE), F.lit(EDGE))
    codes = F.expr(f"transform(filter(split(text_of, ''), c -> c <> ''), c -> instr('{ALPHABET}', c))")
    urls = urls.withColumn("text_of", text).withColumn("codes_of", F.concat(edge, codes, F.array(F.lit(EDGE))))
    grams = F.expr(f"""
        transform(
          slice(codes_of, 1, size(codes_of) - 2),
          (a, i) -> a * {SYMBOLS**2} + get(codes_of, i + 1) * {SYMBOLS} + get(codes_of, i + 2))
    """)
    return urls.withColumn("grams", grams).drop("text_of", "codes_of")


def gram_weights(labelled: DataFrame) -> DataFrame:
    """Log-likelihood difference (accepted minus rejected) of every symbol sequence.

    ``labelled`` has ``accepted`` (boolean) and ``grams``. Returns ``gram, weight``.
    """
    seen = labelled.select("accepted", F.explode("grams").alias("gram")).groupBy("accepted", "gram").agg(
        F.count("*").alias("n")
    )
    spark = labelled.sparkSession
    every = spark.range(GRAMS).select(
        F.col("id").cast("int").alias("gram"), F.explode(F.array(F.lit(True), F.lit(False))).alias("accepted")
    )
    a, b, c = (F.floor(F.col("gram") / SYMBOLS**2), F.floor(F.col("gram") / SYMBOLS) % SYMBOLS, F.col("gram") % SYMBOLS)
    table = every.join(seen, ["accepted", "gram"], "left").select(
        "accepted", "gram", F.coalesce("n", F.lit(0)).alias("abc"), a.alias("a"), b.alias("b"), c.alias("c")
    )
    over = lambda *keys: Window.partitionBy("accepted", *keys)
    total = lambda what, *keys: F.sum(what).over(over(*keys))
    used = lambda what: (F.col(what) > 0).cast("int")
    table = (
        table.withColumn("ab", total("abc", "a", "b")).withColumn("ab_kinds", total(used("abc"), "a", "b"))
        .withColumn("bc", total("abc", "b", "c"))
        .withColumn("b_all", total("abc", "b")).withColumn("b_kinds", total(used("bc"), "b") / SYMBOLS)
        .withColumn("c_all", total("abc", "c"))
        .withColumn("all", total("abc")).withColumn("kinds", total(used("c_all")) / SYMBOLS**2)
    )
    # an alphabet symbol more than was seen keeps every probability above zero
    alone = (F.col("c_all") + (F.col("kinds") + 1) / SYMBOLS) / (F.col("all") + F.col("kinds") + 1)
    after_b = F.when(F.col("b_all") > 0, (F.col("bc") + F.col("b_kinds") * alone) / (F.col("b_all") + F.col("b_kinds"))).otherwise(alone)
    after_ab = F.when(F.col("ab") > 0, (F.col("abc") + F.col("ab_kinds") * after_b) / (F.col("ab") + F.col("ab_kinds"))).otherwise(after_b)
    return table.groupBy("gram").agg(F.sum(F.when(F.col("accepted"), F.log(after_ab)).otherwise(-F.log(after_ab))).alias("weight"))


def with_score(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``score``: the mean weight of a URL's symbol sequences.

    The weights form one array of fixed length that every task receives once.
    """
    table = F.transform(F.array_sort(F.collect_list(F.struct("gram", "weight"))), lambda x: x["weight"])
    urls = urls.join(F.broadcast(weights.agg(table.alias("weight_of"))), F.lit(True))
    total = F.aggregate("grams", F.lit(0.0), lambda s, gram: s + F.get("weight_of", gram))
    return urls.withColumn("score", total / F.size("grams")).drop("weight_of")


def calibrated_cut(scored: DataFrame) -> float:
    """The score from which a URL is accepted.

    ``scored`` has ``accepted`` and ``score``. The cut has the lowest sum of the share
    of accepted URLs below it and of rejected URLs above it; of equal cuts the nearest
    to zero, then the lower. Without URLs of both kinds the cut is zero.
    """
    step = F.greatest(F.lit(-MAX_STEPS), F.least(F.lit(MAX_STEPS), F.floor(F.col("score") / STEP))).cast("int")
    counts = scored.groupBy(step.alias("step")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    steps = scored.sparkSession.range(-MAX_STEPS, MAX_STEPS + 1).select(F.col("id").cast("int").alias("step"))
    counts = steps.join(counts, "step", "left").na.fill(0, ["good", "bad"])
    every, below = Window.partitionBy(), Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    good, bad = F.sum("good").over(every), F.sum("bad").over(every)
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / good
    passed = 1 - F.coalesce(F.sum("bad").over(below), F.lit(0)) / bad
    # without either kind there is nothing to weigh up and the step at zero wins
    errors = counts.select("step", F.when((good > 0) & (bad > 0), F.round(lost + passed, 9)).otherwise(0).alias("error"))
    return errors.agg(F.min(F.struct("error", F.abs("step"), "step"))["step"] * STEP).first()[0]


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every URL of ``pages`` (``page_id, url``) by rules and character models.

    ``rules`` maps ``domain/path`` to ``allow`` or ``block``. Returns ``page_id, host,
    path, rule, verdict, score``, one row for each input row, repeated rows included. A
    null URL counts as an empty one; an empty table gives an empty result; other columns
    are ignored. If rules accept or reject no URL at all, the models have nothing to tell
    apart and URLs without a rule are allowed.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = [rule for rule, verdict in rules.items() if verdict == "allow"]
    labelled = with_grams(urls.where("rule is not null").withColumn("accepted", F.col("rule").isin(allowed)))
    held_out = F.crc32(F.concat("host", "path").cast("binary")) % FOLDS == 0
    weights = settle(gram_weights(labelled.where(~held_out)), "url-weights")
    cut = calibrated_cut(with_score(labelled.where(held_out), weights))
    scored = with_score(with_grams(urls), weights)
    by_rule = F.when(F.col("rule").isin(allowed), "allow").when(F.col("rule").isNotNull(), "block")
    verdict = F.coalesce(by_rule, F.when(F.col("score") >= cut, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
