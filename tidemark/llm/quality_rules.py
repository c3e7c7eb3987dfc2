"""Quality rules whose cutoffs are chosen with a guarantee on false rejections.

Every document gets plain counts of its words and a fixed base check (too short, or
mostly repeated). Beyond that, each rule compares a share of the text (symbols,
capitals, repeated lines, repeated words) with a cutoff. The cutoffs form a ladder
from loose to strict, and each stratum (language) climbs it as far as the labelled
documents allow: a level is used only if, by the exact binomial test, the stratum's
true share of good documents that it rejects is below ``max_false_rejection``. The
levels are tested in order, loosest first, so only the number of strata needs a
correction for multiple tests; with probability ``1 - risk`` no stratum exceeds its
limit. A stratum with too few labels to prove anything keeps the base check alone.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import SPACE_CLASS, SPACES, free_name, text_of
from tidemark.session import run_dir, write_table

#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Each rule's cutoffs, loosest first: a document fails a level if its share is above.
LADDER = {
    "symbol_share": [0.50, 0.40, 0.30, 0.20, 0.15, 0.10, 0.07, 0.05],
    "capital_share": [0.90, 0.80, 0.70, 0.60, 0.50, 0.40, 0.30, 0.25],
    "repeated_line_share": [0.90, 0.80, 0.70, 0.60, 0.50, 0.40, 0.35, 0.30],
    "repeated_word_share": [0.50, 0.48, 0.46, 0.44, 0.42, 0.40, 0.38, 0.35],
}
LEVELS = 8


def measure(docs: DataFrame, into: str) -> DataFrame:
    """Add a struct column ``into`` with each document's counts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_repeat_words`` (words inside a three-word window that the text holds twice or
    more) and ``n_capitals``. A null or empty text has zeros.
    """
    text, words, hashes, windows, repeats = (free_name(docs, f"{into}_{x}") for x in ("text", "words", "hashes", "windows", "repeats"))
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    trimmed = F.btrim(F.col(text), F.lit(SPACES))
    step = docs.withColumn(text, text_of())
    step = step.withColumn(words, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE_CLASS}+")))
    # A window of three words is kept as its hash.
    w = F.col(words)
    step = step.withColumn(hashes, F.when(F.size(w) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))))
    # Sorted by hash, equal windows are neighbours; texts without any skip the sort.
    h = F.col(hashes)
    step = step.withColumn(windows, F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))))
    s = F.col(windows)
    twice = F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"]))
    step = step.withColumn(repeats, F.sort_array(F.transform(twice, lambda x: x["at"])))
    r = F.col(repeats)
    covered = F.aggregate(F.transform(r, lambda x, i: F.least(F.lit(3), F.get(r, i + 1) - x)), F.lit(0), lambda a, b: a + b)
    count = lambda pattern: F.regexp_count(F.col(text), F.lit(pattern)).cast("long")
    return step.withColumn(lines_at := free_name(docs, f"{into}_lines"), lines).withColumn(into, F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.char_length(F.col(text)) - count(SPACE_CLASS)).alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        F.size(lines_at).cast("long").alias("n_lines"),
        (F.size(lines_at) - F.size(F.array_distinct(lines_at))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        count(r"\p{Lu}").alias("n_capitals"),
    )).drop(text, words, hashes, windows, repeats, lines_at)


def base_failed(counts: Column) -> Column:
    """Too few words, or over half of them in repeated three-word windows."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def failing_level(counts: Column) -> Column:
    """The loosest level of the ladder that the document fails; ``LEVELS + 1``: none."""
    share = lambda a, b: F.coalesce(F.try_divide(counts[a], counts[b]), F.lit(0.0))
    shares = {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }
    passed = [sum(F.when(shares[rule] > cutoff, 0).otherwise(1) for cutoff in cutoffs) for rule, cutoffs in LADDER.items()]
    return F.least(*passed) + 1


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1, by Stirling's series at x + 8."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5)))
    shifted = sum(F.log(x + i) for i in range(8))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - shifted


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k lies below the mean; 1 elsewhere.

    The largest term is found by logarithms and the others follow from it downwards,
    each a fixed ratio of the one before. Terms further than some twelve standard
    deviations down are below what a double can add.
    """
    k, n = k.cast("double"), n.cast("double")
    top = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p * (1 - p)) + 60)).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), terms),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct((a["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"), (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"],
    )
    return F.when(k < n * p, F.exp(top) * total).otherwise(1.0)


def allowed_levels(labelled: DataFrame, max_false_rejection: float, risk: float) -> DataFrame:
    """``stratum, allowed``: the strictest level that each stratum can be shown to bear.

    ``labelled`` holds ``stratum, level`` (its failing level) of known good documents.
    """
    by_level = labelled.groupBy("stratum", "level").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("stratum")
    tests = by_level.select(
        "stratum", "level", F.sum("n").over(whole).alias("good"),
        F.sum("n").over(whole.orderBy("level")).alias("rejected"),
        (F.lead("level").over(whole.orderBy("level")) - 1).alias("next"),
        F.min("level").over(whole).alias("first"),
    )
    # Between two levels at which good documents fail, the count stays as it was.
    tests = tests.select("stratum", "good", F.explode(F.array(
        F.struct(F.when(F.col("level") == F.col("first"), F.col("first") - 1).alias("level"), F.lit(0).cast("long").alias("rejected")),
        F.struct(F.coalesce("next", F.lit(LEVELS)).alias("level"), F.col("rejected")),
    )).alias("test")).select("stratum", "good", "test.*").where(F.col("level").between(1, LEVELS))
    strata = by_level.agg(F.count_distinct("stratum").alias("strata"))
    p = binomial_cdf(F.col("rejected"), F.col("good"), max_false_rejection)
    return tests.crossJoin(F.broadcast(strata)).where(p * F.col("strata") <= risk).groupBy("stratum").agg(F.max("level").alias("allowed"))


def apply_rules(docs: DataFrame, labels: DataFrame, into: str = "quality", stratum: str = "lang", max_false_rejection: float = 0.02, risk: float = 0.05, keep_text: bool = True) -> DataFrame:
    """Add a struct column ``into``: the counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and the stratum's column; ``labels`` holds
    ``doc_id, quality``, 1 for good documents. All rows and columns of ``docs`` come
    back, repeated ones as often as they come; a null stratum counts as one of its
    own with the empty one. The measured documents are written once to the shared
    folder, so that the text is read and counted a single time. Without ``keep_text``,
    the text is left out of it and of the result.
    """
    folder = run_dir(docs.sparkSession, "quality-rules")
    measured = write_table(measure(docs, into).drop(*[] if keep_text else ["text"]), folder, "measured")
    counts = F.col(into)
    measured = measured.withColumn(into, counts.withField("base_failed", base_failed(counts)).withField("level", failing_level(counts)))
    key = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    good = labels.where("quality = 1").select(F.col("doc_id").alias("labelled_id")).distinct()
    sample = measured.where(~counts["base_failed"]).select("doc_id", key.alias("stratum"), counts["level"].alias("level"))
    levels = allowed_levels(sample.join(good, F.col("doc_id") == F.col("labelled_id")).select("stratum", "level"), max_false_rejection, risk)
    levels = write_table(levels, folder, "levels").select(F.col("stratum").alias(at := free_name(docs, "rule_stratum")), F.col("allowed").alias(most := free_name(docs, "rule_level")))
    judged = measured.join(levels, key == F.col(at), "left")
    kept = ~counts["base_failed"] & (counts["level"] > F.coalesce(F.col(most), F.lit(0)))
    return judged.withColumn(into, counts.withField("kept", kept)).drop(at, most)
