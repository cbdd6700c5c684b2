"""Quality rules with risk-controlled thresholds, in DataFrame functions only.

Each rule rejects documents in which one measured share is above a cutoff. Cutoffs are chosen per language from labelled
documents. For every language, rule and candidate cutoff, the exact binomial tail says how likely it is to see so few
good documents rejected if the true rate were at the limit; only where that is below ``CONFIDENCE_GAP`` divided by the number
of tests (Bonferroni) may the cutoff be used. So with 95% confidence, all cutoffs together, no language loses more than
``MOST_LOST`` of its good documents to these rules. A language with too few labels keeps all its documents. Among the allowed cutoffs the
one that rejects the most bad documents counts, where a good one rejected weighs as much as ten.

Two fixed base rules come first: too few words, or too much of the text in repeated runs of words.

Defined cases: null text has no words and fails the base rules; null language is a language of its own; a document
whose label rows disagree counts as bad; rows that repeat an id are judged one by one; without labels only the base rules hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch
from feedline.session import table_path

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
CUTOFFS = (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7)
RULES = ("symbols", "capitals", "exclamations", "repeated_words", "repeated_lines")
MOST_LOST = 0.05
CONFIDENCE_GAP = 0.05
PRICE_OF_GOOD = 10
SUMMED_TERMS = 10_000


def repeated_words(words: DataFrame) -> DataFrame:
    """Replace the array column ``words`` by ``n_repeat_words``: the words in runs of eight found twice or more.

    Each array is read more than once by the next step; Spark then computes it once, and not inside a lambda.
    """
    n = F.size("words") - (WINDOW - 1)
    hashes = words.withColumn("words", F.transform("words", lambda w: F.xxhash64(w))).withColumn("runs", F.when(
        n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(
        F.array().cast("array<bigint>")))
    # Only texts with a repeated run need to know where: equal runs lie side by side once sorted.
    again = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = hashes.withColumn("runs", F.when(again, F.sort_array(F.transform(
        "runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    places = ordered.withColumn("places", F.when(F.col("runs").isNotNull(), F.sort_array(F.transform(F.filter(
        "runs", lambda r, k: F.coalesce(r["h"] == F.get("runs", k - 1)["h"], F.lit(False))
        | F.coalesce(r["h"] == F.get("runs", k + 1)["h"], F.lit(False))), lambda r: r["i"]))))
    covered = F.aggregate(F.transform("places", lambda p, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x)
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("words", "runs", "places")


def measured(documents: DataFrame) -> DataFrame:
    """Counts per document (doc_id, lang, text) and ``base_failed``."""
    text = F.coalesce("text", F.lit(""))
    count = lambda kept: F.length(F.regexp_replace("text", f"[^{kept}]+", "")).cast("long")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = (documents.select("doc_id", "lang", text.alias("text"))
            .withColumns({"words": F.array_remove(F.split("text", SPACES), ""), "lines": lines})
            .select("doc_id", "lang", "words", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    count("#*$%&|<>").alias("n_symbols"), count(r"\p{Lu}").alias("n_capitals"),
                    count("!").alias("n_exclamations"), F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")))
    return repeated_words(rows).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def _shares() -> Column:
    """One share per rule, in the order of ``RULES``."""
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return F.array(share("n_symbols", "word_chars"), share("n_capitals", "word_chars"),
                   share("n_exclamations", "word_chars"), share("n_repeat_words", "n_words"),
                   share("n_dup_lines", "n_lines"))


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series from x + 8 on; exact to about 1e-13."""
    shifted = x + 8
    rising = x
    for k in range(1, 8):
        rising = rising * (x + k)
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5) - 1 / (1680 * shifted**7)
    return (shifted - 0.5) * F.log(shifted) - shifted + 0.9189385332046727 + series - F.log(rising)


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """P(X <= k) for n draws at ``rate``; 1 where k is at or above the mean.

    Sums the largest ``SUMMED_TERMS`` terms; those below are each smaller than the last one summed and count as much as that.
    """
    n, k = n.cast("double"), k.cast("long")
    term = lambda i: F.exp(log_gamma(n + 1) - log_gamma(i + 1) - log_gamma(n - i + 1)
                           + i * F.log(F.lit(rate)) + (n - i) * F.log(F.lit(1 - rate)))
    first = F.greatest(F.lit(0), k - SUMMED_TERMS)
    summed = F.aggregate(F.sequence(first, k), F.lit(0.0), lambda a, i: a + term(i.cast("double")))
    return F.when(k < n * rate, summed + first * term(first.cast("double"))).otherwise(1.0)


def certified_cutoffs(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language an array ``cutoffs`` in the order of ``RULES``; null where no cutoff is both allowed and useful.

    ``labels`` has doc_id and quality (1 good, 0 bad).
    """
    labels = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    above = lambda value: F.aggregate(F.array(*map(F.lit, CUTOFFS)), F.lit(0), lambda a, c: a + (value > c).cast("int"))
    judged = (counts.filter("not base_failed").select("doc_id", "lang", _shares().alias("shares")).join(labels, "doc_id")
              .select("lang", "quality", F.posexplode("shares").alias("rule", "share"))
              .groupBy("lang", "rule", above(F.col("share")).alias("above"))
              .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"),
                   F.sum((F.col("quality") == 0).cast("long")).alias("bad")))
    # One row per language, rule and number of cutoffs exceeded, with gaps filled, so that every test is there.
    steps = F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS)))).alias("above")
    judged = (judged.select("lang", "rule").distinct().select("lang", "rule", steps, F.lit(0).alias("good"), F.lit(0).alias("bad"))
              .unionByName(judged).groupBy("lang", "rule", "above").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    higher = Window.partitionBy("lang", "rule").orderBy(F.desc("above"))
    whole = Window.partitionBy("lang", "rule")
    tests = judged.select("lang", "rule", "above", F.sum("good").over(higher).alias("good"),
                          F.sum("bad").over(higher).alias("bad"), F.sum("good").over(whole).alias("n")).filter("above > 0")
    tests = tests.withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    gain = F.col("bad") - PRICE_OF_GOOD * F.col("good")
    allowed = binomial_tail(F.col("n"), F.col("good"), MOST_LOST / len(RULES)) <= CONFIDENCE_GAP / F.col("tests")
    best = tests.filter(allowed & (gain > 0)).groupBy("lang", "rule").agg(F.max_by("above", F.struct(gain, "above")).alias("above"))
    cutoff = F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("above"))
    return best.groupBy("lang").agg(F.array(*(
        F.max(F.when(F.col("rule") == r, cutoff)) for r in range(len(RULES)))).alias("cutoffs"))


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, and ``kept`` by all rules."""
    counts = Scratch(documents.sparkSession, "quality_rules").land(measured(documents))
    cutoffs = certified_cutoffs(counts, labels).withColumnRenamed("lang", "of")
    rejected = F.exists(F.zip_with(_shares(), "cutoffs", lambda share, cutoff: share > cutoff), lambda x: F.coalesce(x, F.lit(False)))
    return (counts.join(cutoffs, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(rejected, F.lit(False))))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document under the base rules and the cutoffs that its language's labels allow."""
    rows = judged(*(spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels")))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
