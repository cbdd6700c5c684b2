"""Filter URLs by a path-template tree per host, in DataFrame functions only.

Fixed rules (a host suffix and a path prefix) decide first. The others are judged by templates: level by level, a path's segment stays
in its template only if its branch has at least ``LEAST_ROWS`` pages, however large the host is, and a share of bad labels that differs from its
siblings'; rare segments (ids, titles) and branches much like the rest merge into a wildcard. A template is
blocked when its share of bad labels, smoothed towards the overall share, reaches ``MOST_BAD``.

A level groups rows by template and segment and joins only the few segments that stay, so a host with a third of all
pages is summed before it is shuffled. Levels end where no
template has ``LEAST_ROWS`` pages with a further segment: all segments from there on are wildcards.

Defined cases: a null URL, or one without ``://``, has an empty host and path and is judged with its like; repeated URLs count each
time; without labels nothing but the fixed rules blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch
from feedline.session import table_path

LEAST_ROWS = 20
DIFFERENT = 3.0  # standard deviations between a branch's share of bad labels and its parent's
PRIOR_LABELS = 20.0
MOST_BAD = 0.6

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Text after the first ``://`` up to the path (A-Z lower-cased), and from there up to ``?`` or ``#``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits a host (or a parent domain of it) and the start of its path, and its verdict; or null."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):  # a longer one, tested later, stands before
        domain, _, start = text.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith("/" + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def with_templates(rows: DataFrame) -> DataFrame:
    """Add ``template`` to rows with host, path and ``bad`` (true, false, or null without a label)."""
    spark, scratch, folders = rows.sparkSession, Scratch(rows.sparkSession, "url_templates"), []
    rows = rows.withColumns({"template": F.col("host"), "segments": F.slice(F.split("path", "/"), 2, 2**31 - 1)})
    labelled, bad, segment = F.count("bad"), F.count_if(F.col("bad")), F.get("segments", F.lit(0))
    while True:
        # ``segments`` are those still to come. A row without any is done and stays in this level's folder.
        folders.append(scratch.folder())
        rows.write.parquet(folders[-1])
        open_ = spark.read.schema(rows.schema).parquet(folders[-1]).filter(F.size("segments") > 0)
        branches = scratch.land(open_.groupBy("template", segment.alias("segment")).agg(
            F.count(F.lit(1)).alias("n"), labelled.alias("labelled"), bad.alias("bad_rows")))
        whole = branches.groupBy("template").agg(
            F.sum("n").alias("all"), ((F.sum("bad_rows") + 1) / (F.sum("labelled") + 2)).alias("usual"))
        if whole.filter(F.col("all") >= LEAST_ROWS).isEmpty():
            break
        spread = F.sqrt(F.col("usual") * (1 - F.col("usual")) / F.col("labelled"))
        stays = (F.col("n") >= LEAST_ROWS) & (F.col("labelled") > 0) & (
            F.abs(F.try_divide("bad_rows", "labelled") - F.col("usual")) > DIFFERENT * spread)
        literal = branches.join(whole, "template").filter(stays).select(
            F.col("template").alias("t"), F.col("segment").alias("s"))
        rows = (open_.join(literal, (F.col("template") == F.col("t")) & (segment == F.col("s")), "left")
                .withColumns({"template": F.concat("template", F.lit("/"), F.coalesce("s", F.lit("*"))),
                              "segments": F.slice("segments", 2, 2**31 - 1)}).drop("t", "s"))
    done = spark.read.schema(rows.schema).parquet(*folders).filter(F.size("segments") == 0)
    rest = open_.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.size("segments"))))
    return done.union(rest).drop("segments")


def judged(rows: DataFrame) -> DataFrame:
    """Add ``rule``, ``template`` and ``verdict`` (allow or block) to rows with host, path and bad."""
    rows = with_templates(rows)
    usual = rows.agg(F.avg(F.col("bad").cast("double"))).first()[0] or 0.0
    share = (F.count_if(F.col("bad")) + PRIOR_LABELS * usual) / (F.count("bad") + PRIOR_LABELS)
    blocked = rows.groupBy("template").agg(share.alias("share")).filter(F.col("share") >= MOST_BAD).select(
        F.col("template").alias("t"))
    rule, decision = matching_rule(F.col("host"), F.col("path"))
    return rows.join(blocked, F.col("template") == F.col("t"), "left").withColumns({
        "rule": rule, "verdict": F.coalesce(decision, F.when(F.col("t").isNotNull(), "block").otherwise("allow"))}).drop("t")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL. A path's first number is the id of the page's document, whose labels
    (poor quality or toxic: bad) teach the templates."""
    pages = spark.read.parquet(table_path(sf_dir, "pages"))
    labels = (spark.read.parquet(table_path(sf_dir, "labels")).groupBy(F.col("doc_id").alias("document"))
              .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")))
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    document = F.expr(r"try_cast(nullif(regexp_extract(path, '/([0-9]+)', 1), '') as bigint)")
    rows = rows.withColumn("document", document).join(labels, "document", "left").drop("document")
    return judged(rows).select("page_id", "host", "path", "rule", "verdict", "template")
