"""URL filter from path templates.

The paths of each host form a tree. At every level a segment stays as it is if enough pages
have it, however busy the host is; all others, such as article numbers, become one wildcard.
Literal branches are merged if neither their shares of labelled pages nor those of blocked
pages differ from their siblings' beyond chance. A template is rejected if its smoothed share
of blocked pages is high and its labels speak for a fair part of its pages. Explicit rules go
first and, where no other labels are given, serve as the labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.session import cut_lineage, load, scratch_path

#: Verdict and rule (host and path) for hosts with all their subdomains.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Pages that a segment needs to stay literal; fewer could not have a template rejected by themselves.
LEAST = 5

#: Parts that the pages of one host or template are dealt to when they are joined.
SALTS = 32

#: Smoothed share of blocked pages from which a template is rejected; a template without labels has one half.
PURITY = 0.9

#: Segments after which shared ones are skipped in one go; most paths end before.
DEEP = 3

#: A template is rejected only if its share of labelled pages is at least this part of its host's. Rules label every page
#: that they mean, so where they are the labels, this part of the template's pages must have one.
FAIR = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_of(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits the columns ``host`` and ``path``, and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for word, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, word).otherwise(verdict)
    return rule, verdict


def _for_each_salt(small: DataFrame) -> DataFrame:
    """A copy of each row for every ``salt`` that pages have, so that a busy host's pages meet them in many tasks."""
    return small.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _differs(part: str, whole: str) -> Column:
    """Whether the share ``part`` / ``whole`` of a branch is beyond chance another than that of its siblings together."""
    others, n = F.col(f"all_{part}") - F.col(part), F.col(f"all_{whole}") - F.col(whole)
    apart = F.abs(F.try_divide(part, whole) - F.try_divide(others, n))
    chance = F.sqrt(0.5 * F.log(F.lit(40.0))) * (F.try_divide(F.lit(1), F.sqrt(whole)) + F.try_divide(F.lit(1), F.sqrt(n)))
    return F.coalesce(apart >= chance, F.lit(False))


def _skip_shared(pages: DataFrame) -> DataFrame:
    """Extend templates by all segments that the pages of their node share, and end those that can only get wildcards.

    The first and the last of a node's paths in order show what all of them share. A node with
    fewer than ``LEAST`` pages has no literal segments below it.
    """
    node = ["host", "template"]
    ends = pages.groupBy(*node).agg(F.count("*").alias("n"), F.min("segments").alias("first"), F.max("segments").alias("last"))
    differs = F.array_position(F.zip_with("first", "last", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.least(F.size("first"), F.size("last"))).cast("int")
    wide = ends.where(F.col("n") >= LEAST).select(*node, shared.alias("shared"))
    literal = F.concat_ws("", F.transform(F.slice("segments", F.lit(1), F.col("shared")), lambda s: F.concat(F.lit("/"), s)))
    added = F.when(F.col("shared").isNull(), F.repeat(F.lit("/*"), F.size("segments"))).otherwise(literal)
    left = F.slice("segments", F.coalesce("shared", F.size("segments")) + 1, F.size("segments"))
    return (pages.join(_for_each_salt(wide), [*node, "salt"], "left")
            .withColumns({"template": F.concat("template", added), "segments": left}).drop("shared"))


def _grow(pages: DataFrame) -> DataFrame:
    """Extend each page's template by its next segment: literal, merged with its like, or a wildcard."""
    node = ["host", "template"]
    pages = pages.withColumn("segment", F.get("segments", F.lit(0)))
    kids = pages.groupBy(*node, "segment").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == "block").alias("bad"), F.count("label").alias("known"))
    # rare segments, most of a busy host's, go before they are dealt out by host
    totals = kids.groupBy(*node).agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "bad", "known")])
    literal = (kids.where(F.col("n") >= LEAST).join(totals, node)
               .withColumn("own", _differs("known", "n") | _differs("bad", "known")))
    # the merged branch has the names of its first and last segment; without labels there is nothing to share
    merged = literal.where("not own").groupBy(*node).agg(
        F.min("segment").alias("first"), F.max("segment").alias("last"), F.count("*").alias("many"), F.sum("known").alias("told"))
    name = F.concat("first", F.when(F.col("many") > 2, "|..|").otherwise("|"), "last")
    named = literal.select(*node, "segment", "own").join(merged.where("many > 1 AND told > 0").select(*node, name.alias("name")), node, "left").select(
        *node, "segment", F.when(F.col("own"), F.col("segment")).otherwise(F.coalesce("name", "segment")).alias("branch"))
    return (pages.join(_for_each_salt(named), [*node, "segment", "salt"], "left")
            .withColumn("template", F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*")))).drop("branch", "segment")
            .withColumn("segments", F.slice("segments", F.lit(2), F.size("segments"))))


def _stored(pages: DataFrame) -> DataFrame:
    """``pages`` written and read again, which cuts their plan and starts Spark's estimate of their size afresh."""
    path = scratch_path(pages.sparkSession, "url-templates")
    pages.write.parquet(path)
    return pages.sparkSession.read.schema(pages.schema).parquet(path)


def _templates(pages: DataFrame) -> DataFrame:
    """``pages`` with the template of their whole path."""
    done, level = [], 0
    while True:
        done.append(pages.where(F.size("segments") == 0))
        pages = pages.where(F.size("segments") > 0)
        if pages.isEmpty():
            return reduce(DataFrame.unionByName, done)
        pages, level = _stored(_grow(pages) if level < DEEP else _skip_shared(_grow(pages))), level + 1


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url", id_col: str = "page_id",
               label_col: str | None = None) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every url.

    ``label_col`` may hold ``block``, ``allow`` or null for learning; by default the rules' verdicts
    are the labels. Urls that are null or lack ``://`` have an empty host and path and are judged as such.
    """
    host, path = host_and_path(F.col(url_col))
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    rule, verdict = rule_of(rules)
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    pages = (df.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), label.alias("label"))
             .withColumns({"rule": rule, "ruled": verdict})
             .withColumn("label", F.coalesce("label", "ruled") if not label_col else F.col("label"))
             .withColumns({"segments": parts, "template": F.lit(""), "salt": F.pmod(F.xxhash64("id", "path"), F.lit(SALTS)).cast("int")}))
    pages = _templates(cut_lineage(pages))
    counts = pages.groupBy("host", "template").agg(F.count("*").alias("n"), F.count("label").alias("known"), F.count_if(F.col("label") == "block").alias("bad"))
    usual = F.lit(1.0)
    if label_col:
        hosts = counts.groupBy("host").agg((F.sum("known") / F.sum("n")).alias("usual"))
        counts, usual = counts.where("known > 0").join(hosts, "host"), F.col("usual")
    known = counts.where("known > 0").select("host", "template", ((F.col("bad") + 1) / (F.col("known") + 2)).alias("purity"),
                                             (F.col("known") >= FAIR * usual * F.col("n")).alias("fair"))
    judged = pages.join(_for_each_salt(known), ["host", "template", "salt"], "left").withColumn("purity", F.coalesce("purity", F.lit(0.5)))
    learnt = F.when((F.col("purity") >= PURITY) & F.col("fair"), "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "template", "purity")


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every stored page."""
    return judge_urls(load(spark, folder, "pages"))
