"""Judge URLs by fixed rules and, where no rule fits, by the template that their path follows.

Templates form a tree for each host.  Going down the path, a segment that is
common under its branch stays as it is and all others become a wildcard, so
``/en/35546`` and ``/en/120`` both follow ``/en/*``.  A branch that fewer than
``COMMON_URLS`` URLs follow further down isn't split, however deep it is.
Labels tell good pages from bad ones, for instance by their text; without any,
the URLs that a rule decides serve as labels.  Branches whose shares of good
labels can't be told apart are merged: first with their host, those that differ
from it with one another.  What is left is judged by its own share, drawn
towards its host's, as the host's is towards the overall one.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repforge.llm.line_dedup import LOWER, UPPER
from repforge.llm.storage import stage

#: Levels after which the rows are written, so that plans stay short on deep paths.
STAGED_LEVELS = 4
#: A segment is common with at least this share of its branch and this many URLs.
COMMON_SHARE = 0.02
COMMON_URLS = 20
#: Labels that the next wider share counts for.
PRIOR_URLS = 10.0
#: Standard errors within which two shares of good labels count as similar.
SIMILAR = 2.0
#: Templates with a lower share of good labels are rejected.
PURE_FROM = 0.35


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty for null and texts without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for null and texts without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, bool]) -> Column:
    """The longest rule (``host/path``) that fits: same host or a subdomain, and the path starts alike."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        same = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(same & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _branches(urls: DataFrame, segment: Column) -> DataFrame:
    """``host, template, _common``: branches to split at this level, each with its common segments (50 at most)."""
    here = urls.select("host", "template", segment.alias("segment")).where("segment is not null")
    totals = here.groupBy("host", "template").agg(F.count("*").alias("total")).where(F.col("total") >= COMMON_URLS)
    counts = here.groupBy("host", "template", "segment").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON_URLS)
    common = F.when(F.col("n") >= COMMON_SHARE * F.col("total"), F.col("segment"))
    return totals.join(counts, ["host", "template"], "left").groupBy("host", "template").agg(
        F.collect_list(common).alias("_common"))


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``host`` and ``path``; takes one pass for each level that a branch is split at."""
    urls = urls.withColumns({"template": F.lit(""), "_segments": F.split(F.ltrim(F.col("path"), F.lit("/")), "/")})
    for level in count():
        segment = F.get("_segments", F.lit(level))
        branches = stage(_branches(urls, segment), "url_branches")
        if branches.isEmpty():
            return urls.drop("_segments")
        part = F.when(F.array_contains("_common", segment), segment).otherwise("*")
        step = F.when(F.col("_common").isNull() | segment.isNull(), "").otherwise(F.concat(F.lit("/"), part))
        urls = urls.join(branches, ["host", "template"], "left")
        urls = urls.withColumn("template", F.concat("template", step)).drop("_common")
        if (level + 1) % STAGED_LEVELS == 0:
            urls = stage(urls, "url_templates")


def template_purity(labelled: DataFrame) -> DataFrame:
    """``host, template, purity`` of every template with labels; a null template stands for its whole host.

    ``labelled`` has ``host``, ``template`` and ``good`` (boolean).  A row
    with null host and template has the share of all labels.
    """
    counts = labelled.groupBy("host", "template").agg(F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good"))
    counts = stage(counts, "url_labels")
    overall = counts.agg(F.sum("good").alias("g"), F.sum("n").alias("n")).first()
    prior = ((overall["g"] or 0) + 1) / ((overall["n"] or 0) + 1)
    drawn = lambda good, n, to: (good + PRIOR_URLS * to) / (n + PRIOR_URLS)
    hosts = counts.groupBy("host").agg(drawn(F.sum("good"), F.sum("n"), F.lit(prior)).alias("of_host"))
    spread = F.sqrt(F.col("of_host") * (1 - F.col("of_host")))
    shares = counts.join(hosts, "host").withColumn("share", F.col("good") / F.col("n"))
    like_host = F.abs(F.col("share") - F.col("of_host")) <= SIMILAR * spread / F.sqrt("n")
    # In order of their shares, a branch joins the one before unless the two are apart.
    by_share = Window.partitionBy("host").orderBy("share", "template")
    before = lambda c: F.lag(c).over(by_share)
    apart = F.col("share") - before("share") > SIMILAR * spread * F.sqrt(1 / F.col("n") + 1 / before("n"))
    merged = shares.where(~like_host).withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    merged = merged.withColumn("merged", F.sum("apart").over(by_share))
    together = lambda c: F.sum(c).over(Window.partitionBy("host", "merged"))
    rows = [
        shares.where(like_host).select("host", "template", F.col("of_host").alias("purity")),
        merged.select("host", "template", drawn(together("good"), together("n"), F.col("of_host"))),
        hosts.select("host", F.lit(None).cast("string"), "of_host"),
        labelled.sparkSession.createDataFrame([(None, None, prior)], "host string, template string, purity double"),
    ]
    return reduce(DataFrame.union, rows)


def judge_urls(pages: DataFrame, rules: dict[str, bool], url_col: str = "url", label_col: str | None = None) -> DataFrame:
    """``pages`` with ``host, path, rule, template, purity, verdict`` of every URL.

    ``rules`` map ``host/path`` to whether it is allowed; the verdict is that
    of the longest fitting rule, else ``allow`` where the URL's template has
    enough good labels and ``block`` where not.  ``label_col`` names a boolean
    column that is true for good pages and null where nothing is known; without
    it the verdicts of the rules are the labels.  A template without labels
    is judged by its host, a host without labels by all of them.  Null and
    broken URLs have an empty host and path.  Repeated rows stay.  Columns of
    ``pages`` with the names of new ones are replaced.
    """
    url = F.col(f"`{url_col}`")
    parsed = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    parsed = path_templates(parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    allowed = F.col("rule").isin([rule for rule, good in rules.items() if good])
    label = allowed if label_col is None else F.col(f"`{label_col}`")
    labelled = parsed.select("host", "template", label.alias("good")).where("good is not null")
    purity = stage(template_purity(labelled), "url_purity")
    overall = purity.where("host is null").first()["purity"]
    own = purity.where("template is not null").withColumnRenamed("purity", "_own")
    of_host = purity.where("host is not null and template is null").select("host", F.col("purity").alias("_host"))
    judged = parsed.join(own, ["host", "template"], "left").join(of_host, "host", "left")
    judged = judged.withColumn("purity", F.coalesce("_own", "_host", F.lit(overall))).drop("_own", "_host")
    good = F.when(F.col("rule").isNotNull(), allowed).otherwise(F.col("purity") >= PURE_FROM)
    return judged.withColumn("verdict", F.when(good, "allow").otherwise("block"))
