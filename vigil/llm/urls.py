"""URLs allowed or blocked by rules and, beyond them, by templates of paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored

#: Host, path prefix and verdict. A rule holds for the host and its subdomains; the longest wins.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
PRIOR_ROWS = 4.0
#: A segment with more values than this under its parent is variable.
MANY = 50
#: Stands for all hosts together; no host holds a slash.
EVERYWHERE = "/"


def located(urls: DataFrame) -> DataFrame:
    """Add host and path; both are empty for a null url or one without ://."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return urls.withColumn("host", F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).withColumn("path", part(2))


def ruled(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits host and path, as (rule, verdict); else null."""
    choice = []
    for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        choice.append(F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*choice)


def branches(pages: DataFrame) -> DataFrame:
    """(host, parts, branch, n, bad) of every different path: its branch in the host's tree and its labels.

    Segments with digits are * in parts. From the root on, a segment is * in the
    branch too if it has more than ``MANY`` values under the branch before it.
    n counts the pages that a rule decides, bad the blocked ones among them.
    """
    labels = F.count("by").alias("n"), F.count_if(F.col("by.verdict") == "block").alias("bad")
    tree = stored(pages.groupBy("host", "parts").agg(*labels).withColumn("branch", F.col("parts")))
    # below the level that more than MANY paths of some host reach, no segment can have so many values
    deeper = F.sum("count").over(Window.partitionBy("host").orderBy(F.desc("depth")))
    depths = tree.groupBy("host", F.size("parts").alias("depth")).count().withColumn("reach", deeper)
    for k in range(depths.where(F.col("reach") > MANY).agg(F.max("depth")).first()[0] or 0):
        above = F.slice("branch", 1, k).alias("above")
        values = tree.where(F.size("branch") > k).select("host", above, F.get("branch", F.lit(k)).alias("value")).distinct()
        crowded = values.groupBy("host", "above").count().where(F.col("count") > MANY)
        tree = tree.withColumn("above", above).join(crowded, ["host", "above"], "left")
        wild = F.transform("branch", lambda p, i: F.when(i == k, "*").otherwise(p))
        tree = stored(tree.withColumn("branch", F.when(F.col("count").isNotNull(), wild).otherwise(F.col("branch"))).drop("above", "count"))
    return tree


def prefixes(rows: DataFrame) -> DataFrame:
    """Each row once for every length k of its branch's beginnings, as node."""
    return rows.withColumn("k", F.explode(F.sequence(F.lit(0), F.size("branch")))).withColumn("node", F.slice("branch", 1, F.col("k")))


def templates(tree: DataFrame) -> DataFrame:
    """(host, parts, template, purity) of every path; purity is null where no label bears on it.

    There is one tree for each host and one for all hosts together. In each, a
    branch merges with its siblings into their parent unless its share of blocked
    pages lies more than two standard errors from the parent's. What stays is a
    template for its path and all below; the longest holds. A path takes its
    template from the tree that has labels for more of its segments, its host's
    if both have as many. Of all hosts together, only labels with a segment in
    common count. Purity is smoothed by the share of all pages.
    """
    everywhere = F.lit(EVERYWHERE)
    labelled = tree.where("n > 0")
    both = labelled.select(F.explode(F.array("host", everywhere)).alias("scope"), "branch", "n", "bad")
    nodes = stored(prefixes(both.groupBy("scope", "branch").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))).groupBy("scope", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    parents = nodes.select("scope", F.col("node").alias("parent"), (F.col("bad") / F.col("n")).alias("share"))
    error = 2 * F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("n"))
    apart = F.coalesce(F.abs(F.col("bad") / F.col("n") - F.col("share")) > error, F.lit(True))
    parent = F.when(F.size("node") > 0, F.slice("node", 1, F.greatest(F.size("node") - 1, F.lit(0))))
    marked = nodes.withColumn("parent", parent).join(parents, ["scope", "parent"], "left").select("scope", "node", apart.alias("apart"))

    paths = tree.groupBy("host", "branch").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    met = prefixes(paths).withColumn("scope", F.explode(F.array("host", everywhere))).join(marked, ["scope", "node"])
    own = F.col("scope") != everywhere
    longest = lambda fits, name: F.max(F.when(fits, F.col("k"))).alias(name)
    found = met.groupBy("host", "branch", "n", "bad").agg(
        longest(own, "own_known"), longest(own & F.col("apart"), "own"), longest(~own, "all_known"), longest(~own & F.col("apart"), "all")
    )
    found = stored(found)
    part = lambda scope, k: F.struct(scope.alias("scope"), F.slice("branch", 1, F.col(k)).alias("node"))
    merged = found.where("n > 0").select(F.explode(F.array(part(F.col("host"), "own"), part(everywhere, "all"))).alias("at"), "n", "bad")
    merged = merged.groupBy("at.scope", "at.node").agg(F.sum("n").alias("own_n"), F.sum("bad").alias("own_bad"))
    prior = nodes.where((F.col("scope") == everywhere) & (F.size("node") == 0)).select((F.col("bad") / F.col("n")).alias("prior"))
    # a parent that all its branches have left stands for all of them
    n, bad = F.coalesce("own_n", "n"), F.coalesce("own_bad", "bad")
    purity = (bad + PRIOR_ROWS * F.col("prior")) / (n + PRIOR_ROWS)
    judged = nodes.join(merged, ["scope", "node"], "left").crossJoin(F.broadcast(prior)).select("scope", "node", purity.alias("purity"))

    nearest = F.when(F.col("all_known") > F.coalesce("own_known", F.lit(0)), part(everywhere, "all")).when(F.col("own").isNotNull(), part(F.col("host"), "own"))
    chosen = found.select("host", "branch", nearest.alias("at")).select("host", "branch", "at.scope", "at.node").join(judged, ["scope", "node"])
    template = F.concat(F.lit("/"), F.array_join(F.coalesce("node", "branch"), "/"))
    return tree.select("host", "parts", "branch").join(chosen, ["host", "branch"], "left").select("host", "parts", template.alias("template"), "purity")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) of every page.

    Pages that a rule decides are the labelled ones. Any other page is blocked if
    over half of its template is, and allowed if no labelled page is like it.
    """
    pages = located(pages.select("page_id", "url")).withColumn("by", ruled(rules))
    parts = F.filter(F.split("path", "/"), lambda p: p != "")
    pages = pages.withColumn("parts", F.transform(parts, lambda p: F.when(p.rlike("[0-9]"), "*").otherwise(p)))
    verdict = F.coalesce("by.verdict", F.when(F.col("purity") > 0.5, "block").otherwise("allow"))
    found = pages.join(templates(branches(pages)), ["host", "parts"])
    return found.select("page_id", "host", "path", "by.rule", verdict.alias("verdict"), "template", "purity")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"))
