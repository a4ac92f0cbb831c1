"""Judge URLs by listed rules, and the rest by templates learned from them.

Every host's paths form a tree. Segments that vary too much to mean something
become wildcards. The URLs that a rule decides are the labelled examples. Sibling
branches whose blocked shares do not differ beyond chance are merged and pool their
examples, level by level up to the host. A URL without a rule is blocked if the
smoothed share of blocked examples in its merged branch is high. Branches without
examples join their siblings if rules decide nearly all of those the same way, and
are allowed otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.llm.tables import read_table
from vibrascope.session import materialize

# (host, path, verdict); a rule also covers the host's subdomains.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# A segment name stays in the template if this share of its parent's URLs has it.
LEAST_SHARE = 0.02
# Sibling branches whose blocked shares are within this many standard errors are merged.
STANDARD_ERRORS = 2.0
# Allowed examples that every template is taken to have, so that only blocked ones can block it.
PRIOR = 4.0
# A branch without examples is merged with its siblings only if they agree and this share of all their URLs are examples.
KNOWN_SHARE = 0.8
BLOCK_FROM = 0.5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    known = F.coalesce(url, F.lit("")).contains("://")
    rest = F.when(known, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _templates(urls: DataFrame) -> DataFrame:
    """Add template: the URL's path with variable segments as ``*``."""
    urls = urls.withColumn("parts", F.split(F.regexp_replace("path", "^/", ""), "/")).withColumn("template", F.lit(""))
    # Numbers, names that are rare and names seen once are values, not structure.
    repeated = urls.select("host", F.posexplode("parts").alias("depth", "part")).where(~F.col("part").rlike("[0-9]")).groupBy(
        "host", "depth", "part").count().where("count > 1")
    deepest = repeated.agg(F.max("depth")).first()[0]
    levels = 0 if deepest is None else deepest + 1
    ended = []
    for depth in range(levels):
        urls = urls.withColumn("part", F.get("parts", F.lit(depth)))
        names = urls.groupBy("host", "template", "part").count()
        totals = names.groupBy("host", "template").agg(F.sum("count").alias("total"))
        named = names.join(totals, ["host", "template"]).where(
            (F.col("count") > 1) & (F.col("count") >= F.col("total") * LEAST_SHARE) & ~F.col("part").rlike("[0-9]")).select(
            "host", "template", "part", F.col("part").alias("name"))
        urls = materialize(urls.join(named, ["host", "template", "part"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))).drop("part", "name"))
        ended.append(urls.where(F.size("parts") == depth + 1))
        urls = urls.where(F.size("parts") > depth + 1)
    # No name is left below the deepest repeated one.
    urls = urls.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.size("parts") - levels)))
    for part in ended:
        urls = urls.unionByName(part)
    return urls.drop("parts")


def pool_siblings(branches: list[dict]) -> Iterator[dict]:
    """Pool the examples of sibling branches (name, urls, n examples, bad ones) that do not differ beyond chance.

    Yields name, the n and bad of its pool, and apart: whether the branch differs
    from a sibling. If not, it can be pooled further with what lies beside its parent.
    """
    pools = [(x["n"], x["bad"], [x["name"]]) for x in sorted(branches, key=lambda x: (x["bad"] / max(x["n"], 1), x["name"])) if x["n"]]

    def gap(i: int) -> float:
        """Difference of two neighbouring pools in standard errors."""
        (n, bad, _), (m, worse, _) = pools[i:i + 2]
        share = (bad + worse) / (n + m)
        return (worse / m - bad / n) / math.sqrt(share * (1 - share) * (1 / n + 1 / m)) if 0 < share < 1 else 0.0

    while len(pools) > 1 and gap(nearest := min(range(len(pools) - 1), key=gap)) <= STANDARD_ERRORS:
        pools[nearest:nearest + 2] = [tuple(a + b for a, b in zip(*pools[nearest:nearest + 2]))]
    for n, bad, names in pools:
        yield from ({"name": name, "n": n, "bad": bad, "apart": len(pools) > 1} for name in names)
    known = len(pools) == 1 and pools[0][0] >= KNOWN_SHARE * sum(x["urls"] for x in branches)
    n, bad = pools[0][:2] if known else (0, 0)
    yield from ({"name": x["name"], "n": n, "bad": bad, "apart": bool(pools) and not known} for x in branches if not x["n"])


def _blocked_shares(urls: DataFrame) -> DataFrame:
    """Smoothed share of blocked examples of every (host, template), 0 without any evidence."""
    counts = urls.groupBy("host", "template").agg(
        F.count("*").alias("urls"), F.count("blocked").alias("n"), F.coalesce(F.sum(F.col("blocked").cast("int")), F.lit(0)).alias("bad"))
    # Every branch that a template lies in, from the host down; the last, without a name, is where its paths end.
    parts = F.split("template", "/")
    branches = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.struct(
        F.array_join(F.slice(parts, 1, i), "/").alias("parent"), F.coalesce(F.concat(F.lit("/"), F.get(parts, i)), F.lit("")).alias("name")))
    lies_in = materialize(counts.select("*", F.posexplode(branches).alias("level", "branch")).select("*", "branch.*").drop("branch"))
    # A parent has few branches, as each name needs LEAST_SHARE of its URLs.
    families = lies_in.groupBy("host", "parent", "name").agg(*(F.sum(x).alias(x) for x in ("urls", "n", "bad"))).groupBy("host", "parent").agg(
        F.collect_list(F.struct("name", "urls", "n", "bad")).alias("branches"))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("host", pa.string()), ("parent", pa.string()), ("name", pa.string()), ("n", pa.int64()), ("bad", pa.int64()),
                            ("apart", pa.bool_())])
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"host": row["host"], "parent": row["parent"], **branch} for row in batch.to_pylist()
                                              for branch in pool_siblings(row["branches"])], schema)

    pooled = families.mapInArrow(pool, "host string, parent string, name string, n long, bad long, apart boolean")
    # What counts is the lowest branch that differs from its siblings, or else the whole host.
    rank = F.when(F.col("apart"), F.col("level")).otherwise(F.when(F.col("level") == 0, -1))
    return lies_in.select("host", "template", "level", "parent", "name").join(pooled, ["host", "parent", "name"]).groupBy("host", "template").agg(
        F.max_by(F.col("bad") / (F.col("n") + PRIOR), rank).alias("share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = PAGE_RULES) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (as host and path; null if none fits), verdict
    (allow or block), template and blocked_share (of the template's examples). A null
    url, or one without ``://``, has an empty host and path.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = materialize(urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    urls = _templates(urls)
    shares = _blocked_shares(urls.select("host", "template", (F.col("found.verdict") == "block").alias("blocked")))
    learned = F.when(F.col("share") >= BLOCK_FROM, "block").otherwise("allow")
    return urls.join(shares, ["host", "template"]).select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"), "template",
        F.col("share").alias("blocked_share"))


def url_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every URL of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"))
