"""Allow or block web addresses by rules, and by path templates learned from what the rules decide.

Addresses that a rule fits get its verdict and serve as labels.  The others are
judged by their host's tree of path templates.  Its branches are the path
segments that many addresses of the branch above share; all other segments,
such as numbers and titles, become a wildcard.  Branches whose share of blocked
addresses does not differ from that of their neighbours beyond chance are judged
together.  A template is blocked if most labelled addresses around it are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.llm.common import stored

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
#: Segments behind this many are one open end of a template.
MAX_DEPTH = 12
#: Chi-square of one degree of freedom that chance exceeds in 5 % of all cases.
CHANCE = 3.84
_UPPER = "".join(map(chr, range(65, 91)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _UPPER.lower()), path


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the rules (``host/path``) that fits: the host or a domain above it, and the path's start.

    Of equally long rules the first in the mapping wins; null if none fits.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Add ``template``: the host and, for each path segment, its name or a wildcard."""
    path = F.regexp_replace("path", "^/+|/+$", "")
    # A segment that is a bare star is written as URLs escape it.
    steps = F.transform(F.split(path, "/+"), lambda s: F.when(s == WILDCARD, "%2A").otherwise(s))
    open_end = F.slice(steps, 1, MAX_DEPTH)
    current = pages.withColumn("template", F.col("host")).withColumn("steps", F.when(path != "", open_end))
    for depth in range(MAX_DEPTH):
        current = stored(current.withColumn("step", F.get("steps", F.lit(depth))), "url-templates")
        branches = current.where(F.col("step").isNotNull()).groupBy("template", "step").agg(F.count("*").alias("n"))
        above = branches.groupBy("template").agg(F.sum("n").alias("all"))
        if above.where(F.col("all") >= min_pages).isEmpty():
            break
        shared = branches.where(F.col("n") >= min_pages).join(above, "template")
        shared = shared.where(F.col("n") >= min_share * F.col("all")).select("template", "step", F.lit(True).alias("shared"))
        name = F.when(F.col("shared"), F.col("step")).otherwise(WILDCARD)
        current = current.join(shared, ["template", "step"], "left").withColumn(
            "template", F.when(F.col("step").isNull(), F.col("template")).otherwise(F.concat_ws("/", "template", name))
        ).drop("shared", "step")
    return current.drop("steps", "step")


def _purity(templates: DataFrame, prior_pages: float) -> DataFrame:
    """template, purity: the smoothed share of blocked addresses among the labelled ones.

    ``templates`` has template, labelled and blocked.  Every branch starts from the
    purity of the branch above, which counts as much as ``prior_pages`` addresses; a
    host starts from the share among all.
    """
    names = F.split("template", "/")
    branches = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, 1, i), "/"))
    paths = templates.select("*", F.posexplode(branches).alias("depth", "branch"))
    paths = paths.withColumn("above", F.when(F.col("depth") > 0, F.regexp_replace("branch", "/[^/]*$", "")))
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    own = paths.groupBy("branch", "above").agg(*sums)
    family = own.where(F.col("above").isNotNull()).groupBy("above").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")
    )
    judged = own.join(family, "above", "left")
    # Do the branch and its neighbours differ by more than chance?
    n, k, all_n, all_k = (F.col(c) for c in ("labelled", "blocked", "all_labelled", "all_blocked"))
    share, others = F.try_divide(all_k, all_n), all_n - n
    gap = F.try_divide(k, n) - F.try_divide(all_k - k, others)
    spread = share * (1 - share) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), others))
    differs = F.pow(gap, 2) > CHANCE * spread
    alone = F.col("above").isNull() | F.coalesce(differs, F.lit(False))
    judged = stored(judged.select("branch", "above", "labelled", "blocked", alone.alias("alone")), "url-branches")
    merged = judged.where(~F.col("alone")).groupBy("above").agg(
        F.sum("labelled").alias("merged_labelled"), F.sum("blocked").alias("merged_blocked")
    )
    evidence = judged.join(merged, "above", "left").select(
        "branch",
        F.when(F.col("alone"), F.col("labelled")).otherwise(F.col("merged_labelled")).alias("labelled"),
        F.when(F.col("alone"), F.col("blocked")).otherwise(F.col("merged_blocked")).alias("blocked"),
    )
    total = templates.agg(F.try_divide(F.sum("blocked"), F.sum("labelled")).alias("share"))
    first = F.lit(total.first()[0] or 0.0)
    steps = F.array_sort(F.collect_list(F.struct("depth", "labelled", "blocked")))
    above_to_below = paths.select("template", "depth", "branch").join(evidence, "branch").groupBy("template").agg(steps.alias("steps"))
    purity = F.aggregate(
        "steps", first, lambda above, s: (s["blocked"] + prior_pages * above) / (s["labelled"] + prior_pages)
    )
    return above_to_below.select("template", purity.alias("purity"))


def judge_urls(
    table: DataFrame, url: str, rules: Mapping[str, str], min_pages: int = 10, min_share: float = 0.001,
    prior_pages: float = 5.0, block_from: float = 0.8,
) -> DataFrame:
    """Every row's verdict on its address.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  Where none fits, the address
    is blocked if its template's purity reaches ``block_from``.  A segment gets a branch
    of its own if it leads ``min_pages`` addresses and ``min_share`` of the branch above.

    Columns: ``page`` (the input's columns), host, path, rule, template, purity,
    verdict.  A null or malformed address has an empty host and path, which form a
    template of their own.  Repeated rows are judged alike and all kept.
    """
    host, path = host_and_path(F.col(url))
    rows = table.select(F.struct(*[table[c] for c in table.columns]).alias("page"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, verdict).otherwise(said)
    pages = stored(_with_templates(rows.withColumn("said", said), min_pages, min_share), "url-pages")
    counts = pages.groupBy("template").agg(F.count("said").alias("labelled"), F.count_if(F.col("said") == BLOCK).alias("blocked"))
    purity = stored(_purity(stored(counts, "url-counts"), prior_pages), "url-purity")
    learned = F.when(F.col("purity") >= block_from, BLOCK).otherwise(ALLOW)
    return pages.join(purity, "template", "left").select(
        "page", "host", "path", "rule", "template", "purity", F.coalesce("said", learned).alias("verdict")
    )
