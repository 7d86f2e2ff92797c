"""Address verdicts: rules against a plain version, templates on a made-up site."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from threadsift.llm import queries, url_filter


def plain_rule(url, rules):
    """(host, path, rule) of an address."""
    _, found, rest = (url or "").partition("://")
    host = re.match("[^/?#]*", rest)[0] if found else ""
    path = re.match("[^?#]*", rest[len(host) :])[0] if found else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark, data_root):
    odd = [None, "", "no address", "http://", "HTTP://A.Example.ORG/en/1?x=/es/", "x://org", "x://org/", "x://notorg/a",
           "http://b.com?u=http://c.org/", "http://É.com/fr/#a", "http://example.org/en/12", "http://a.com/de/\n/x", "a://b://c/d"]
    urls = odd + [r["url"] for r in spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()]
    table = spark.createDataFrame([(u, "x", 1) for u in urls], "url string, host string, template int")
    judged = url_filter.judge_urls(table, "url", queries.URL_RULES).collect()
    got = [(r["page"]["url"] or "", r["host"], r["path"], r["rule"]) for r in judged]
    assert sorted(got, key=str) == sorted([(u or "", *plain_rule(u, queries.URL_RULES)) for u in urls], key=str)
    assert all(r["verdict"] == queries.URL_RULES[r["rule"]] for r in judged if r["rule"])
    assert url_filter.judge_urls(table.where(F.lit(False)), "url", {}).count() == 0


def test_templates_and_their_verdicts(spark):
    # Made-up shop: blocked ids lie under /deals, allowed ones under /news.
    urls = [f"http://shop.test/deals/{i}/offer" for i in range(60)] + [f"http://shop.test/news/{i}" for i in range(60)]
    urls += [f"http://shop.test/help/{i}" for i in range(3)] + ["http://spam.test/x/" + str(i) for i in range(40)] + ["http://new.test/"]
    rules = {f"shop.test/deals/{d}": "block" for d in range(1, 5)} | {f"shop.test/news/{d}": "allow" for d in range(1, 5)}
    rules |= {"spam.test/x/1": "block", "spam.test/x/2": "block"}
    judged = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url", rules).collect()
    templates = {r["template"]: r["verdict"] for r in judged if r["rule"] is None}
    assert templates == {
        "shop.test/deals/*/offer": "block", "shop.test/news/*": "allow", "shop.test/*/*": "allow",
        "spam.test/x/*": "block", "new.test": "allow",
    }


def test_query_keeps_every_page(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    judged = queries.page_url_verdicts(spark, f"{data_root}/sf0.01")
    assert judged.count() == pages.count()
    assert {r[0] for r in judged.select("verdict").distinct().collect()} <= {"allow", "block"}
