"""Templates of URLs without a rule.  All URLs are made up."""

from lapsewise.llm import url_filter


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {urls[r["page_id"]]: r for r in url_filter.filter_urls(pages).collect()}


def test_rare_sections_do_not_share_the_verdict_of_blocked_ones(spark):
    rare = [f"https://big.net/{name}/x" for name in ("about", "contact", "help", "jobs", "press", "team", "terms", "shop", "news", "faq", "blog")]
    urls = [f"https://big.net/de/{i}" for i in range(3000)] + [f"https://big.net/es/{i}" for i in range(25)] + rare
    found = judged(spark, urls)
    assert all(found[u]["verdict"] == "allow" for u in rare)
    assert found["https://big.net/es/3"]["verdict"] == "block" and found["https://big.net/de/3"]["verdict"] == "allow"


def test_varied_segments_of_a_small_host_become_a_wildcard(spark):
    names = [a + b for a in "abcde" for b in "vwxyz"]
    found = judged(spark, [f"https://small.org/user/{name}" for name in names] + ["https://small.org/about"])
    assert {found[f"https://small.org/user/{name}"]["template"] for name in names} == {"small.org/user/*"}
    assert found["https://small.org/about"]["template"] == "small.org/about"
