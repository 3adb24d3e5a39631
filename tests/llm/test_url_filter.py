import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import to_multiset, with_clashing_columns
from txrisk.llm import queries
from txrisk.llm.url_filter import Cascade, filter_urls

RULE_SCHEMA = "verdict string, host string, path string"
# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "http://É.net/fr/\nx?y",
    "http://" + "a." * 5000 + "net/fr/" + "p" * 50_000,
    *"""
    example.com/en/ :// http:// http://com/ http://example.com http://example.com?x=/en/ HTTP://WWW.Example.COM/en/a
    http://www.example.com/EN/a http://notexample.com/en/ http://a.www.example.com/en/ http://example.com:80/en/
    http://example.com./en/ http://.com/ http://a..net/es/#x http://a.net/es x?http://b.net/fr/://c.com/
    http://a.net/es/ http://a.net/es/
    """.split(),
]


def reference_verdict(url: str | None, rules, default: str = "allow") -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(h + p), h + p, v)
        for v, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matches, default=(0, None, default))[1:]


def make_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def test_cascade_is_exact_with_undersized_bloom_filters(spark):
    universe_df = spark.range(4000).select(F.col("id").cast("string").alias("key"))
    cascade = Cascade.build(
        universe_df.filter("int(key) % 20 = 0"), universe_df, bits_per_key=4
    )
    assert len(cascade.levels) > 2
    assert to_multiset(universe_df.filter(cascade.contains(F.col("key")))) == Counter(
        (str(n),) for n in range(0, 4000, 20)
    )


def test_multi_block_cascade_is_exact_and_enforces_max_bytes(spark):
    universe_df = spark.range(9000).select(F.col("id").cast("string").alias("key"))
    members_df = universe_df.filter("int(key) < 3000")
    assert to_multiset(
        universe_df.filter(
            Cascade.build(members_df, universe_df).contains(F.col("key"))
        )
    ) == to_multiset(members_df)
    with pytest.raises(ValueError, match="max_bytes"):
        Cascade.build(members_df, universe_df, max_bytes=100)


def test_classifies_edge_case_urls_without_join_or_shuffle(spark):
    pages_df = with_clashing_columns(make_pages_df(spark, EDGE_CASE_URLS))
    verdicts_df = filter_urls(
        pages_df, spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    )
    expected = Counter(
        (url, "key", *reference_verdict(url, queries.URL_RULES))
        for url in EDGE_CASE_URLS
    )
    assert (
        to_multiset(verdicts_df, "url", "key", "host", "path", "rule", "verdict")
        == expected
    )
    assert not re.search(
        "Join|Exchange|Python",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("sizing", [{"bits_per_key": 6}, {"max_bytes": 0}])
def test_random_rules_with_ties_and_nulls_match_brute_force(spark, sizing):
    rng = random.Random(0)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 3)))
        return host, "/".join(["", *rng.choices("xy", k=rng.randint(0, 2))])

    rules = [(rng.choice(["allow", "block"]), *make_host_and_path()) for _ in range(25)]
    rules += [("allow", "c.c.c", "/x"), ("block", "c.c.c", "/x")]
    urls = ["http://{}{}".format(*make_host_and_path()) for _ in range(400)]
    rules_df = spark.createDataFrame(
        [*rules, (None, "a", "/"), ("block", None, "/"), ("allow", "B", None)],
        RULE_SCHEMA,
    )
    verdicts_df = filter_urls(
        with_clashing_columns(make_pages_df(spark, urls + EDGE_CASE_URLS)),
        rules_df,
        default="block",
        **sizing,
    )
    expected = Counter(
        (url, *reference_verdict(url, [*rules, ("allow", "b", "")], "block"))
        for url in urls + EDGE_CASE_URLS
    )
    assert (
        to_multiset(verdicts_df, "url", "host", "path", "rule", "verdict") == expected
    )


def test_handles_empty_rules_and_empty_pages(spark):
    empty_rules_df, rules_df = (
        spark.createDataFrame(rows, RULE_SCHEMA) for rows in ([], queries.URL_RULES)
    )
    assert to_multiset(
        filter_urls(make_pages_df(spark, ["http://a.com/"]), empty_rules_df),
        "rule",
        "verdict",
    ) == {(None, "allow"): 1}
    assert filter_urls(make_pages_df(spark, []), rules_df).isEmpty()


def test_url_verdicts_query_matches_brute_force(spark, shop_data):
    pages = queries.read_corpus_table(spark, shop_data, "pages").collect()
    expected = Counter(
        (page.page_id, *reference_verdict(page.url, queries.URL_RULES))
        for page in pages
    )
    assert to_multiset(queries.url_verdicts(spark, shop_data)) == expected
