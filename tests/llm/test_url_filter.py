"""Test URL allow/block lists and mined rules against brute force. All hosts are fictitious."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from carestrata.llm.queries import LISTED_URLS
from carestrata.llm.url_filter import ALLOW, BLOCK, classify_urls, mine_rules
from tests.helpers import sort_nulls_first, rows
from tests.llm.corpus import with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, verdict string"
URL_LIST_SCHEMA = "host string, path string, verdict string"


def generate_labelled_urls(rng: Random, count: int) -> list[tuple[str, str]]:
    """Generate URLs, labelling about 95% of ``free`` + ``pills`` URLs BLOCK and all others ALLOW."""
    urls = []
    for _ in range(count):
        host = rng.choice(["free", "daily", "city"])
        topic = rng.choice(["pills", "maps", "news"])
        is_blocked = (host, topic) == ("free", "pills") and rng.random() < 0.95
        urls.append(
            (
                f"https://{host}.test/{topic}/{rng.randrange(300)}",
                BLOCK if is_blocked else ALLOW,
            )
        )
    return urls


def expected_association_rules(urls, min_count: int, min_confidence: float) -> dict:
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in urls:
        host, path = url.removeprefix("https://").split("/", 1)
        tokens = {f"host:{word}" for word in host.split(".")}
        tokens |= {f"path:{word}" for word in re.findall(r"\w+", path)}
        for itemset in (
            s for size in (1, 2, 3) for s in combinations(sorted(tokens), size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    return {
        rule: pytest.approx((count / len(urls), count / itemset_counts[rule[0]]))
        for rule, count in rule_counts.items()
        if count >= min_count and count / itemset_counts[rule[0]] >= min_confidence
    }


def test_mined_rules_match_brute_force_and_block_held_out_urls(spark):
    labelled_urls = generate_labelled_urls(Random(0), 900)
    mined_rules_df = mine_rules(
        spark.createDataFrame(
            [*labelled_urls, ("https://a/", None)], LABELLED_URL_SCHEMA
        ),
        0.02,
    )
    actual = rows(mined_rules_df, "tokens", "verdict", "support", "confidence")
    assert {
        (tuple(row[0]), row[1]): row[2:] for row in actual
    } == expected_association_rules(labelled_urls, 18, 0.8)

    cases = {
        "http://FREE.test/cheap-pills": BLOCK,
        "http://free.test/maps": ALLOW,
        "http://city.test/pills": ALLOW,
        "http://pills.other/free": ALLOW,
        "http://free.test/pills/approved": ALLOW,
    }
    pages_df = spark.createDataFrame([(url,) for url in cases], "url string")
    url_list_df = spark.createDataFrame(
        [("free.test", "/pills/approved", ALLOW)], URL_LIST_SCHEMA
    )
    assert (
        dict(
            rows(classify_urls(pages_df, url_list_df, mined_rules_df), "url", "verdict")
        )
        == cases
    )


def test_mined_rules_match_brute_force_for_long_urls(spark):
    rng = Random(1)
    labelled_urls = generate_labelled_urls(Random(1), 300)
    for n in range(160):
        # These tokens are predictive only in pairs, and each pair needs both long and short URLs to reach min_count.
        colour = ["red", "blue"][n % 2]
        animal = ["fox", "owl"][n // 2 % 2]
        verdict = BLOCK if n % 2 == n // 2 % 2 else ALLOW
        filler = [f"{verdict}{k}" for k in rng.sample(range(16), 13)] if n < 100 else []
        labelled_urls.append(
            ("/".join(["https://deep.test", colour, animal, *filler]), verdict)
        )
    expected = expected_association_rules(labelled_urls, 30, 0.8)
    assert (("path:fox", "path:red"), BLOCK) in expected
    mined_rules_df = mine_rules(
        spark.createDataFrame(labelled_urls, LABELLED_URL_SCHEMA), min_count=30
    )
    actual = rows(mined_rules_df, "tokens", "verdict", "support", "confidence")
    assert len(actual) == len(expected)
    assert {(tuple(row[0]), row[1]): row[2:] for row in actual} == expected


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_url = "https://spam.test/" + "/".join(f"w{n}" for n in range(300))
    labelled_urls = [(long_url, BLOCK)] * 40 + [
        ("https://good.test/", ALLOW),
        (None, ALLOW),
    ] * 40
    mined_rules_df = mine_rules(
        spark.createDataFrame(labelled_urls, LABELLED_URL_SCHEMA)
    )
    pages_df = spark.createDataFrame([(long_url,)], "url string")
    classified_df = classify_urls(
        pages_df, spark.createDataFrame([], URL_LIST_SCHEMA), mined_rules_df
    )
    assert rows(classified_df, "verdict") == [(BLOCK,)]
    last_token_rule_df = mined_rules_df.where("tokens = array('path:w299')")
    assert rows(last_token_rule_df, "verdict", "support", "confidence") == [
        (BLOCK, pytest.approx(1 / 3), 1)
    ]


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://example.org?/es/": ("example.org", "", None, ALLOW),
        "x\n://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", BLOCK),
        "https://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        f"https://{'a.' * 50_000}com/fr/": (
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
    }
    cases |= dict.fromkeys([None, "", "example.org/es/", "://"], ("", "", None, ALLOW))
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(url, "theirs") for url in cases] * 2, LABELLED_URL_SCHEMA
        )
    )
    url_list_df = spark.createDataFrame(
        [*LISTED_URLS, *LISTED_URLS, (None, "/", BLOCK)], URL_LIST_SCHEMA
    )
    mined_rules_df = mine_rules(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    actual = rows(
        classify_urls(pages_df, url_list_df, mined_rules_df),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == sort_nulls_first(
        [(url, *expected) for url, expected in cases.items()] * 2
    )
    assert rows(classify_urls(pages_df.limit(0), url_list_df, mined_rules_df)) == []
