"""Tests for URL filtering and rule mining. All sites are fictional."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from plenaria.llm import queries
from plenaria.llm.url_filter import apply_site_rules, filter_urls, mine_rules
from tests.llm.support import COLLIDING_COLUMN_NAMES, load_sample_rows
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_data_dir,
    settings,
    collect_sorted,
)

LABELLED_URL_SCHEMA = "url STRING, verdict STRING"


def pages(spark, urls):
    df = spark.createDataFrame(
        list(enumerate(urls)), "page_id BIGINT, url STRING"
    ).coalesce(2)
    colliding_columns = [
        *COLLIDING_COLUMN_NAMES,
        "host",
        "rule",
        "verdict",
        "tokens",
        "best",
    ]
    return df.withColumns(dict.fromkeys(colliding_columns, lit("extra")))


def compute_expected_verdict(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + tail
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=(None, None)),
    )


def test_site_rules_handle_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "://org/",
            "http://org",
            "http://a.org?x=/es/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/1",
            "http://example.org/ES/",
            "http://notexample.org/es/",
        ),
        *(
            "http://example.org/en/1",
            "http://example.org/en/2#/en/1",
            "http://É.com/de/\nx",
        ),
        *(
            "http://a.com:80/de/",
            "http://me@a.com/fr/?q",
            "x?to=http://a.com/de/://b.org/",
        ),
    ]
    classified_df = apply_site_rules(pages(spark, urls), queries.SITE_RULES)
    actual = collect_sorted(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [
        (page_id, *compute_expected_verdict(url)) for page_id, url in enumerate(urls)
    ]
    assert actual[7][1:] == ("www.example.org", "/es/1", "example.org/es/", "block")


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample("abcdef", 3)) for _ in range(300)]
    is_blocked = [
        {"a", "b"} <= set(basket) or rng.random() < 0.05 for basket in baskets
    ]
    verdicts = ["block" if blocked else "allow" for blocked in is_blocked]
    labelled = [
        (f"x:///{'/'.join(b)}#{n}", v)
        for n, (b, v) in enumerate(zip(baskets, verdicts))
    ]
    itemset_counts, rule_counts = Counter(), Counter()
    for basket, verdict in zip(baskets, verdicts):
        for size in (1, 2, 3):
            for tokens in itertools.combinations(
                [f"path:{token}" for token in basket], size
            ):
                itemset_counts[tokens] += 1
                rule_counts[tokens, verdict] += 1
    candidates = [
        (t, v, n / itemset_counts[t])
        for (t, v), n in rule_counts.items()
        if n >= max(12, 0.9 * itemset_counts[t])
    ]
    expected = [
        (" ".join(tokens), verdict, rule_counts[tokens, verdict], confidence)
        for tokens, verdict, confidence in candidates
        if not any(
            set(t) < set(tokens) and v == verdict and c >= confidence
            for t, v, c in candidates
        )
    ]
    noise = [(None, "block"), ("x:///a", None), *labelled[:50]]
    with settings(spark, LARGE_SCALE_CONF):
        rules_df = mine_rules(
            spark.createDataFrame(labelled + noise, LABELLED_URL_SCHEMA), 0.04, 1, 0.9
        )
    assert_same_rows(
        [(" ".join(rule[0]), *rule[1:4]) for rule in rules_df.collect()], expected
    )
    assert ("path:a path:b", "block") in [rule[:2] for rule in expected]


def test_frequent_tokens_do_not_displace_rare_high_confidence_token(spark):
    query_string = "a&b&c&d&e&f&g&h&i"
    labelled = [
        (f"http://{'casino' if n < 20 else 'site'}.test/?{query_string}#{n}", verdict)
        for n, verdict in enumerate(["block"] * 400 + ["allow"] * 100)
    ]
    labelled += [(f"http://site.test/#{n}", "allow") for n in range(500)]
    classified_df = filter_urls(
        pages(spark, ["http://casino.test/new"]),
        [],
        spark.createDataFrame(labelled, LABELLED_URL_SCHEMA),
    )
    assert collect_sorted(classified_df, "verdict", "mined_rule") == [
        ("block", "host:casino")
    ]


@pytest.mark.parametrize("seed", [0, 1])
def test_mined_rules_for_long_urls_match_brute_force(spark, seed):
    rng = random.Random(seed)
    labelled = []
    itemset_counts = Counter()
    rule_counts = Counter()
    for n in range(150):
        # "a" and "x" always occur together, as do "b" and "y".
        basket = sorted("".join(rng.sample(["ax", "by", *"cdefghijkl"], 9)))
        is_blocked = {"a", "b", "c"} <= set(basket) or rng.random() < 0.15
        verdict = "block" if is_blocked else "allow"
        labelled.append((f"x:///{'/'.join(basket)}#{n}", verdict))
        for size in range(1, len(basket) + 1):
            for tokens in itertools.combinations(
                [f"path:{token}" for token in basket], size
            ):
                itemset_counts[frozenset(tokens)] += 1
                rule_counts[frozenset(tokens), verdict] += 1
    candidates = [
        (t, v, n / itemset_counts[t])
        for (t, v), n in rule_counts.items()
        if n >= 5 and n / itemset_counts[t] >= 0.7
    ]
    expected = [
        (" ".join(sorted(tokens)), verdict, rule_counts[tokens, verdict], confidence)
        for tokens, verdict, confidence in candidates
        if not any(
            t < tokens and v == verdict and c >= confidence for t, v, c in candidates
        )
    ]
    rules_df = mine_rules(
        spark.createDataFrame(labelled, LABELLED_URL_SCHEMA), min_confidence=0.7
    )
    assert_same_rows(
        [(" ".join(rule[0]), *rule[1:4]) for rule in rules_df.collect()], expected
    )
    assert {rule[1] for rule in expected} == {"allow", "block"}


def test_mines_rule_with_many_tokens(spark):
    letters = "abcdefghij"
    labelled = [(f"x:///{'/'.join(letters)}#{n}", "block") for n in range(5)]
    labelled += [
        (f"x:///{'/'.join(letters.replace(omitted, ''))}", "allow")
        for omitted in letters
    ]
    (rule,) = mine_rules(spark.createDataFrame(labelled, LABELLED_URL_SCHEMA)).collect()
    assert rule[:4] == ([f"path:{letter}" for letter in letters], "block", 5, 1.0)


def test_site_rules_take_precedence_and_mining_scales_to_long_templates(spark):
    template = "/".join(
        "".join(letters) for letters in itertools.product("qrstuvw", repeat=2)
    )
    labelled = [(f"http://s{n}.test/{template}", "block") for n in range(20)]
    labelled += [(f"http://s{n}.test/news", "allow") for n in range(20)]
    urls = [f"http://{host}/{template}" for host in ("new.test", "new.test", "a.org")]
    urls += ["http://b.test/", None]
    classified_df = filter_urls(
        pages(spark, urls),
        queries.SITE_RULES,
        spark.createDataFrame(labelled, LABELLED_URL_SCHEMA),
    )
    assert collect_sorted(classified_df, "page_id", "rule", "verdict", "tokens") == [
        (0, None, "block", "extra"),
        (1, None, "block", "extra"),
        (2, "org/", "allow", "extra"),
        (3, None, "allow", "extra"),
        (4, None, "allow", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), queries.SITE_RULES).count() == 0


def test_classify_page_urls_on_sample_data(spark):
    rows = queries.classify_page_urls(spark, get_data_dir("sf0.01")).collect()
    rows_by_page_id = {row.page_id: row for row in rows}
    for page_id, url, _ in load_sample_rows("pages", "sf0.01"):
        *expected_fields, verdict = compute_expected_verdict(url)
        assert list(rows_by_page_id[page_id][1:4]) == expected_fields
        assert rows_by_page_id[page_id].verdict in (
            [verdict] if verdict else ["allow", "block"]
        )
    assert any(
        row.mined_rule and row.verdict == "block" for row in rows_by_page_id.values()
    )
