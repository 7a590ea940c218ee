from __future__ import annotations

import random
import re

from rillwork.llm.url_filter import classify_urls
from tests.comparing import assert_rows_equal
from tests.llm.corpora import table

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"

# Synthetic URLs, many of them deliberately malformed.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "://",
        "a.com/x",
        "http://",
        "http://A.COM",
        "http://a.com?q=/a/",
        "http://a.com#/a",
    ),
    "x://a.com/a?b://c",
    *(
        "http://xa.com/",
        "http://.a.com/",
        "http://a.com./",
        "http://a.com:80/",
        "http://É.com/é\n",
        "http://a..com/A",
    ),
    "http://" + "b." * 300 + "com/" + "a" * 20_000,
]


def _expected(pages, rules, default):
    valid_rules = [
        (host.lower(), path or "", verdict)
        for host, path, verdict in rules
        if host and verdict
    ]
    for page_id, url in pages:
        url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (url_match[1].encode().lower().decode(), url_match[2])
            if url_match
            else ("", "")
        )
        matching_rules = [
            rule
            for rule in valid_rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        yield page_id, host, path, best and best[0] + best[1], (
            best[2] if best else default
        )


def test_longest_matching_rule_takes_precedence(session):
    rng = random.Random(0)

    def random_host(max_labels):
        labels = rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(0, max_labels))
        return ".".join([*labels, rng.choice(["com", "co", "net"])])

    def random_path(max_length):
        return "/" + "".join(rng.choices("ab/é~!", k=rng.randint(0, max_length)))

    rules = [
        (random_host(2), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    rules += [
        ("A.COM", None, "block"),
        ("a.com", "", "allow"),
        (None, "/", "block"),
        ("com", "/a", None),
        rules[0],
    ]
    urls = (
        [f"https://{random_host(3)}{random_path(6)}" for _ in range(600)]
        + ["http://a.b.com/a"] * 300
        + EDGE_CASE_URLS
    )
    pages = [*enumerate(urls), (0, urls[0]), (0, urls[1]), (None, urls[2])]
    actual = classify_urls(
        table(session, pages, PAGES), table(session, rules, RULES), default="block"
    )
    assert_rows_equal(actual, _expected(pages, rules, "block"))


def test_handles_empty_rules_or_pages(session):
    pages = list(enumerate(EDGE_CASE_URLS))
    rules = [("com", "/", "block")]
    assert_rows_equal(
        classify_urls(table(session, pages, PAGES), table(session, [], RULES)),
        _expected(pages, [], "allow"),
    )
    assert (
        classify_urls(table(session, [], PAGES), table(session, rules, RULES)).collect()
        == []
    )
