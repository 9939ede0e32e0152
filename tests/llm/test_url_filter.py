"""Test the URL filter against a linear scan of all rules. All hosts are fictitious."""

import random
import re

import pytest
from pyspark.sql.functions import xxhash64

from tests.compare import collect_sorted_rows
from zoneflow.llm.url_filter import with_url_verdicts
from zoneflow.scratch import create_local_dataframe

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.test/x",
    "://",
    "http:///x",
    "http://A.TEST",
    "http://É.a.test/X",
    "http://a.test?q=/x#y",
    "http://xa.test/x",
    "http://user@a.test:80/x",
    "http://a.test./x",
    "x://b.test/x://a.test/y\n",
    f"http://{'a.' * 20_000}test/{'x' * 100_000}",
]


def expected_url_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize(
    "options",
    [{}, {"digest": lambda rule: xxhash64(rule) % 3}, {"file_limit_bytes": 0}],
    ids=["digests", "colliding digests", "beyond the size limit"],
)
def test_longest_matching_rule_takes_precedence(spark, options):
    rng = random.Random(4)

    def make_host_and_path(label_limit, segment_limit):
        host_labels = [
            *rng.choices(["a", "b", "ab"], k=rng.randrange(label_limit)),
            rng.choice(["test", "x"]),
        ]
        return ".".join(host_labels), "".join(
            rng.choices(["/x", "/y", "/"], k=rng.randrange(segment_limit))
        )

    rules = [
        (*make_host_and_path(3, 3), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    urls = [
        *EDGE_CASE_URLS,
        *("https://{}{}?z".format(*make_host_and_path(4, 4)) for _ in range(300)),
    ]
    pages_df = create_local_dataframe(
        spark, [*enumerate(urls)] * 2, "page_id int, url string"
    ).selectExpr("*", "1 AS host", "2 AS _fits", "3 AS _key")
    rules_df = create_local_dataframe(
        spark, [*rules, (None, "/", "block"), ("x", None, None)], RULES_SCHEMA
    )
    result_df = with_url_verdicts(pages_df, rules_df, **options)
    assert collect_sorted_rows(
        result_df, "page_id", "host", "path", "rule", "verdict", "_fits", "_key"
    ) == [
        (page_id, *expected_url_verdict(url, rules), 2, 3)
        for page_id, url in enumerate(urls)
        for _ in range(2)
    ]


def test_uses_default_verdict_without_rules(spark):
    pages_df = create_local_dataframe(spark, [("http://a.test/",)], "url string")
    result_df = with_url_verdicts(
        pages_df, create_local_dataframe(spark, [], RULES_SCHEMA), default="block"
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [(None, "block")]


@pytest.mark.parametrize(
    "rule", [("a/b", "/", "block"), ("a", "b", "block"), ("a", "/", "deny")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="malformed"):
        with_url_verdicts(
            spark.sql("SELECT '' AS url"),
            create_local_dataframe(spark, [rule], RULES_SCHEMA),
        )
