from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from feedworks.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.support import row_multiset, configured, make_df


def judged(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return url, host, path, rule, verdict


def test_filter_urls_matches_brute_force(spark, native_only):
    rng = random.Random(1)

    def random_host():
        return ".".join(
            [
                *rng.choices(["a", "ab", "a-b", "É", ""], k=rng.randrange(4)),
                rng.choice(["net", "ne", "org"]),
            ]
        )

    def random_path():
        return "".join(
            rng.choices(["/a", "/ab", "/", "/😀", "/\n"], k=rng.randrange(4))
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    rules += [("deep.test", "/" + "x" * depth, "allow") for depth in range(0, 300, 2)]
    urls = [
        f"https://{random_host().replace('a', rng.choice('aA'))}{random_path()}{rng.choice(['', '?/a', '#/a'])}"
        for _ in range(700)
    ]
    urls += [f"http://deep.test/{'x' * depth}" for depth in range(0, 320, 7)] + [
        f"http://hot.net/{n}" for n in range(400)
    ]
    urls += [
        None,
        None,
        "",
        "net/a",
        "://",
        "x://a.net:80/a",
        "a?b://net/a://org/",
        "http://deep.test/" + "x" * 10**6,
    ]
    pages_df = make_df(spark, "url string", [(url,) for url in urls])
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["host", "winner", "key", "verdict"], F.lit("clash"))
    )
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "allow"),
        ("net", "/a/a/a/a", "maybe"),
        ("org", "/", None),
    ]

    result_df = filter_urls(
        conflicting_df,
        make_df(
            spark, RULE_SCHEMA, [*rules, *invalid_rules, ("HOT.net", None, "allow")]
        ),
        "block",
    )
    rules.append(("hot.net", "", "allow"))
    assert row_multiset(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == row_multiset(judged(url, rules) for url in urls)
    assert set(row_multiset(result_df, "winner", "key")) == {("clash", "clash")}


def test_uses_default_verdict_without_rules(spark):
    result_df = filter_urls(
        make_df(spark, "url string", [("http://a.net/",)]),
        make_df(spark, RULE_SCHEMA, []),
    )
    assert row_multiset(result_df, "rule", "verdict") == row_multiset([(None, "allow")])


def test_hot_and_null_urls_do_not_skew_partitions_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr("feedworks.llm.corpus.BROADCAST_BYTES", 0)
    url_expr = "CASE id % 3 WHEN 0 THEN 'http://hot.net/' WHEN 1 THEN 'http://cold.org/' || id END AS url"
    pages_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS `page.id`", url_expr
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = filter_urls(
            pages_df, make_df(spark, RULE_SCHEMA, [("net", "/", "block")])
        )
        hot_keys_df = result_df.withColumn("task", F.spark_partition_id()).filter(
            "host != 'cold.org'"
        )
        distribution = row_multiset(
            hot_keys_df.groupBy("host", "verdict").agg(
                F.count("*"), F.count_distinct("task")
            )
        )
    assert result_df.columns == ["page.id", "url", "host", "path", "rule", "verdict"]
    assert distribution == row_multiset(
        [("hot.net", "block", 20_000, 8), ("", "allow", 20_000, 8)]
    )
