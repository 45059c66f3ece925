"""Test URL rule matching against brute force, including hash collisions."""

import random

import pytest

from tests.llm.corpus import to_sorted_tuples
from tillbook.llm import jobs
from tillbook.llm.url_filter import apply_url_rules, write_url_rules

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, folder, rules, urls, **write_options):
    write_url_rules(
        spark.createDataFrame(rules, RULES_SCHEMA), str(folder), **write_options
    )
    pages_df = spark.createDataFrame(
        [(url, 7, 7) for url in urls], "url string, host int, rule int"
    )
    return apply_url_rules(pages_df, str(folder)).select(
        "url", "host", "path", "rule", "verdict"
    )


def test_example_urls_match_expected_rules(spark, tmp_path):
    long_host = "a." * 50_000 + "net"
    expected = [
        (
            "http://WWW.Example.NET/en/1?x#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("a://É.org/fr/b://net/\n", "É.org", "/fr/b://net/\n", "org/fr/", "allow"),
        (f"://{long_host}/", long_host, "/", "net/", "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(
        spark, tmp_path, jobs.URL_RULES, [row[0] for row in expected]
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_selects_longest_matching_rule(spark, tmp_path, digest_bits):
    rng = random.Random(2)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "ü"], k=rng.randint(1, 4)))
        return host, "/".join(["", *rng.choices(["x", "xy", "😀"], k=rng.randrange(4))])

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(400)):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        verdict = (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "allow")
        )
        expected.append((f"http://{host}{path}", host, path, *verdict))
    urls = [row[0] for row in expected]
    result_df = run_url_filter(
        spark, tmp_path, rules, urls, entries_per_file=20, digest_bits=digest_bits
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_ignores_invalid_rules_and_handles_empty_input(spark, tmp_path):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
    ]
    unmatched_df = run_url_filter(spark, tmp_path / "a", rules, ["x://a/", None])
    assert to_sorted_tuples(unmatched_df, "verdict") == [("allow",)] * 2
    host_match_df = run_url_filter(
        spark, tmp_path / "b", [("A", None, "block")], ["x://a"]
    )
    assert host_match_df.first().verdict == "block"
    assert run_url_filter(spark, tmp_path / "c", jobs.URL_RULES, []).collect() == []
