import re

from pyspark.sql import functions as F

from tests.llm.corpus import assert_rows_equal, read_rows
from tillstar.llm.bloom import cascade_contains, build_cascade, digest
from tillstar.llm.queries import URL_RULES, url_verdicts
from tillstar.llm.url_filter import BLOCKED_WORDS, filter_urls


def expected_verdict(url, rules):
    url_without_scheme = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", url_without_scheme).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith("." + domain)) and path.startswith(prefix)
    ]
    keyword_verdict = (
        "block" if set(re.split("[-.0-9]", host)) & set(BLOCKED_WORDS) else "allow"
    )
    _, verdict, rule = max(matching_rules, default=(0, keyword_verdict, None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force(spark, any_corpus):
    expected = [
        (page_id, *expected_verdict(url, URL_RULES))
        for page_id, url in read_rows(any_corpus, "pages", "page_id", "url")
    ]
    schema = "page_id bigint, host string, path string, rule string, verdict string"
    assert_rows_equal(url_verdicts(spark, any_corpus), schema, expected)


def test_large_rule_list_is_applied_in_multiple_passes_and_invalid_rules_never_match(
    spark,
):
    rules = [
        (
            ("allow", "block")[n % 2],
            f"site{n % 150}.example",
            ("", "/a", "/a/b")[n % 7 % 3],
        )
        for n in range(400)
    ]
    rules += [("allow", "tie.example", "/"), ("block", "tie.example", "/")]
    invalid_rules = [
        (None, "example", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "exam", "ple"),
    ]
    urls = [
        f"http://www.site{n}.example{path}"
        for n in range(200)
        for path in ("", "/ab", "/a/bc")
    ]
    urls += [None, "http://tie.example/"]
    pages_df = spark.createDataFrame([[url] for url in urls], "url string").coalesce(2)
    rules_df = spark.createDataFrame(
        rules + invalid_rules, "verdict string, host string, path string"
    ).coalesce(2)
    schema = "url string, host string, path string, rule string, verdict string"
    assert_rows_equal(
        filter_urls(pages_df, rules_df, filter_bytes=700),
        schema,
        [(url, *expected_verdict(url, rules)) for url in urls],
    )


def test_bloom_cascade_is_exact_with_undersized_filters(spark):
    universe_df = spark.range(0, 4000, 1, 2).withColumn(
        "digest", digest(F.col("id").cast("string"))
    )
    levels = build_cascade(
        universe_df.filter("id % 20 = 0"), universe_df, 4000, max_bytes=104
    )
    membership_df = universe_df.select(
        "id", cascade_contains(levels, F.array("digest"))[0].alias("listed")
    )
    assert (
        len(levels) >= 3 and membership_df.filter("listed != (id % 20 = 0)").isEmpty()
    )
