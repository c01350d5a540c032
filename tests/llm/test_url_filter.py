import random

from equipoise.llm.url_filter import apply_url_rules
from tests.llm import by_hand
from tests.llm.made_up import table, add_conflicting_columns
from tests.support import assert_same_rows

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, rows):
    return add_conflicting_columns(table(spark, rows, "page_id", "url"))


def test_nested_rules_and_edge_case_urls(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/en/1", "block"),
        ("a.example.org", None, "allow"),
    ]
    rules += [
        ("net", "/x", "allow"),
        ("net", "/x", "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    cases = {
        "https://WWW.Example.ORG/en/12?x=/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://a.example.org/en/1": (
            "a.example.org",
            "/en/1",
            "example.org/en/1",
            "block",
        ),
        "http://a.example.org#/en/1": ("a.example.org", "", "a.example.org", "allow"),
        "http://example.org?next=http://b.net/x": ("example.org", "", None, "review"),
        "ftp://É.net/x\ny": ("É.net", "/x\ny", "net/x", "block"),
        "http://"
        + "a." * 5000
        + "net/x": ("a." * 5000 + "net", "/x", "net/x", "block"),
        "http://me@b.net.:80/x": ("me@b.net.:80", "/x", None, "review"),
        "http://b.com/": ("b.com", "/", None, "review"),
        "example.org/en/1": ("", "", None, "review"),
        "": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    rules = spark.createDataFrame(rules, RULES_SCHEMA)
    rows = [*enumerate(cases), *enumerate(cases), (None, "")]
    assert_same_rows(
        apply_url_rules(make_pages_df(spark, rows), rules, "review"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )
    bare_hosts_df = apply_url_rules(
        make_pages_df(spark, [(1, "http://me@b.net.:80/x")]), rules, bare_hosts=True
    )
    assert_same_rows(bare_hosts_df, [(1, "b.net", "/x", "net/x", "block")])


def test_skewed_host_with_rules_exceeding_task_limit(spark, tight_limits):
    rng = random.Random(0)

    def generate_host() -> str:
        return (
            "b.a"
            if rng.random() < 0.4
            else ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        )

    def generate_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    assert len({path for host, path, _ in rules if host == "b.a"}) > 40
    rows = [
        (page_id, f"http://{generate_host()}{generate_path()}")
        for page_id in range(2000)
    ]
    result_df = apply_url_rules(
        make_pages_df(spark, rows), spark.createDataFrame(rules, RULES_SCHEMA)
    )
    assert_same_rows(
        result_df,
        [(page_id, *by_hand.classify_url(url, rules)) for page_id, url in rows],
    )


def test_empty_rules_return_default_verdict(spark):
    result_df = apply_url_rules(
        make_pages_df(spark, [(1, "http://a.org/")]),
        spark.createDataFrame([], RULES_SCHEMA),
    )
    assert_same_rows(result_df, [(1, "a.org", "/", None, "allow")])
