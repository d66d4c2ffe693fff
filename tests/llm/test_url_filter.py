"""Tests for URL filtering. All hosts are synthetic."""

import random
import re

import numpy as np
import pytest

from leadloom.llm import jobs, url_filter
from leadloom.llm.url_filter import (
    PropagationConfig,
    apply_rules,
    infer_duplicate_title_links,
    filter_urls,
    extract_page_links,
    propagate_trust,
)
from tests.helpers import assert_same_rows, connect_duckdb, collect_rows
from tests.llm.helpers import table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RULES_SCHEMA = "verdict STRING, host STRING, path STRING"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("allow", "test", "/"),
        ("block", "Shop.test", "/en/"),
        ("allow", "www.shop.test", "/en/"),
    ]
    rules += [
        ("allow", "tie.example", None),
        ("block", "tie.example", None),
        ("block", None, "/"),
        (None, "example", "/"),
    ]
    cases = [
        (
            "https://A.SHOP.test/en/x?q=/#f",
            "a.shop.test",
            "/en/x",
            "shop.test/en/",
            "block",
        ),
        (
            "http://m.www.shop.test/en/",
            "m.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
        ),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "allow"),
        ("http://shop.test/EN/\nx", "shop.test", "/EN/\nx", "test/", "allow"),
        ("http://shop.test?to=http://other/en/", "shop.test", "", None, None),
        ("http://É.example/", "É.example", "/", None, None),
        ("http://tie.example", "tie.example", "", "tie.example", "block"),
        ("shop.test/en/", "", "", None, None),
        (None, "", "", None, None),
        (f"http://{'a.' * 50_000}test/", f"{'a.' * 50_000}test", "/", "test/", "allow"),
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(index, case[0], None) for index, case in enumerate(cases)],
    )
    verdicts_df = apply_rules(pages_df, table(spark, RULES_SCHEMA, rules * 2))
    assert collect_rows(verdicts_df) == [
        (index, *case[1:]) for index, case in enumerate(cases)
    ]


def test_trust_scores_match_closed_form_pagerank(spark):
    rng = random.Random(1)
    links = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(30)) for _ in range(120)
    ]
    adjacency = np.zeros((30, 30))
    for source, target in links:
        adjacency[source, target] = source != target
    seeds = [("1", 1.0, 0.0), ("2", 0.5, 0.5), ("29", None, 1.0)]
    scores_df = propagate_trust(
        table(
            spark,
            "source STRING, target STRING",
            [tuple(map(str, link)) for link in links] + [(None, "1"), ("1", "")],
        ),
        table(spark, "host STRING, trust DOUBLE, distrust DOUBLE", seeds),
        PropagationConfig(damping=0.5, tolerance=1e-5),
    )
    actual = np.zeros((30, 2))
    for host, *host_scores in collect_rows(scores_df):
        actual[int(host)] = host_scores
    for score_index, edges in enumerate([adjacency, adjacency.T]):
        seed_vector = np.zeros(30)
        seed_vector[[1, 2, 29]] = [seed[1 + score_index] or 0 for seed in seeds]
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        assert actual[:, score_index] == pytest.approx(
            np.linalg.solve(np.eye(30) - 0.5 * transition_matrix.T, seed_vector),
            abs=1e-4,
        )


def test_host_linking_to_blocked_host_is_blocked_unless_linked_from_trusted_host(spark):
    def make_page(page_id: int, host: str, *targets: str) -> tuple:
        links = "".join(
            f"<A class=x HREF='//{target.upper()}.test/a'>x</A><a href=/own>y</a>"
            for target in targets
        )
        return page_id, f"https://{host}.test/", links

    rows = [
        make_page(1, "good", "vouched"),
        make_page(2, "bad", "victim"),
        make_page(3, "farm", "bad"),
        make_page(4, "vouched", "big-casino"),
    ]
    rows += [
        make_page(5, "victim"),
        make_page(6, "big-casino"),
        make_page(7, "roads"),
        make_page(7, "roads"),
        (None, None, None),
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows)
    rules_df = table(
        spark, RULES_SCHEMA, [("allow", "good.test", "/"), ("block", "bad.test", "/")]
    )
    verdicts = collect_rows(
        filter_urls(pages_df, extract_page_links(pages_df), rules_df),
        "page_id",
        "verdict",
    )
    assert [page_id for page_id, verdict in verdicts if verdict == "block"] == [2, 3, 6]
    assert [page_id for page_id, verdict in verdicts if verdict == "allow"] == [
        None,
        1,
        4,
        5,
        7,
        7,
    ]


def test_blocks_link_farms_and_mirrors_but_not_hosts_with_path_rules_or_incidental_duplicates(
    spark,
):
    def make_page(host: str, title: object, *targets: str, path: str = "/") -> tuple:
        links = "".join(f"<a href='https://{target}.test/'>x</a>" for target in targets)
        return f"https://{host}.test{path}", f"<title>{title}</title>{links}"

    farm_hosts = [f"farm{number}" for number in range(20)]
    trusted_hosts = [f"guide{number}" for number in range(3)]
    rows = [
        make_page(host, number) for host in ("pills", "mirror") for number in range(30)
    ]
    rows += [make_page(host, host, "bad", *farm_hosts) for host in farm_hosts] + [
        make_page(host, "", "casino-history") for host in trusted_hosts
    ]
    rows += [make_page("bad", "")] + [
        make_page("ordinary", title) for title in (0, 1, *range(100, 120))
    ]
    rows += [
        make_page("casino-history", ""),
        make_page("mixed", "", path="/es/"),
        make_page("mixed", ""),
        make_page("fan", "", "mixed"),
    ]
    rules = [("block", "bad.test", "/"), ("block", "test", "/es/")]
    rules += [("allow", f"{host}.test", "/") for host in trusted_hosts]
    pages_df = table(
        spark, PAGES_SCHEMA, [(page_id, *row) for page_id, row in enumerate(rows)]
    )
    verdicts_df = filter_urls(
        pages_df,
        extract_page_links(pages_df).union(infer_duplicate_title_links(pages_df)),
        table(spark, RULES_SCHEMA, rules),
    )
    blocked_hosts = set(
        collect_rows(verdicts_df.filter("rule IS NULL AND verdict = 'block'"), "host")
    )
    assert blocked_hosts == {
        (f"{host}.test",) for host in (*farm_hosts, "pills", "mirror")
    }


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_job_applies_matching_rules_and_allows_benign_hosts(spark, data_root, sample):
    data_dir = str(data_root / sample)
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT page_id, max_by(rules.host || rules.path, length(rules.host || rules.path)),
               max_by(verdict, length(rules.host || rules.path))
        FROM pages JOIN (VALUES {str(jobs.URL_RULES)[1:-1]}) AS rules(verdict, host, path)
          ON ends_with('.' || split_part(url, '/', 3), '.' || rules.host)
         AND starts_with(regexp_extract(url, '://[^/]*(.*)', 1), rules.path)
        GROUP BY page_id""")
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    assert_same_rows(
        collect_rows(
            verdicts_df.filter("rule IS NOT NULL"), "page_id", "rule", "verdict"
        ),
        expected.fetchall(),
    )
    for host, verdict in set(
        collect_rows(verdicts_df.filter("rule IS NULL"), "host", "verdict")
    ):
        assert (verdict == "allow") == set(url_filter.SUSPECT_WORDS).isdisjoint(
            re.split(r"\W", host)
        )


def test_empty_input_returns_no_verdicts(spark):
    pages_df = table(spark, PAGES_SCHEMA, [])
    assert (
        collect_rows(
            filter_urls(
                pages_df, extract_page_links(pages_df), table(spark, RULES_SCHEMA, [])
            )
        )
        == []
    )
