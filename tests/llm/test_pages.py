"""Test main-text extraction and URL filtering. Pages and hosts are synthetic; malformed HTML is intentional."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from nightbook.llm import url_filter
from nightbook.llm.html_article import ArticleExtractor, HostTemplate
from nightbook.llm.html_text import extract_main_text, find_templates
from nightbook.llm.html_tree import ParsedPage, compute_digest
from nightbook.llm.plans import URL_RULES
from nightbook.llm.url_filter import extract_host_links, classify_urls, propagate_trust
from tests.builders import make_df, values
from tests.llm.corpora import collect_sorted_by_id, generate_text


def make_pages(spark, pages):
    return make_df(
        spark,
        "doc_id bigint, url string, html string",
        [(n, *page) for n, page in enumerate(pages)],
    )


def extract_texts(spark, pages):
    return [
        text
        for (text,) in collect_sorted_by_id(
            extract_main_text(make_pages(spark, pages)), "text"
        )
    ]


def test_strips_markup_and_labelled_boilerplate_from_single_page(spark):
    cases = {
        "<title>T</title><script>if (a<b) s='</p>'</script><style>p{}</style><!-- <p>x --><p>kept": "kept",
        "<h1>Head</h1><p>in<b>line</b>\n  a &lt;b&gt; &amp;amp; &#233;<br>next<p>1 < 2": (
            "Head inline a <b> &amp; é next 1 < 2"
        ),
        "<p title='a>b'>one</P><ul><li>two<li>three</ul><table><tr><td>4<td>5</table>": "one two three 4 5",
        "<header>H</header><nav>N</nav><p>body<aside>S</aside><form>F</form><footer>E</footer>": "body",
        "<p class='cookie-bar'>C</p><div><a href=/>Home</a></div><p>see <a href=/x>this</a>": "see this",
        "out<article><header><h1>Title</h1></header><p>text<div class=ad>A</div></article>": "Title text",
        "<main><p>story</p><section id=comments><article>reply</article></section></main>": "story",
        "<form><div class=has-sidebar><h1>Wrapped</h1><p>page</p></div></form>": "Wrapped page",
        "<div>" * 20_000 + "deep</i></p><a href='": "deep",
        f"<p>&#{'9' * 5000};": "\ufffd",
        "<nav>only a menu</nav><script>never closed": "",
    }
    assert extract_texts(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


def test_boilerplate_keyword_in_class_name_does_not_drop_article(spark):
    story = "<h2>Head</h2><p>The story itself.</p>"
    menu = "<a href=/>Home</a> | <a href=/news>News</a>"
    pages = [
        f'<article class="post category-social">{story}</article>',
        f'<div class="content has-sidebar"><article>{story}</article><div class=site-sidebar>more</div>',
        '<main><h1>Head</h1><div class="entry has-comments"><p>The story itself.</div></main>',
        f"<main>{story}</main><article><h3>Teaser</h3><p>{generate_text(1, 50)}</article>",
        '<article><h2 id="social-impact">Head</h2><p>The story<section id="related-work">itself.</section>',
        '<article><h2 id="social">Head</h2><p>The story itself.',
        f"<article><header>{menu}</header>{story}</article>",
        f"<article><header><h1><a>Head</a></h1><a>Up</a><ul><li>{menu}</ul></header>The story itself.",
        f'<div class="layout sidebar"><article class=sponsored>{story}</article></div>',
        f"<div>{story}</div><div class=comment-list><h3>Replies</h3><p>{generate_text(2, 900)}</div>",
    ]
    assert extract_texts(spark, [(None, page) for page in pages]) == [
        "Head The story itself."
    ] * len(pages)


def test_extraction_time_is_linear_on_long_malformed_page():
    def time_extraction(depth):
        page = "<p>story</p>" + "<div class=comment>reply<form><h1>x</h1>" * depth
        start_time = time.process_time()
        assert ArticleExtractor().main_text(
            ParsedPage(page), HostTemplate({}, 0, 8)
        ) == ("story", 0)
        return time.process_time() - start_time

    assert time_extraction(32_000) < 100 * time_extraction(1000)


def test_templates_match_per_host_block_counts(spark):
    rng = random.Random(3)
    pages = []
    counts = Counter()
    for page_id, host in enumerate("a" * 300 + "b" * 20 + "c" * 2):
        notices = {f"notice {int(rng.paretovariate(0.6))}" for _ in range(4)}
        counts.update((host, compute_digest(["dd", notice])) for notice in notices)
        blocks = "".join(f"<dd id=n{page_id}>{notice}</dd>" * 2 for notice in notices)
        pages += [
            (f"http://{host}/", f"<p>{generate_text(page_id, 9)}</p>{blocks}")
        ] * rng.choice([1, 1, 5])
    templates_df = find_templates(make_pages(spark, pages)).selectExpr(
        "host", "explode(template)"
    )
    assert values(templates_df) == sorted(
        (*key, n) for key, n in counts.items() if n >= (6 if key[0] == "a" else 3)
    )


def test_template_separates_article_from_longer_boilerplate_and_varying_ads(spark):
    boilerplate = f"<div><p>{generate_text(99, 300)}</div>"
    pages = [
        (
            "http://site.example/",
            f"<div>Buy {generate_text(50 + n, 5)}</div><div><p>{generate_text(n, 20)}</div>{boilerplate}",
        )
        for n in range(5)
    ]
    assert extract_texts(spark, pages) == [generate_text(n, 20) for n in range(5)]


def test_removes_unlabelled_blocks_only_on_host_where_they_repeat(spark):
    def make_html(page_id):
        return f"<div id=n{page_id}><div>Daily Blather</div>since 1901</div><div><p>{generate_text(page_id, 20)}</div>"

    pages = [(f"http://Many.example/{n}", make_html(n)) for n in range(4)] + [
        ("http://one.example/", make_html(4))
    ]
    assert extract_texts(spark, pages) == [
        *(generate_text(n, 20) for n in range(4)),
        f"Daily Blather since 1901 {generate_text(4, 20)}",
    ]
    new_pages_df = make_pages(spark, [("https://many.example/new", make_html(9))])
    extracted_df = extract_main_text(
        new_pages_df, find_templates(make_pages(spark, pages))
    )
    assert values(extracted_df, "text", "template_chars") == [
        (generate_text(9, 20), 23)
    ]


def test_removes_site_wide_blocks_but_keeps_quotations_and_duplicate_articles(spark):
    stories = [
        f"{generate_text(n, 20)}{'<p>A favourite line.' * (n % 2)}" for n in range(10)
    ] + [generate_text(0, 20)] * 200
    pages = [
        ("http://site.example/", f"<article><p>{story}<p>Thanks for reading!</article>")
        for story in stories
    ]
    assert extract_texts(spark, pages) == [
        story.replace("<p>", " ") for story in stories
    ]


def test_longest_matching_url_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?y=/de/#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://bare.net?next=http://x.org/fr/": ("bare.net", "", None, "allow"),
        "ftp://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
        "http://port.net:80/": ("port.net:80", "/", None, "allow"),
        "http://adult-education.example/": (
            "adult-education.example",
            "/",
            None,
            "allow",
        ),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages(spark, [(url, None) for url in cases]), URL_RULES
    )
    assert collect_sorted_by_id(
        classified_df, "host", "path", "rule", "verdict"
    ) == list(cases.values())


def test_extracts_only_cross_host_links(spark):
    page = """<A class=x HREF="HTTP://B.org/p"><a href=//c.org><a href='/local'><a href="http://a.org/">
        <a data-href="http://no.org"><img src="http://no.org"><a\nhref = 'https://b.org?again'>"""
    assert values(extract_host_links(make_pages(spark, [("http://a.org/", page)]))) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_blocks_hosts_linking_to_blocked_host_unless_trust_outweighs_distrust(spark):
    links = {
        "feeder": "farm",
        "farm": "bad",
        "bad": "victim",
        "victim": "",
        "good": "press",
        "press": "worse",
    }
    pages = make_pages(
        spark,
        [
            (f"http://{host}/", f"<a href='http://{target}'>")
            for host, target in links.items()
        ],
    )
    seeds = make_df(
        spark,
        "host string, trust double, distrust double",
        [("good", 1, 0), ("bad", 0, 1), ("worse", 0, 1)],
    )
    assert values(
        classify_urls(pages, [], seeds).filter("verdict = 'block'"), "host"
    ) == [
        ("bad",),
        ("farm",),
        ("feeder",),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_ranks_match_exact_pagerank_on_graph_with_hub(spark):
    rng = random.Random(0)
    edges = {(n, 0) for n in range(1, 30)} | {
        tuple(rng.sample(range(30), 2)) for _ in range(60)
    }
    links = make_df(
        spark, "source string, target string", [(str(a), str(b)) for a, b in edges]
    )
    seeds = make_df(
        spark,
        "host string, trust double, distrust double",
        [("3", 1, 0), ("0", 0, 0.5)],
    )
    ranks = {
        int(host): scores
        for host, *scores in propagate_trust(
            links, seeds, damping=0.3, tolerance=1e-3
        ).collect()
    }
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    for score_index, (matrix, seed, weight) in enumerate(
        [(adjacency, 3, 1), (adjacency.T, 0, 0.5)]
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.3 * transition_matrix.T, np.eye(30)[seed] * weight
        )
        assert [
            ranks.get(host, (0, 0))[score_index] for host in range(30)
        ] == pytest.approx(expected, abs=1e-3)


def test_verdicts_match_exact_pagerank(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_LINKS_PER_PIECE", 4)
    rng = random.Random(4)
    adjacency = np.zeros((40, 40))
    hosts = [f"h{n}.{['net', 'org'][n % 2] if n < 8 else 'com'}" for n in range(40)]
    pages = []
    for n, host in enumerate(hosts):
        targets = list(
            {
                *rng.sample(range(40), rng.randrange(3)),
                *[0] * (n % 3 == 0),
                *[2, 4, 6] * (n == 39),
            }
            - {n}
        )
        adjacency[n, targets] = 1
        html = "".join(f'<a href="http://{hosts[target]}/">' for target in targets)
        pages += [(f"http://{host}/fr/", html)] * 2

    def solve_pagerank(matrix, seed_suffix):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(40) - 0.85 * transition_matrix.T,
            [host.endswith(seed_suffix) for host in hosts],
        )

    trust = solve_pagerank(adjacency, "org")
    distrust = solve_pagerank(adjacency.T, "net")
    actual = collect_sorted_by_id(
        classify_urls(make_pages(spark, pages), URL_RULES),
        "trust",
        "distrust",
        "verdict",
    )[::2]
    assert np.array([row[:2] for row in actual]) == pytest.approx(
        np.column_stack([trust, distrust]), abs=2e-3
    )
    expected_blocked = [
        host.endswith("net") if n < 8 else distrust[n] - trust[n] > 0.5
        for n, host in enumerate(hosts)
    ]
    assert [verdict == "block" for *_, verdict in actual] == expected_blocked and any(
        expected_blocked[8:]
    )


def compute_distrust_scores(spark, edges, seeds, **options):
    links = make_df(spark, "source string, target string", edges)
    seeds_df = make_df(
        spark,
        "host string, trust double, distrust double",
        [(host, 0, 1) for host in seeds],
    )
    return {
        row.host: row.distrust
        for row in propagate_trust(links, seeds_df, **options).collect()
    }


def test_rank_propagates_through_wide_fan_out_and_fan_in(spark):
    edges = [
        edge
        for n in range(1000)
        for edge in (("hub", f"host{n}"), (f"host{n}", "seed"))
    ]
    assert compute_distrust_scores(spark, edges, ["seed"]).get("hub") == pytest.approx(
        0.85**2
    )


def test_rank_propagates_along_long_chain_until_convergence(spark):
    seeds = [f"seed{n}" for n in range(20)]
    edges = [("host1", seed) for seed in seeds] + [
        (f"host{n + 1}", f"host{n}") for n in range(1, 21)
    ]
    assert compute_distrust_scores(spark, edges, seeds).get("host21") == pytest.approx(
        20 * 0.85**21
    )
    with pytest.raises(ValueError, match="damping must be below 1"):
        compute_distrust_scores(spark, edges, seeds, damping=1)
