"""Pages and vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm.link_trust import DAMPING, judge_urls, spread
from cartwheel.llm.main_text import extract_main_text, main_text
from cartwheel.llm.vector_search import nearest_vectors

LONG = "This is the kind of long sentence that one finds in the main text of a page, and it has many stop words."
OTHER_LANGUAGES = [
    "这是一个关于大规模数据处理的长段落，它介绍了如何在许多机器上运行任务。",
    "Это длинный абзац о том, как большие данные обрабатываются на многих машинах.",
    "Questo è un lungo paragrafo che parla di come i dati vengono elaborati su molte macchine.",
    "Tämä on pitkä kappale, joka kertoo kuinka suuria tietomääriä käsitellään monilla koneilla.",
]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>A &amp;\n  b<br>c</article><footer>&copy; x</footer>", f"Title\n{LONG}\nA & b c"),
        (f"<body><div class='sidebar'>{LONG}</div><h2>Head</h2><p>{LONG}</p><ul><li><a href=a>{LONG}</a></li></ul><div id=comments><p>{LONG}</p></div>", f"Head\n{LONG}"),
        (f"<div class='content has-sidebar'><p>{LONG}</p></div><p>{LONG}</p>", f"{LONG}\n{LONG}"),
        (f"<article class='x'><h1>Title</h1><div class='post comments-open'><p>{LONG}</p><div class=comments>{LONG}</div></div></article>", f"Title\n{LONG}"),
        (f"<div class='page sidebar'><article><p>{LONG}</p><p>{LONG}</p></article></div><p>{LONG}</p>", f"{LONG}\n{LONG}"),
        (f"<div class='page widget'><p>{LONG}</p><div class=ad>{LONG}</div></div>", LONG),
        (f"<article><p>{LONG}</p><script>var t='</p>';</script><form><p>Search</p></form><p>End &am", f"{LONG}\nEnd &am"),
        (f"<article><h3>Teaser</h3><a href=/more>Read on</a></article><div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>", f"Title\n{LONG}\n{LONG}"),
        ("<nav><a href=/>Home</a></nav><p>One short line.</p><footer>End</footer>", "One short line."),
        *((f"<nav><a href=/>Home</a></nav><div><h1>Title</h1><p>{text}</p></div><footer>{text}</footer>", f"Title\n{text}") for text in OTHER_LANGUAGES),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_extracted_rows(spark):
    rows = extract_main_text(spark.createDataFrame([(1, "u", f"<p>{LONG}é</p>", "x"), (2, None, None, "y")], "page_id long, url string, html string, text string")).collect()
    assert [tuple(r) for r in rows] == [(1, "u", LONG + "é", len(LONG) + 1), (2, None, "", 0)]


def test_urls_without_a_rule_follow_their_links(spark):
    pages = [
        (1, "https://Good.example/a?x", "<a href='https://friend.test/'>f</a>"),
        (2, "http://friend.test/p#q", ""),
        (3, "http://bad.example/ads/1", ""),
        (4, "http://accomplice.test", "<a href='//bad.example/ads/1'>b</a>"),
        (5, "http://alone.test/", None),
        (6, None, None),
        (7, "no address", ""),
    ]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string")
    rules = [("example", "/", "block"), ("good.example", "/a", "allow")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, rules).collect()}
    assert found == {
        1: ("good.example", "/a", "good.example/a", "allow"),
        2: ("friend.test", "/p", None, "allow"),
        3: ("bad.example", "/ads/1", "example/", "block"),
        4: ("accomplice.test", "", None, "block"),
        5: ("alone.test", "/", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_distrust_comes_from_hosts_without_pages(spark):
    pages = [(1, "http://fan.test/", "<a href='http://bad.example/ads/1'>b</a>"), (2, "http://other.test/", "<a href='http://bad.example/news'>n</a>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    verdicts = lambda path: {r.page_id: r.verdict for r in judge_urls(table, [("example", path, "block")]).collect()}
    assert verdicts("/") == {1: "block", 2: "block"}
    assert verdicts("/none") == {1: "allow", 2: "allow"}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    pages = [(i, f"http://h{i}.test/", f"<a href='http://h{i - 1}.test/'>next</a>") for i in range(1, 10)] + [(0, "http://h0.test/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.verdict for r in judge_urls(table, [("h0.test", "/", "block")]).collect()} == {"block"}


def test_one_bad_link_among_many_does_no_harm(spark):
    links = "".join(f"<a href='http://site{i}.test/'>s</a>" for i in range(50))
    pages = [(1, "http://news.test/", links + "<a href='http://bad.example/'>b</a>"), (2, "http://reader.test/", "<a href='http://news.test/'>n</a>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.verdict for r in judge_urls(table, [("example", "/", "block")]).collect()} == {"allow"}
    assert judge_urls(table.limit(0), [("example", "/", "block")]).count() == 0


def test_trust_equals_page_rank_on_a_matrix(spark, tmp_dir):
    draw = np.random.default_rng(8)
    links = draw.integers(1, 5, (12, 12)) * (draw.random((12, 12)) < 0.25) * (1 - np.eye(12, dtype=int))
    trusted, blocked = np.zeros(12), np.zeros(12)
    trusted[[0, 3]], blocked[[3, 7]] = (2, 1), (1, 4)

    def rank(weights, start):
        share = weights / np.maximum(weights.sum(1, keepdims=True), 1)
        return np.linalg.solve(np.eye(12) - DAMPING * share.T, (1 - DAMPING) * start / start.sum())

    judged = trusted + blocked > 0
    walk = DAMPING * links / np.maximum(links.sum(1, keepdims=True), 1) * ~judged[:, None]
    bad = np.linalg.solve(np.eye(12) - walk, np.where(judged, blocked / np.maximum(trusted + blocked, 1), 0))
    wanted = np.stack([rank(links, trusted), rank(links.T, blocked), bad], 1)
    edges = spark.createDataFrame([(str(a), str(b), int(links[a, b])) for a, b in np.argwhere(links)], "source string, target string, n long")
    seeds = spark.createDataFrame([(str(i), int(trusted[i]), int(blocked[i])) for i in np.flatnonzero(judged)], "host string, trusted long, blocked long")
    found = np.zeros((12, 3))
    for r in spread(edges, seeds, f"{tmp_dir}/steps").collect():
        found[int(r.host)] = r.trust, r.distrust, r.bad_links
    assert np.allclose(found, wanted, atol=1e-3)


@pytest.mark.parametrize("block", [16, 4096])
def test_nearest_vectors_match_all_products(spark, block):
    vectors = [(i, [math.sin(i * j) for j in range(1, 4)]) for i in range(60)] + [(60, [1.0, 1.0, 1.0]), (61, [1.0, 1.0, 1.0]), (62, [2.0]), (20, [1.0, 0.5, 2.0]), (61, [1.0, 1.0, 1.0])]
    odd = [(70, None), (71, [1.0, None]), (72, [math.nan]), (73, [math.inf]), (None, [1.0])]
    table = spark.createDataFrame([(*v, 1) for v in vectors + odd], "vec_id long, embedding array<double>, id int")
    floored = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors]
    wanted = []
    for row, (q, query) in enumerate(floored):
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, query)), i) for other, (i, v) in enumerate(floored) if other != row)
            wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, nearest_vectors(table, F.col("vec_id") % 20 == 0, block=block).collect())) == sorted(wanted)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
