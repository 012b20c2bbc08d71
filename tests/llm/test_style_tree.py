import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from duebook.llm.page_outline import FURNITURE, PRESENTATION, build_outline
from duebook.llm.queries import main_texts
from duebook.llm.style_tree import (
    PruningConfig,
    extract_main_text,
    outline_pages,
    build_style_tree,
    with_composite_importance,
)
from duebook.operators.skew import BROADCAST_BYTES_SETTING
from tests.llm.support import random_text, read_sample_rows
from tests.support import configured, make_df, collect_rows

# All pages in this module are synthetic.
PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def make_templated_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page whose boilerplate is unmarked and only detectable by comparing pages."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    offer = "<div class=z>Two for one this week</div>" * (page_id % 2)
    return f"""<div>Welcome to our site</div>{offer}<div id=n{page_id}>{body}</div>
        <div class=q><p>{random_text(0, 40)}<div>Served in {page_id} ms</div></div><div>Thank you</div>"""


def extract_content_by_markup(page: str) -> list[str]:
    nodes, blocks = build_outline(page)
    boilerplate_ids = {node.path[-1] for node in nodes if node.kind == FURNITURE}
    return [text for node_id, text in blocks if node_id not in boilerplate_ids]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt;&nbsp;\n <b>b</b>c &#x1F642;<br>d<p> <p>1 < 2",
            ["a &lt; bc 🙂 d", "1 < 2"],
        ),
        ("<div>a<br> <br>b<div>c</div>d</div>", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "<p hidden>a<p style='display: none'>b<p>c<svg/><button>d</button></i>e",
            ["ce"],
        ),
        (
            "<ul><li class=ad>a<li>b</ul><form>c</form><div id=comments><p>d</div>",
            ["b"],
        ),
        (
            "<header>a</header><article><header><h1>b</h1></header>c<aside>d</aside>",
            ["b", "c"],
        ),
        (
            "<h1>a</h1><div>b</div><article><p><a href=x>long link</a></article>",
            ["a", "long link"],
        ),
        ("<form><div class=text-sidebar-wrap><h1>a</h1><p>b</div></form>", ["a", "b"]),
        (
            "<div class='commentary has-ads'>a</div><div class=userComments>b</div>",
            ["a"],
        ),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="endless number"),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><div>text</div>",
            ["text"],
        ),
        ("<article>a</article><div>the real text</div>", ["a", "the real text"]),
        pytest.param("<div>" * 5000 + "deep", ["deep"], id="deep"),
    ],
)
def test_extracts_content_from_single_page_markup(page, blocks):
    assert extract_content_by_markup(page) == blocks


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td <div> </div> <!-- <![ < > = ' &#0; x".split()
        )
    )
)
def test_malformed_markup_produces_valid_tree(fragments):
    nodes, blocks = build_outline("".join(fragments))
    node_ids = {node.path[-1] for node in nodes}
    assert all(
        node_ids.issuperset(node.path) for node in nodes
    ) and node_ids.issuperset(dict(blocks))


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_learns_unmarked_template_per_host(spark, broadcast_bytes):
    articles = [
        [random_text(n, 30), "A line that recurs.", random_text(n + 50, 30)]
        for n in range(1, 7)
    ]
    articles += [["Brief."], []]
    rows = [
        (n, f"http://a.example/{n}", make_templated_page(n, article))
        for n, article in enumerate(articles)
    ]
    rows.append((99, "http://b.example/", "<div>Welcome to our site</div>"))
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual = collect_rows(
            extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "page_id", "text"
        )
    assert actual == [*enumerate(map("\n".join, articles)), (99, "Welcome to our site")]


def test_removes_unmarked_comments_and_ads_around_article(spark):
    articles = [
        [random_text(n, 4), random_text(n + 10, 60), random_text(n + 20, 60)]
        for n in range(4)
    ]
    template = """<div class=k1>{}</div><div class=k2><div class=k3><h1>{}</h1></div>
        <div class=k4><p>{}</div><div class=k5><p>{}</div></div><div class=k6><p>{}</div>"""
    rows = [
        (
            n,
            f"http://{n // 3}.example/",
            template.format(random_text(n + 30, 9), *article, random_text(n + 40, 50)),
        )
        for n, article in enumerate(articles)
    ]
    actual = collect_rows(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "page_id", "text"
    )
    assert actual == list(enumerate(map("\n".join, articles)))


def test_composite_importance_matches_recursive_definition(spark):
    pages = [
        make_templated_page(n, [random_text(n, 9), random_text(n // 3, 4)])
        for n in range(6)
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(n, "http://a.example/", page) for n, page in enumerate(pages)],
    )
    nodes_by_path = {}
    for node in (node for page in pages for node in build_outline(page)[0]):
        nodes_by_path.setdefault(node.path, []).append(node)

    def count_chars(path: tuple) -> int:
        return sum(node.chars for node in nodes_by_path[path])

    def compute_composite(path: tuple) -> float:
        features = [
            feature for node in nodes_by_path[path] for feature in node.features
        ]
        counts = [features.count(feature) for feature in set(features)]
        m = len(nodes_by_path[path])
        if nodes_by_path[path][0].kind != PRESENTATION:
            return 1 - sum(math.log(n, m) for n in counts) / len(counts)
        entropy = -sum(n / m * math.log(n / m, m) for n in counts)
        child_mean = sum(
            count_chars(p) * compute_composite(p)
            for p in nodes_by_path
            if p[:-1] == path
        ) / count_chars(path)
        return (1 - 0.9 ** len(counts)) * entropy + 0.9 ** len(counts) * child_mean

    tree = with_composite_importance(
        build_style_tree(outline_pages(pages_df))
    ).collect()
    actual = {tuple(node.path): node.composite for node in tree}
    assert actual == pytest.approx(
        {path: compute_composite(path) for path in nodes_by_path}, abs=1e-8
    )


def test_handles_duplicates_edge_case_rows_and_long_pages(spark):
    article = [random_text(n, 20) for n in range(1, 6)]
    long_article = [random_text(n, 50) for n in range(5000)]
    rows = [
        (n, "http://a.example/", make_templated_page(0, [*article, f"edit {n}"]))
        for n in range(3)
    ]
    rows += [(3, "http://b.example/", "<div>same</div><div>page</div>")] * 2
    rows += [
        (4, None, "<div>no</div><div>host</div>"),
        (5, "x", "<div>no</div><div>site</div>"),
    ]
    rows += [
        (6, "http://c.example/", "<p>".join(long_article)),
        (7, None, ""),
        (None, None, None),
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, rows).withColumns(
        {"text": lit(1), "site": lit(2)}
    )
    assert collect_rows(extract_main_text(pages_df), "page_id", "text") == [
        *((n, "\n".join([*article, f"edit {n}"])) for n in range(3)),
        *[(3, "same\npage")] * 2,
        (4, "no\nhost"),
        (5, "no\nsite"),
        (6, "\n".join(long_article)),
        (7, ""),
        (None, ""),
    ]


def test_removes_boilerplate_at_any_nesting_depth(spark):
    page = """<nav>menu</nav><article><h1>title</h1><p>body<button>share</button></p></article>
        <p hidden>unseen</p><footer>imprint</footer>"""
    wrappers = ["<div>" * 1000, "<font>" * 20_000]
    rows = [
        (n, f"http://{n}.example/", wrapper + page)
        for n, wrapper in enumerate(wrappers)
    ]
    assert (
        collect_rows(extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "text")
        == [("title\nbody",)] * 2
    )


def test_truncating_distant_ancestors_does_not_change_importance(spark):
    pages = [
        (
            n,
            "http://a.example/",
            "<div>" * 450 + make_templated_page(n, [random_text(n, 9)]),
        )
        for n in (1, 2)
    ]

    def collect_composites(config: PruningConfig) -> list[tuple]:
        tree_df = build_style_tree(
            outline_pages(make_df(spark, PAGE_SCHEMA, pages), config)
        )
        return collect_rows(with_composite_importance(tree_df), "node", "composite")

    assert collect_composites(PruningConfig()) == collect_composites(
        PruningConfig(attenuation=1)
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).collect() == []


def test_extracts_exact_article_text_from_sample_data(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        paragraphs = (
            re.sub("<[^>]*>", " ", fragment) for fragment in re.split("<p>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in paragraphs))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_rows(main_texts(spark, sample_dir)) == sorted(expected)
