"""Tests for main-text extraction on synthetic HTML pages."""

import html
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import values
from tests.llm.corpus import generate_text
from wattyard.llm import extraction
from wattyard.llm.page import Page

BOILERPLATE_TEXT = "Words that are no part of the article at all. " * 4
MENU = "<ul>" + '<li><a href="/a>b">Menu entry</a>' * 5 + "</ul>"
BOILERPLATE_HTML = [
    f"<nav>{BOILERPLATE_TEXT}</nav>",
    f"<ASIDE><p>{BOILERPLATE_TEXT}</ASIDE>",
    f"<footer>{BOILERPLATE_TEXT}</footer>",
    f"<form><label>{BOILERPLATE_TEXT}</label><textarea></article></textarea><input></form>",
    f'<div class="box cookieNotice">{BOILERPLATE_TEXT}</div>',
    f"<p class=ad_300>{BOILERPLATE_TEXT}",
    f'<section id="comments"><article><p>{BOILERPLATE_TEXT * 9}</p></article></section>',
    f'<div role="complementary">{BOILERPLATE_TEXT}</div>',
    f'<div style="DISPLAY: none">{BOILERPLATE_TEXT}</div><span hidden>{BOILERPLATE_TEXT}</span>',
    f'<script>var s = "</p>{BOILERPLATE_TEXT}";</script><style>p {{}}</style><!-- <p>{BOILERPLATE_TEXT} -->',
    f'<div class="reader-comments"><p>{BOILERPLATE_TEXT}</div><ul class="share-buttons"><li>{BOILERPLATE_TEXT}</ul>',
]
SCHEMA = pa.schema(
    {"page_id": pa.int64()}
    | dict.fromkeys(["url", "html", "text", "host", "paths"], pa.string())
)


def extract_page_text(markup):
    page = Page(markup)
    return page.text(page.best_path()) if page.best_path() else ""


def make_pages(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def non_semantic_page(class_suffix, article, comments):
    """Build a page whose CSS class names do not indicate which element holds the article."""
    return f'<div class="x{class_suffix}"><p>{article}</p></div><div class="y"><p>{comments}</p></div>'


@pytest.mark.parametrize("furniture", BOILERPLATE_HTML)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_inside_and_outside_article(furniture, container):
    article = (
        f"<{container}><h1>Title</h1><p>One.</p>{furniture}<p>Two.</p></{container}>"
    )
    head = "<title>T</title><header><h1>Site</h1></header>"
    assert (
        extract_page_text(f"{head}{MENU}{furniture}{article}{furniture}{MENU}")
        == "Title\nOne.\nTwo."
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a \n\t b<b>old</b> <i> c</i> </p><p> </p><p>&amp;lt; &#233;&eacute;&#x1F50B;",
            "a bold c\n&lt; éé🔋",
        ),
        (
            "<article><p><b>open<br><p>next<ul><li>1<li>2</ul>tail<table><td>x<td>y",
            "open\nnext\n1\n2\ntail\nx\ny",
        ),
        (
            "<article><header><h1>T</h1></header><section>a</section><div><p>far more</div></article>",
            "T\na\nfar more",
        ),
        (
            "<form class=sidebar-layout><div><h1>Title</h1><p>All is in a form.</div></form>",
            "Title\nAll is in a form.",
        ),
        (
            "<a href=/>Home<article><p>See <a href=x>this</a> now<p><a>A link</a></article>",
            "See this now\nA link",
        ),
        ("1 < 2 and no tags", "1 < 2 and no tags"),
        ('<p>cut off <a href="', "cut off"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
        ("<div>" * 50_000 + "deep", "deep"),
        (f"<nav>{MENU}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
    ],
    ids=range(10),
)
def test_handles_block_elements_entities_and_malformed_html(markup, text):
    assert extract_page_text(markup) == text


@given(
    st.lists(
        st.sampled_from('<p> </p> <div> </div> <a> </a> <li> <tr> <td> < x ="'.split())
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, extraction.BROADCAST_BYTES])
def test_host_consensus_overrides_per_page_heuristic(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(extraction, "BROADCAST_BYTES", broadcast_bytes)
    articles = [
        " ".join(generate_text(seed, 80).split()) + " <&>" for seed in range(150)
    ] + ["long " * 900_000 + "end"]
    rows = [
        (n, f"https://a.example/{n}", non_semantic_page(n, html.escape(text), "Nice."))
        for n, text in enumerate(articles)
    ]
    misleading_page = non_semantic_page(7, "Short.", BOILERPLATE_TEXT)
    rows += [(200, "HTTP://user@A.example:80/", misleading_page)] * 2 + [
        (201, "//a.example", non_semantic_page(1, "", BOILERPLATE_TEXT))
    ]
    rows += [
        (202, "https://b.example/", misleading_page),
        (203, None, "<main>No host.</main>"),
    ]
    rows += [
        (204, "https://a.example/x", "<main>Other template 🔋</main>"),
        (205, "not a url", ""),
        (None, None, None),
    ]
    result = values(
        extraction.extract_main_text(make_pages(spark, rows)),
        "text by_consensus n_chars",
        by="page_id",
    )
    consensus_texts = [*articles, "Short.", "Short.", ""]
    fallback_texts = [BOILERPLATE_TEXT.strip(), "No host.", "Other template 🔋", "", ""]
    assert result == [
        (text, n < len(consensus_texts), len(text))
        for n, text in enumerate(consensus_texts + fallback_texts)
    ]


def test_class_name_digits_constant_per_host_distinguish_containers(spark):
    texts = [("A longer article.", "Hi.")] * 3 + [("Short.", BOILERPLATE_TEXT)]
    markup = [
        f'<div class="col-8">{article}</div><div class="col-4">{sidebar}</div>'
        for article, sidebar in texts
    ]
    result = extraction.extract_main_text(
        make_pages(spark, [(n, "//a.example", page) for n, page in enumerate(markup)])
    )
    assert values(result, "text path", by="page_id") == [
        (article, "body>div.col-8") for article, _ in texts
    ]


SECTIONS = "".join(
    f'<section id="{n}"><p>{n}</section>'
    for n in ("related-work", "binary-search", "social-history")
)
LINKS = "<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><table><td><a>d</a><td><a>e</a><td class=share><a>f</a></table>"
#: (HTML template, expected text) pairs, where "@" is a placeholder for the article body.
TEMPLATES = [
    (
        '<div class="content-sidebar-wrap"><article><h2>T</h2><p>@</article><div class=sidebar>S</div></div>',
        "T\n@",
    ),
    ('<div class="sidebar-right"><div><p>@</div></div>', "@"),
    (
        "<form><label>Find</label><article><h2>T</h2><p>@</article></form><div>Copyright</div>",
        "T\n@",
    ),
    ("<form><h2>T</h2><p>@</form><div>Copyright</div>", "T\n@"),
    ('<article class="post comments-open"><h2>T</h2><p>@</article>', "T\n@"),
    (
        f"<article><p>@</p>{SECTIONS}</article>",
        "@\nrelated-work\nbinary-search\nsocial-history",
    ),
    (
        '<article><p>@ The <span class="share-price">42 dollar</span> close.</article>',
        "@ The 42 dollar close.",
    ),
    (
        '<article><p>@<pre>x <span class="hljs-comment"># y</span><div class="comment"># z</div></pre>',
        "@\nx # y\n# z",
    ),
    (f"<article><p>@</p>{LINKS}</article>", "@\na\nb\nc\nd\ne\nf"),
    (f"{MENU}<h1>T</h1><p>@</p>{LINKS}<p>End</p>{MENU}", "T\n@\na\nb\nc\nd\ne\nf\nEnd"),
    ("<div>We use cookies.</div><div><p>@</p></div><div>Copyright</div>", "@"),
    ("<div><div>@</div><div>@</div></div>", "@\n@"),
    *(
        (
            "<div>" * depth + '<div class="a"><p>@</div><div class="b">A remark.</div>',
            "@",
        )
        for depth in (1, 40, 3000)
    ),
]


def test_preserves_article_regardless_of_class_names_links_and_nesting(spark):
    texts = [" ".join(generate_text(seed, 30).split()) for seed in range(3)]
    cases = [
        (f"//h{n}.example", *(part.replace("@", t) for part in c))
        for n, c in enumerate(TEMPLATES)
        for t in texts
    ]
    result = extraction.extract_main_text(
        make_pages(
            spark, [(n, url, markup) for n, (url, markup, _) in enumerate(cases)]
        )
    )
    assert values(result, "text by_consensus", by="page_id") == [
        (text, True) for *_, text in cases
    ]


def test_removes_suspected_boilerplate_only_if_repeated_across_distinct_host_articles(
    spark,
):
    def build_page(article_id):
        source_links = f"<ul>{f'<li><a>Source {article_id}</a>' * 3}</ul>"
        return f'<article><h1>{article_id}</h1>{MENU}<p>{BOILERPLATE_TEXT}</p>{source_links}<p class="social-nudge">Follow us</article>'

    rows = [(n, "//varied.example", build_page(n)) for n in range(6)]
    rows += [(n, "//copies.example", build_page(0)) for n in range(6, 12)]
    texts = values(
        extraction.extract_main_text(make_pages(spark, rows)), "text", by="page_id"
    )
    assert texts[:6] == [
        "\n".join([str(n), BOILERPLATE_TEXT.strip(), *[f"Source {n}"] * 3])
        for n in range(6)
    ]
    assert all("Menu entry" in text and "Follow us" in text for text in texts[6:])


def test_host_vote_selects_container_without_attributes_by_position(spark):
    parts = [("We use cookies.", "The article, which is a good deal longer.")] * 3 + [
        (BOILERPLATE_TEXT, "Short."),
        (BOILERPLATE_TEXT, ""),
    ]
    rows = [
        (n, "//a.example", f"<div>{notice}</div><div>{article}</div>")
        for n, (notice, article) in enumerate(parts)
    ]
    host_paths = extraction.select_host_paths(make_pages(spark, rows), min_share=0.5)
    assert values(
        extraction.extract_by_paths(make_pages(spark, rows), host_paths),
        "text",
        by="page_id",
    ) == [a for _, a in parts]


def test_multi_template_hosts_match_reference_voting(spark):
    rng, page_specs = random.Random(0), []
    for host in range(25):
        for _ in range(rng.randint(1, 14)):
            class_names = rng.choice(["pq", "qr", "rst", "uv"][: 1 + host % 4])
            page_specs.append((host, class_names, rng.choice(class_names)))
    page_specs += [(99, "pq", longest) for longest in "qpqp"]
    votes = Counter((host, longest) for host, _, longest in page_specs)
    page_counts = Counter(host for host, *_ in page_specs)
    rows, expected = [], []
    for page_id, (host, class_names, longest) in enumerate(page_specs):
        texts = {
            name: " ".join([f"{name}{page_id}"] * (40 if name == longest else 2))
            for name in class_names
        }
        rows.append(
            (
                page_id,
                f"//h{host}.example",
                "".join(f"<div class={n}>{t}</div>" for n, t in texts.items()),
            )
        )
        candidates = [
            name
            for name in class_names
            if votes[host, name] >= max(2, 0.2 * page_counts[host])
        ]
        expected.append(
            texts[
                min(
                    candidates,
                    key=lambda name: (-votes[host, name], name),
                    default=longest,
                )
            ]
        )
    assert (
        values(
            extraction.extract_main_text(make_pages(spark, rows)), "text", by="page_id"
        )
        == expected
    )
    assert all(text.startswith("p") for text in expected[-4:])


def test_empty_input(spark):
    assert extraction.extract_main_text(make_pages(spark, [])).collect() == []
