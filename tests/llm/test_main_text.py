"""Test wrapper inference and article extraction on synthetic pages."""

from collections import Counter
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm.html_tokens import parse_page
from spokeflow.llm.main_text import extract_main_text, infer_wrappers
from spokeflow.llm.site_models import select_article_slots, build_page_model
from spokeflow.llm.wrappers import Aligner
from tests.llm.texts import to_multiset, make_random_text


def induce_wrapper(*pages):
    aligner = Aligner()
    return reduce(
        aligner.merge, (aligner.generalise(parse_page(html)[0]) for html in pages)
    )


def frame(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra") for row in rows],
        "page_id bigint, url string, html string, host string",
    )


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1>", "<h1>b</h1>"], "<h1>#text</h1>"),
        (
            ["<h1>a</h1><div>x</div>", "<div>y</div>"],
            "(<h1>#text</h1>)?<div>#text</div>",
        ),
        (["<ul><li>a</ul>", "<ul><li>a<li>b<li>c</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (
            ["<div class=q>a</div><div class=a>b</div>" * n for n in (1, 3)],
            "(<div.q>#text</div><div.a>#text</div>)+",
        ),
        (
            [
                "<div class=row><h2>a</h2><p>b</p></div><div class=row><p>c</p><p>d</p></div>"
            ],
            "(<div.row>(<h2>#text</h2>)?(<p>#text</p>)+</div>)+",
        ),
    ],
)
def test_mismatches_become_slots_optionals_and_repeats(pages, expression):
    assert str(induce_wrapper(*pages)) == expression


def test_wrapper_size_is_bounded_with_per_page_class_names():
    assert (
        len(
            induce_wrapper(
                *(f"<div class=k{n}>text</div>" for n in range(500))
            ).children
        )
        <= 64
    )


TAG_SOUP = st.lists(
    st.sampled_from(
        "<div> </div> <p> </p> <h1> <h2> <li> <ul> </ul> <article> <nav> <header> <main> <td> <br> </a> word &amp;"
        " < <!-- <script> &#99999999999;".split()
        + [
            "<div class=a>",
            "<div class=b>",
            "<a href=x>",
            "<span class=ad>",
            "<p>x</p>",
            "<div>y</div>",
            "<h2>z</h2>",
        ]
    ),
    max_size=40,
).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TAG_SOUP, min_size=1, max_size=4))
def test_wrapper_matches_all_training_pages(pages):
    aligner = Aligner()
    parsed_pages = [parse_page(html) for html in pages]
    page_models = [
        build_page_model(page, blocks, aligner) for page, blocks in parsed_pages
    ]
    site_model = reduce(
        lambda acc, page_model: acc.plus(page_model, aligner), page_models
    )
    for (page, blocks), model in zip(parsed_pages, page_models):
        matched_slots = aligner.slots(page, model.wrapper)
        assert len(matched_slots) == len(blocks) and None not in matched_slots
        assert None not in aligner.slots(model.wrapper, site_model.wrapper)
        assert set(select_article_slots(model.wrapper, model, aligner)) <= set(
            range(len(model.slots))
        )


def links(seed):
    return "".join(
        f'<li><a href="/{word}">{word}</a></li>'
        for word in make_random_text(seed, 3 + seed % 4).split()
    )


def marked_page(seed, title, body):
    return (
        f'<!DOCTYPE html><html><head><title>{title}</title><script>x="</p>"</script></head><body>'
        f"<header><h1>The Site</h1><nav><ul>{links(seed)}</ul></nav></header><div class='cookie-notice'>Accept?</div>"
        f"<form><main><article><header><h1>{title}</h1><p>By nobody</p></header>{body}"
        f"<div class=ad>{make_random_text(seed, 9)}</div>"
        f"<section id=comments><article><p>{make_random_text(-seed, 400)}</p></article></section></article></main></form>"
        f"<aside>{make_random_text(seed + 1, 300)}</aside><footer>&copy; {seed}</footer>"
    )


def unmarked_page(seed, title, body):
    """Build a page whose long intro and last paragraph can only be identified as boilerplate by comparing pages."""
    replies = "".join(
        f"<div class=k7><div>n{n}</div><p>{make_random_text(seed + n, 40)}</p></div>"
        for n in range(seed % 4)
    )
    teaser = f"<div class=k2>{make_random_text(seed, 6)}</div>" * (seed % 2)
    return (
        f"<body><div class=k0><ul>{links(seed)}</ul></div><div class=k1><p>{make_random_text(77, 500)}</p></div>{teaser}"
        f"<div class=k3><div class=k4><h2>{title}</h2>{body}<p>Tell your friends.</p></div>"
        f"<div class=k6>{replies}</div></div><div class=k8>Page {seed}</div></body>"
    )


@pytest.fixture(scope="module")
def sites():
    rows, expected = [], []
    for seed in range(60):
        title, paragraphs = make_random_text(seed, 4), [
            make_random_text(seed * 9 + n, 25) for n in range(1 + seed % 5)
        ]
        tags = [
            ("p", "p", "blockquote", "h3")[(seed + n * n) % 4] if n else "p"
            for n in range(len(paragraphs))
        ]
        body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, paragraphs))
        layout = (marked_page, unmarked_page)[seed // 30]
        rows.append(
            (
                seed,
                f"https://{layout.__name__}.example/{seed}",
                layout(seed, title, body),
            )
        )
        expected.append((seed, " ".join([title, *paragraphs])))
    return rows, Counter(expected)


def test_extracts_articles_without_boilerplate(spark, sites):
    assert (
        to_multiset(extract_main_text(frame(spark, sites[0])), "page_id", "text")
        == sites[1]
    )


def test_wrappers_are_partition_independent_and_generalise_to_new_pages(spark, sites):
    train_pages = frame(spark, sites[0][::2])
    wrappers = infer_wrappers(train_pages.repartition(5))
    assert to_multiset(wrappers, *wrappers.columns) == to_multiset(
        infer_wrappers(train_pages.coalesce(1)), *wrappers.columns
    )
    test_rows = [
        (page_id, url, html.replace("ba", "zu")) for page_id, url, html in sites[0][:30]
    ]
    expected = Counter(
        (page_id, text.replace("ba", "zu"))
        for page_id, text in sites[1]
        if page_id < 30
    )
    assert (
        to_multiset(
            extract_main_text(frame(spark, test_rows), wrappers), "page_id", "text"
        )
        == expected
    )


def render_each(template, texts):
    return "".join(map(template.format, texts))


LAYOUTS = {
    "comments beside the body": lambda title, paragraphs, boilerplate: (
        f"<div class=a><h1>{title}</h1><div class=b>{render_each('<p>{}</p>', paragraphs)}</div>"
        f"<div class=c>{render_each('<div class=d><h4>name</h4><p>{}</p></div>', boilerplate)}</div></div>"
    ),
    "comments and a box in the article": lambda title, paragraphs, boilerplate: (
        f"<article><h1>{title}</h1><p>{paragraphs[0]}</p><div class=e>{boilerplate[0][:30]}</div>"
        f"{render_each('<p>{}</p>', paragraphs[1:])}<ol>{render_each('<li><div>name</div><p>{}</p></li>', boilerplate)}</ol></article>"
    ),
    "boxes as paragraphs": lambda title, paragraphs, boilerplate: (
        f"<div class=a><h2>{title}</h2>{render_each('<div>{}</div>', paragraphs)}</div><div class=c><p>{boilerplate[0]}</p></div>"
    ),
    "a body in two parts": lambda title, paragraphs, boilerplate: (
        f"<div class=a><div class=b><h2>{title}</h2><p>{paragraphs[0]}</p></div><div class=ad>{boilerplate[0]}</div>"
        f"<div class=b>{render_each('<p>{}</p>', paragraphs[1:])}</div></div><div class=c>{boilerplate[1]}</div>"
    ),
    "a table": lambda title, paragraphs, boilerplate: (
        f"<table><tr><td>{render_each('<a href=x>{}</a><br>', boilerplate)}<td><h1>{title}</h1>{render_each('{}<br><br>', paragraphs)}"
        f"<td><p>{boilerplate[0]}</table>"
    ),
    "no names at all": lambda title, paragraphs, boilerplate: (
        f"<div><div><h1>{title}</h1>{render_each('<p>{}</p>', paragraphs)}</div><div><h3>More</h3><p>{boilerplate[0]}</p></div>"
        f"</div><div><p>{boilerplate[1]}</p></div>"
    ),
}


def test_extracts_articles_from_layouts_without_markup_hints(spark):
    rows, expected = [], []
    for page_id, ((name, layout), seed) in enumerate(
        product(LAYOUTS.items(), range(8))
    ):
        title = make_random_text(seed, 4)
        paragraphs = [make_random_text(seed * 9 + n, 40) for n in range(2 + seed % 4)]
        html = layout(
            title,
            paragraphs,
            [make_random_text(seed * 9 + n + 500, 25) for n in range(2 + seed % 3)],
        )
        rows.append(
            (
                page_id,
                f"http://{name.replace(' ', '-')}.example/{seed}",
                f"<ul>{links(seed)}</ul>{html}",
            )
        )
        expected.append((rows[-1][1], " ".join([title, *paragraphs])))
    assert to_multiset(extract_main_text(frame(spark, rows)), "url", "text") == Counter(
        expected
    )


def test_removes_boilerplate_from_middle_of_long_article(spark):
    rows, expected = [], []
    for seed, n_paragraphs in enumerate([2, 4, 6, 8, 40]):
        title = make_random_text(seed, 4)
        paragraphs = [make_random_text(seed * 100 + n, 25) for n in range(n_paragraphs)]
        blocks = [
            *paragraphs[: n_paragraphs // 2],
            "Tell your friends.",
            *paragraphs[n_paragraphs // 2 :],
        ]
        rows.append(
            (
                seed,
                f"http://site.example/{seed}",
                f"<article><h1>{title}</h1>{render_each('<p>{}</p>', blocks)}",
            )
        )
        expected.append((seed, " ".join([title, *paragraphs])))
    assert to_multiset(
        extract_main_text(frame(spark, rows)), "page_id", "text"
    ) == Counter(expected)


def test_handles_edge_case_pages(spark):
    paragraphs = [make_random_text(n, 20) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("bare  text", "bare text"),
        ("<nav>only a menu</nav><!-- and a comment <p>", ""),
        ("<p>A&amp;B &lt;p&gt; &#233;\n\t&#x1F642;", "A&B <p> é 🙂"),
        ("<article><p><b>bo</b>ld<br>next<p>1 < 2</article>", "bold next 1 < 2"),
        (
            "<p title='a > b'>see <a href=x>this link</a><span hidden>not this</span></p><p>cut <b",
            "see this link cut",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article>" + "".join(f"<p>{text}</p>" for text in paragraphs),
            " ".join(paragraphs),
        ),
    ]
    rows = [
        (page_id, f"http://host{page_id}.example" if page_id % 2 else None, html)
        for page_id, (html, _) in enumerate(cases)
    ]
    duplicate_rows = [
        (
            None,
            "HTTP://Same.example:80/?a",
            f"<nav>{n % 5}</nav><h1>Same</h1><p>every time",
        )
        for n in range(6)
    ]
    expected = [
        *((page_id, text) for page_id, (_, text) in enumerate(cases)),
        *[(None, "Same every time")] * 6,
    ]
    assert to_multiset(
        extract_main_text(frame(spark, rows + duplicate_rows)), "page_id", "text"
    ) == Counter(expected)
