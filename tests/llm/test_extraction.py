"""Tests for alignment-based wrapper induction and boilerplate removal."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_sorted, generate_text
from wattledger.llm.extraction import extract_main_text, infer_wrappers
from wattledger.llm.markup import parse
from wattledger.llm.wrappers import WrapperNode, align, build_page_wrapper, main_text

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}"
    "</h1></header>{body}<div class='ad-slot'>{noise}</div><footer>{noise}</footer></article>"
    "<section id=comments><article>{noise}</article></section></main><aside>{noise}</aside>",
    "named": "<form><div class=cookieNotice>{noise}</div><div class=with-sidebar><div class=post>"
    "<h1>{title}</h1>{body}<form>{noise}</form></div><div class=sidebar>{noise}</div></div></form>",
    "opaque": "<div class=a>{links}</div><div class=b><div class=c>{noise}</div><div class=d><h2>"
    "{title}</h2><div class=e>Please rate this story</div>{body}<ul>{links}</ul></div><div class=f>"
    "{records}</div></div><div class=g>{legal}</div>",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{noise}</table>"
    "<div>{legal}</div>",
}


def generate_site(layout, num_pages):
    """Yield the HTML and expected main text of random pages with the given layout."""
    rng = random.Random(layout)
    legal_text = generate_text(rng, 300)
    for _ in range(num_pages):
        title, paragraphs = generate_text(rng, 4), [
            generate_text(rng, 30) for _ in range(rng.randrange(1, 6))
        ]
        comment_template = (
            "<div class=r><div class=w>{}</div><div class=s>{}</div></div>"
        )
        comments = [
            (generate_text(rng, 2), generate_text(rng, 20))
            for _ in range(rng.randrange(6))
        ]
        html = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            links="".join(
                f"<li><a href=/>{generate_text(rng, 3)}</a>"
                for _ in range(rng.randrange(2, 9))
            ),
            records="".join(comment_template.format(*fields) for fields in comments),
            noise=generate_text(rng, 8),
            legal=legal_text,
        )
        yield html, " ".join([title, *paragraphs])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_extracts_main_text_from_all_layouts(spark, configure, broadcast_bytes):
    configure("spark.wattledger.max_broadcast_bytes", broadcast_bytes)
    samples = [
        (layout, *page) for layout in LAYOUTS for page in generate_site(layout, 40)
    ]
    rows = [
        (n, f"https://{page[0]}.Example.org:8/{n}", page[1])
        for n, page in enumerate(samples)
    ]
    actual = extract_main_text(spark.createDataFrame(rows, ["page_id", "url", "html"]))
    assert [row["text"] for row in collect_sorted(actual, "page_id")] == [
        text for *_, text in samples
    ]


def test_template_detection_is_robust_to_duplicate_and_outlier_pages(spark):
    samples = list(generate_site("opaque", 12))
    outlier = samples[0][0].replace("Please rate this story", "Late news")
    rows = (
        [("//a/", html) for html, _ in samples]
        + [("//b/", samples[1][0])] * 9
        + [("//a/", outlier)]
    )
    rows += [
        ("//c/", f"<nav>{n}</nav><article><h1>Same</h1><p>story</article>")
        for n in range(9)
    ]
    pages = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["id", "url", "html"]
    )
    texts = [
        row["text"]
        for row in collect_sorted(extract_main_text(pages.repartition(5)), "id")
    ]
    assert texts[:12] == [text for _, text in samples]
    assert all(texts[12:21]) and "Late news" in texts[21]
    assert texts[22:] == ["Same story"] * 9


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize(("blocks", "layouts"), [(600, 1), (200, 6), (100, 36)])
def test_detects_boilerplate_on_hosts_with_large_or_many_layouts(
    spark, blocks, layouts, partitions
):
    samples = list(generate_site("opaque", 36))
    rows = []
    for page_id, (html, _) in enumerate(samples):
        rng = random.Random(page_id * layouts // len(samples))
        class_names = ["".join(rng.choices("bcdfgh", k=12)) for _ in range(blocks)]
        spacers = "".join(f"<div class={name}></div>" for name in class_names)
        notice_tag = f"<div class=e{'uvwxyz'[page_id // 6]}>"
        rows.append(
            (page_id, "//a/", spacers + html.replace("<div class=e>", notice_tag))
        )
    pages = spark.createDataFrame(rows, ["id", "url", "html"]).repartition(partitions)
    assert [row["text"] for row in collect_sorted(extract_main_text(pages), "id")] == [
        t for _, t in samples
    ]
    assert WrapperNode.from_json(infer_wrappers(pages).first().wrapper).pages == len(
        samples
    )


def test_infers_text_slots_and_optional_and_repeated_elements(spark):
    htmls = [
        "<nav>x</nav><h1>A</h1><dl><dt>a<dd>b</dl><p>one</p>",
        "<nav>y</nav><h1>B</h1><h2>sub</h2><dl><dt>c<dd>d<dt>e<dd>f</dl><p>two<p>three",
    ]
    pages = spark.createDataFrame([("//h/", html) for html in htmls], ["url", "html"])
    (row,) = infer_wrappers(pages).collect()
    assert row.host == "h"
    assert (
        row.pattern
        == str(WrapperNode.from_json(row.wrapper))
        == (
            "<body><nav/><h1>#text</h1>(<h2>#text</h2>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
            "(<p>#text</p>)+</body>"
        )
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>un<b>bro</b>ken<br>line \n\t two<P>next", "unbroken line two next"),
        (
            "<p>a &amp;lt; b &#233;&#x1F600; &copy 1 < 2 &am</p>",
            "a &lt; b é😀 © 1 < 2 &am",
        ),
        (
            "<script>x='</p>'</script><!-- <p>no --><style>p{}</style><p title='a>b'>yes",
            "yes",
        ),
        (
            "<title>no</title><p>one<span hidden><span>x</span>y</span> two</div></p>",
            "one two",
        ),
        (
            "<article><p><a href=x>only a link</a></p><p>and text</article>",
            "only a link and text",
        ),
        ("<article>" + "<div>deep " * 3000, " ".join(["deep"] * 3000)),
        ("<p>cut &#" + "9" * 5000 + "; off<a href='", "cut � off"),
        ("<nav>menu</nav><article></article><footer>foot</footer>", ""),
    ],
    ids=[
        "inline",
        "references",
        "raw",
        "hidden",
        "link",
        "deep",
        "broken",
        "no article",
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert main_text(build_page_wrapper(parse(html))) == text


TOKENS = "<p> </p> <h2> <div> </div> <ul> <li> </ul> <pre> </pre> w w".split()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TOKENS)), min_size=1, max_size=4))
def test_alignment_preserves_article_text_and_order(pages):
    wrapper_json = None
    for page_id, tokens in enumerate(pages):
        tokens = [
            f" w{page_id}.{n} " if token == "w" else token
            for n, token in enumerate(tokens)
        ]
        page = build_page_wrapper(parse("<article>" + "".join(tokens)))
        page = (
            align(page, WrapperNode.from_json(wrapper_json)) if wrapper_json else page
        )
        assert main_text(page) == " ".join(
            token.strip() for token in tokens if "<" not in token
        )
        wrapper_json = page.to_json()
