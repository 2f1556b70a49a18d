"""Tests for main-text extraction using HTML markup and per-host templates. All sites are synthetic."""

from itertools import product

import pytest

from stridelake.llm.html_extraction import infer_templates, extract_main_text
from stridelake.llm.html_pages import Page
from tests.compare import assert_rows
from tests.llm.corpus import ZipfTextGenerator, with_clashing_columns
from tests.tables import create_df


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, "url string, html string", [row[:2] for row in rows])
    )


def assert_articles(spark, rows, templates=None):
    extracted_df = extract_main_text(pages(spark, rows), templates)
    assert_rows(
        extracted_df.select("url", "text"),
        [(url, "\n\n".join(blocks)) for url, _, blocks in rows],
    )


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def unmarked_site(prose, n):
    """Build a page with bare divs, a fixed notice longer than most articles, and a fixed line inside the article."""
    article = [prose.text(4 + 30 * (n % 3)) for _ in range(1 + n % 4)]
    html = (
        f"<body><div><a href=/>Home</a> Welcome!</div><div>{to_html_paragraphs([*article, 'Tell your friends.'])}</div>"
        f"<div>{prose.text(6)}</div><div>{'These terms apply to everybody. ' * 40}</div>"
    )
    return f"https://Plain.example.org/{n}", html, article


def commented_site(prose, n):
    """Build a page with opaque class names, an optional promo box, and comments that may be longer than the article."""
    title = prose.text(5)
    article = [prose.text(40) for _ in range(2 + n % 2)]
    promo_box = (
        f"<div class=k4><h4>Also worth reading</h4><p>{prose.text(9)}</p></div>"
        * (n % 2)
    )
    comments = "".join(
        f"<div class=k6><h5>{prose.text(1)}</h5><p>{prose.text(30)}</p></div>"
        for _ in range(n % 7)
    )
    html = (
        f"<div class=ka><ul><li><a href=#>{prose.text(2)}</a></ul></div>"
        f"<div class=kb><h1>{title}</h1><p>{article[0]}</p>{promo_box}{to_html_paragraphs(article[1:])}</div>"
        f"<div class=kc><h3>What readers say</h3>{comments}</div>"
    )
    return f"http://user@talk.example.org:8080/post?id={n}", html, [title, *article]


def sectioned_site(prose, n):
    """Build a page with a separate headline container, a sectioned body, and replies without a heading."""
    title = prose.text(12)
    sections = [[prose.text(2), prose.text(25)] for _ in range(1 + n % 3)]
    body = "".join(
        f"<div class=s><h2>{heading}</h2><p>{text}</p></div>"
        for heading, text in sections
    )
    html = f"<div><div class=t><h1>{title}</h1></div><div class=u>{body}</div><div class=v>{prose.text(9)}</div></div>"
    return (
        f"https://news.example.org/{n}",
        html,
        [title, *(block for section in sections for block in section)],
    )


def table_site(prose, n):
    article = [prose.text(50)]
    return (
        f"old.example.org/{n}",
        f"<table><tr><td>{prose.text(5)}<td>{article[0]}<tr><td>Est. 1999</table>",
        article,
    )


def copied_site(prose, n):
    """Build a page for a site where a third of the pages contain the same article."""
    article = (
        [prose.text(20), prose.text(20)] if n % 3 else ["The same story", "told again"]
    )
    html = f"<!-- {n} --><div>Masthead</div><div>{to_html_paragraphs(article)}</div>"
    return f"https://copies.example.org/{n}", html, article


@pytest.mark.parametrize("cluster", [False, True])
def test_templates_extract_articles_without_semantic_markup(spark, request, cluster):
    if cluster:
        request.getfixturevalue("as_on_a_cluster")
    prose = ZipfTextGenerator()
    page_builders = (
        unmarked_site,
        commented_site,
        sectioned_site,
        table_site,
        copied_site,
    )
    assert_articles(
        spark, [build_page(prose, n) for build_page in page_builders for n in range(24)]
    )


def test_infers_template_for_rare_layout_but_not_duplicated_article(
    spark, as_on_a_cluster
):
    prose = ZipfTextGenerator()
    rows = [commented_site(prose, n) for n in range(150)] + [
        unmarked_site(prose, n) for n in range(12)
    ]
    title, *body = article = [
        prose.text(5),
        prose.text(40),
        prose.text(40),
        prose.text(10),
    ]
    duplicate = f"<div class=kb><h1>{title}</h1>{to_html_paragraphs(body[:2])}<div class=quote>{body[2]}</div></div>"
    rows += [
        (None, f"{duplicate}<div class=kc>{prose.text(3 + n)}</div>", article)
        for n in range(4)
    ]
    assert_articles(
        spark,
        [(f"https://one.example.org/{n}", *row[1:]) for n, row in enumerate(rows)],
    )


MISLEADING_LAYOUTS = [
    "<form><div class=a>{headline}{body}</div><div class=b>{other}</div></form><form>{other}</form>",
    "<div class=layout-sidebar-right><div class=a>{headline}{body}</div><div class=sidebar>{other}</div></div>",
    "<article class='post comments-open'>{headline}{body}</article><div class=comments>{other}</div>",
    "<main><article>{headline}{body}</article><section><h2>Opinions</h2>{posts}</section></main>",
    "<div class=a>{headline}{body}</div><div class=b>{posts}</div>",
    "<article>{headline}{body}<section>{posts}</section></article>",
    "<article>{headline}{body}<section><h2>{n_replies} opinions</h2>{replies}</section></article>",
    "<div class=a>{headline}<div class=b><a href=/buy>{other}</a></div>{body}</div>",
    "<div class=masthead><h1>Site</h1></div><div class=a><h2>{title}</h2>{body}</div><div><h3>Talk</h3>{replies}</div>",
]


def test_extracts_articles_from_misleading_layouts(spark):
    prose, rows = ZipfTextGenerator(), []
    for (site_id, layout), n in product(enumerate(MISLEADING_LAYOUTS), range(20)):
        title = prose.text(6)
        article = [prose.text(20) for _ in range(1 + n % 3)]
        replies = [f"<p>{prose.text(40)}</p>" for _ in range(n % 5)]
        html = layout.format(
            title=title,
            headline=f"<h1>{title}</h1>",
            body=to_html_paragraphs(article),
            other=prose.text(9),
            posts="".join(f"<article>{reply}</article>" for reply in replies),
            replies="".join(f"<div class=r>{reply}</div>" for reply in replies),
            n_replies=len(replies),
        )
        rows.append(
            (
                f"https://site{site_id}.example.org/{n}",
                f"<title>Site: {title}</title>{html}",
                [title, *article],
            )
        )
    assert_articles(spark, rows)


def test_precomputed_template_removes_boilerplate_from_single_page(spark):
    prose = ZipfTextGenerator()
    training_pages = [unmarked_site(prose, n) for n in range(1, 9)]
    new_page = unmarked_site(prose, 0)
    assert "These terms" in extract_main_text(pages(spark, [new_page])).first().text
    assert_articles(spark, [new_page], infer_templates(pages(spark, training_pages)))


def test_handles_edge_case_pages(spark):
    boilerplate = (
        "<title>T</title><header>Site</header><nav>Menu</nav><div class=cookie-notice>Cookies</div><aside>More</aside>"
        "<script>var t = '</p>';</script><style>p {}</style><!-- <p>old</p> --><form>Name <input></form>"
    )
    semantic_html = (
        f"{boilerplate}<article><header><h1>A &amp; B</h1></header><p>one<b>two</b>\n three<br>four<p>&lt;p&gt; &#233;"
        "<div class=ad>Buy</div><span hidden>x</span><ul><li>a<li>b</ul></article><div id=comments>First!</div>"
    )
    long_article = [
        ZipfTextGenerator().text(50_000),
        *(f"paragraph {n}" for n in range(5_000)),
    ]
    rows = [
        (
            "a.example.org",
            semantic_html,
            ["A & B", "onetwo three four", "<p> é", "a", "b"],
        ),
        ("b.example.org", boilerplate, []),
        *[
            (
                "c.example.org",
                "<p>Every page here</p><p>is the same.</p>",
                ["Every page here", "is the same."],
            )
        ]
        * 4,
        ("d.example.org", to_html_paragraphs(long_article), long_article),
        ("e.example.org", "<div>" * 20_000 + "deep", ["deep"]),
        (
            "f.example.org",
            "<div class=x><p>first</p></div><div class=y><p>other</p></div>",
            ["first"],
        ),
        *(
            (f"g.example.org/{n}", html, [])
            for n, html in enumerate([None, "", " ", "<!--"])
        ),
        (None, "no markup < at all", ["no markup < at all"]),
        ("", "<p>no address", ["no address"]),
    ]
    assert_articles(spark, rows)
    assert extract_main_text(pages(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "html, blocks",
    [
        ('<P title="a > b">kept</P ></div></b>', ["kept"]),
        ("<b><p>bold</b> plain<p>next<hr>last", ["bold plain", "next", "last"]),
        ("one<br>line<br> <br/>another", ["one line", "another"]),
        ("<p>cut<a href='", ["cut"]),
        ("<p>before<script>never closed", ["before"]),
        ("<svg/><p>a<svg><text>drawn</text></svg>b", ["ab"]),
        ("<body class='has-sidebar'><div class='with-sidebar'>text", ["text"]),
        ("&#" + "9" * 5_000 + ";&#00000000065;", ["�A"]),
    ],
    ids=range(8),
)
def test_parses_malformed_markup(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks
