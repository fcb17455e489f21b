"""All pages in these tests are synthetic, and none appear in the labelled training data."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from orderlake.llm.decision_tree import Split
from orderlake.llm.html_blocks import text_blocks
from orderlake.llm.main_text import fit_block_tree, labelled_blocks, with_main_text
from tests.llm.corpora import generate_text, with_conflicting_columns

MENU = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/b'>Shop</a></ul>"
LAYOUTS = [
    "<html><head><title>{title}</title><style>p {{}}</style><script>x = '</p>'</script></head>"
    "<body class='sidebar-left'><header><h1>Site</h1><nav>{menu}</nav></header>"
    "<div class='cookie-bar'>{filler}</div><main><article><h1>{title}</h1>{body}"
    "<section id='comments'><article><p>{filler}</p></article></section></article>"
    "<aside>{filler}</aside></main><form><label>Name</label></form><footer>{filler}</footer>",
    "<div id='header'>Site{menu}</div><div class='has-sidebar'><div class='post'><h2>{title}</h2>"
    "<div class='adBox'>{filler}</div>{body}</div><div class='c7'>{filler}</div></div>"
    "<p class='notice'>{filler}<div id=footer>&copy; Site</div>",
    "<div>{menu}</div><div>{filler}</div><article><h1>{title}</h1>{body}"
    "<p hidden>{filler}</p><!-- {filler} --></article><div>{filler}</div>",
    "{menu}<article><header><h1>{title}</h1><p>By Someone</p></header>{body}</article>{menu}",
]
MISLEADING_LAYOUTS = {
    "a form around the page": "<form><div>{menu}</div><div id='content'><h1>{title}</h1>{body}"
    "</div><div id='footer'>{filler}</div></form>",
    "a wrapper named after its sidebar": "<div class='layout sidebar-right'><div class='story'>"
    "<h1>{title}</h1>{body}</div><div class='sidebar'><h1>About</h1>{filler}</div></div>",
    "a story open for comments": "<article class='post comments-open'><h1>{title}</h1>{body}"
    "</article><div class='comments'><p>{filler}</p></div><div>{filler}</div>",
    "a menu that is never closed": "<nav>{menu}<article><h1>{title}</h1>{body}</article>{filler}",
    "more in main than the story": "<main><div>{filler}</div><article><h2>{title}</h2>{body}"
    "</article><section><h3>Responses</h3><p>{filler}</p></section></main>",
    "comments as nested articles": "<article><h1>{title}</h1>{body}<article><p>{filler}</article>",
    "the body as a nested article": "<article><h1>{title}</h1><article>{body}</article></article>",
    "teasers as articles": "<article><h2>{title}</h2>{body}</article>"
    "<article><h2><a href='/next'>Another story</a></h2><p>{filler}</p></article>",
    "a headline outside": "{menu}<h1>{title}</h1><div itemprop='articleBody'>{body}</div>{filler}",
    "a header with content": "<header><div class='header-content'><h1>Site</h1></div></header>"
    "<article><h1>{title}</h1>{body}</article>",
    "a banner with the only h1": "<div class='banner'><h1>Site</h1><p>{filler}</p></div>"
    "<div class='post'><h2>{title}</h2>{body}</div>",
}
NON_SEMANTIC_LAYOUT = "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{menu}</div><div>By Site</div>"


def extract_texts(spark, pages, tree=None):
    pages_df = spark.createDataFrame([(page,) for page in pages], "html string")
    pages_df = with_conflicting_columns(pages_df).withColumn("text", lit(0))
    return [row.text for row in with_main_text(pages_df, tree).collect()]


def article(layout, seed, min_words):
    rng = random.Random(seed)
    title = generate_text(seed, rng.randrange(1, 12))
    paragraphs = [
        generate_text(rng.random(), rng.randrange(min_words, 90))
        for _ in range(1 + seed % 6)
    ]
    body = "".join(
        f"<p>{text}" + rng.choice(["</p>", "", "<br>"]) for text in paragraphs
    )
    page = layout.format(
        menu=MENU, title=title, body=body, filler=generate_text(-seed, 1 + seed % 60)
    )
    return page, "\n".join([title, *paragraphs])


def test_extracts_exact_article_text_from_semantic_layouts(spark):
    pages, texts = zip(
        *(article(layout, seed, 1) for layout in LAYOUTS for seed in range(100))
    )
    assert extract_texts(spark, pages) == list(texts)


@pytest.fixture(scope="module")
def default_tree(spark):
    return fit_block_tree(labelled_blocks(spark))


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS.values(), ids=MISLEADING_LAYOUTS)
def test_headline_takes_precedence_over_misleading_markup(spark, default_tree, layout):
    pages, texts = zip(*(article(layout, seed, 1) for seed in range(60)))
    assert extract_texts(spark, pages, default_tree) == list(texts)


def test_word_and_link_features_identify_articles_in_non_semantic_markup(spark):
    pages, texts = zip(*(article(NON_SEMANTIC_LAYOUT, seed, 15) for seed in range(100)))
    assert (
        sum(
            actual == expected
            for actual, expected in zip(extract_texts(spark, pages), texts)
        )
        >= 90
    )


def test_extracts_text_from_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    expected = {
        None: "",
        "": "",
        MENU: "",
        f"<nav><h1>Site</h1>{MENU}</nav><article></article><footer>All rights reserved": "",
        "<article>a&amp;b &lt;p&gt;\n\t&#233;&copy; <b>bo</b>ld<br>end": "a&b <p> é© bold end",
        "<article><p>one<![bad]]> two</i></div><p>three <script>cut off": "one two\nthree",
        "<article>1 < 2 &amp": "1 < 2 &",
        f"<article>&#{'9' * 5000}; cut" + " <a href" * 50_000: "\ufffd cut",
        f"<article>{'<div><b>' * 20_000}{long_text}": long_text,
    }
    assert extract_texts(spark, [*expected, *expected]) == [*expected.values()] * 2
    assert extract_texts(spark, []) == []


def test_tree_fits_labels_and_uses_adjacent_block_features(spark):
    def get_features(node):
        is_split = isinstance(node, Split)
        return (
            {node.feature} | get_features(node.at_most) | get_features(node.above)
            if is_split
            else set()
        )

    labelled_df = labelled_blocks(spark)
    assert any(
        name.startswith(("previous", "next"))
        for name in get_features(fit_block_tree(labelled_df))
    )
    headings_only_tree = fit_block_tree(
        labelled_df.withColumn("content", col("heading") > 0)
    )
    assert extract_texts(
        spark, ["<h2>Title</h2><p>Words of the body"], headings_only_tree
    ) == ["Title"]
    assert fit_block_tree(labelled_df.limit(0)) is False


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&#;![]-?='\" \0pa9", "<li>", "<td ", "script", "CDATA"])
    )
)
def test_parses_arbitrary_markup_into_trimmed_blocks(fragments):
    assert all(
        block["text"] == block["text"].strip()
        for block in text_blocks("".join(fragments))
    )
