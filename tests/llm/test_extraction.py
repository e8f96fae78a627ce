"""All sites, articles and reader comments in these tests are synthetic."""

import html
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tastevin.llm import jobs
from tastevin.llm.extraction import extract_text, infer_wrappers, main_text
from tastevin.llm.markup import parse_page
from tastevin.llm.wrappers import generalise, pack, prune_wrapper, unpack
from tests.llm.corpora import TextGenerator, pages, read_sample_rows
from tests.support import collect_sorted

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header>{notice}<main><article>
        <header><h1>{title}</h1></header>{body}<div class="share-bar">{short}</div></article>
        <section id="comments">{comments}</section></main><aside>{advert}</aside>
        <footer>{short}</footer>""",
    "named": """<div id="top">{menu}</div>{notice}<div class="page has-sidebar"><div class="post">
        <h1>{title}</h1><div class="entry">{body}<div class="ad-slot">{advert}</div></div></div>
        <div class="sidebar">{advert}</div></div><div class="comment-list">{comments}</div>""",
    "titled": """<div class="site-header"><h1>The Site</h1>{menu}</div>{notice}
        <div class="entry-header"><h1>{title}</h1><p>{short}</p></div><div>{body}</div>
        <div id="replies">{comments}</div><div class="sponsor">{advert}</div>""",
    "obscure": """<div class="qa">{menu}</div>{notice}<div class="qb"><div class="qc">
        <h1>{title}</h1>{body}<div class="qd">Do tell your friends about us.</div></div>
        <div class="qe">{comments}</div><div class="qf">{advert}</div></div>
        <div class="qg">All of this is ours.</div>""",
    "bare": """<div>{menu}</div>{notice}<div><h2>{title}</h2>{body}</div><div>{comments}</div>
        <div>{advert}</div><div>All of this is ours.</div>""",
    "tables": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<div class="zz">{comments}
        </div><td>{advert}<tr><td>All of this is ours.</table></form>""",
}


def generate_site(layout, num_pages=12, seed=0):
    """Generate (HTML, expected article text) pairs for the given layout."""
    generator = TextGenerator(seed)
    randint, site_pages = generator.random.randint, []
    for i in range(num_pages):
        title = generator.text(4)
        blocks = [("p", generator.text(randint(20, 90))) for _ in range(randint(2, 9))]
        if i % 3 == 0:
            blocks.insert(1, ("h2", generator.text(3)))
        if i % 4 == 1:
            blocks.insert(2, ("blockquote", generator.text(12)))
        if i == 5:
            blocks = [("p", "tiny")]
        comments = [
            (generator.text(1), generator.text(randint(5, 60)))
            for _ in range(randint(0, 6))
        ]
        source = LAYOUTS[layout].format(
            menu="".join(
                f"<li><a href='/'>{generator.text(2)}</a>" for _ in range(randint(3, 7))
            ),
            notice="<div>We count our visitors. Stay if you agree.</div>" * (i % 2),
            title=title,
            body="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
            comments="".join(
                f"<div><h5>{author}</h5><p>{comment}</p></div>"
                for author, comment in comments
            ),
            advert=generator.text(randint(5, 25)),
            short=generator.text(3),
        )
        site_pages.append((source, " ".join([title, *(text for _, text in blocks)])))
    return site_pages


def induce_wrapper(sources):
    return reduce(generalise, (parse_page(source)[0] for source in sources))


@pytest.mark.parametrize(
    ("sources", "expression"),
    [
        (["<h1>a</h1><pre>x</pre>", "<h1>b</h1><pre>x</pre>"], "h1[#] pre[=]"),
        (["<h1>a</h1><pre>x</pre>", "<h1>a</h1>"], "h1[=] pre[=]?"),
        (["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"], "div[#]+"),
        (["<h1>a</h1>", "<h1>a</h1><div>c</div><div>d</div>"], "h1[=] div[#]*"),
        (["<dt>k<dd>a", "<dt>k<dd>b<dt>k<dd>c", "<dt>k<dd>d"], "(dt[=] dd[#])+"),
    ],
)
def test_mismatches_become_slots_optionals_and_repeated_groups(sources, expression):
    assert unpack(pack(induce_wrapper(sources))).expression() == f"page[{expression}]"


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(4))
def test_wrapper_extracts_article_from_every_layout(layout, seed):
    sources, articles = zip(*generate_site(layout, seed=seed))
    wrapper = induce_wrapper(sources)
    assert tuple(main_text(source, wrapper) for source in sources) == articles


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a<b>b</b>&amp;lt;&#x1F600;&nbsp;\n c<br>d<p>e &copy", "ab&lt;😀 c d e ©"),
        (
            "<title>t</title><script>x='</p><p>'</script><!-- <p>c --><p title='>'>1 < 2",
            "1 < 2",
        ),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        ("<article><p>kept<p hidden>gone<form>gone</form><style>never closed", "kept"),
        ("just text", "just text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<h2>a</h2><p>b</p>" * 5000, " ".join(["a b"] * 5000)),
        ("a&#" + "9" * 5000 + ";", "a\ufffd"),
        (None, ""),
    ],
    ids=range(9),
)
def test_handles_malformed_and_pathological_html(source, text):
    assert main_text(source) == text == main_text(source, induce_wrapper([source] * 3))


BOX_TEMPLATES = {
    "table": '<div class="table-wrap"><table><tr><td>{}</td><td>{}</td></tr></table></div>',
    "example": '<div class="example"><h3>{}</h3><pre>{}</pre></div>',
}


def strip_tags(source):
    return " ".join(re.sub("<[^>]*>", " ", source).split())


def generate_article_with_boxes(num_sections, box_type, box_positions, seed=0):
    """Generate an article with a content box after each section index in `box_positions`."""
    generator = TextGenerator(seed)
    parts = [f"<h1>{generator.text(4)}</h1>"]
    for i in range(num_sections):
        parts.append(f"<h2>{generator.text(3)}</h2>")
        parts += [f"<p>{generator.text(30)}</p>" for _ in range(1 + (i == 0))]
        parts += [
            BOX_TEMPLATES[box_type].format(generator.text(3), generator.text(8))
            for _ in range(box_positions.count(i))
        ]
    return f"<article>{''.join(parts)}</article>"


@pytest.mark.parametrize("after", [(3, 15), (7, 7)], ids=["apart", "adjacent"])
@pytest.mark.parametrize("box", BOX_TEMPLATES)
@pytest.mark.parametrize("sections", [20, 25, 200])
def test_preserves_content_boxes_at_any_article_length(sections, box, after):
    sources = [
        generate_article_with_boxes(sections, box, after, seed) for seed in range(3)
    ]
    assert (
        main_text(sources[0])
        == strip_tags(sources[0])
        == main_text(sources[0], induce_wrapper(sources))
    )


@pytest.mark.parametrize("box", BOX_TEMPLATES)
def test_pruned_wrapper_preserves_content_boxes_across_mixed_article_lengths(box):
    sources = [
        generate_article_with_boxes(n, box, (3, n - 4), seed=n)
        for n in (200, 20, 12, 25, 1000)
    ]
    wrapper = prune_wrapper(induce_wrapper(sources))
    assert [main_text(source, wrapper) == strip_tags(source) for source in sources] == [
        True
    ] * 5


@pytest.mark.parametrize("opening", ["<div>", "<div><a href='/'>up</a>", "<ul><li>"])
@pytest.mark.parametrize("depth", [5, 70, 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth, opening):
    source = f"""{opening * depth}<nav>menu</nav><article><h1>Title</h1><p>one</p>
        <div class="advert">buy</div><p>two</p></article><div>weather</div><footer>ours</footer>"""
    assert main_text(source) == "Title one two"
    assert (
        main_text(source, unpack(pack(induce_wrapper([source] * 2)))) == "Title one two"
    )


@pytest.mark.parametrize("opening", ["<div>", "<div>x"])
@pytest.mark.parametrize("depth", [5, 70, 5000])
def test_deeply_nested_element_does_not_close_its_ancestors(depth, opening):
    comments_html = (
        f"<div class='comments'>{opening * depth}said{'</div>' * depth}more</div>"
    )
    source = f"<div><p>one two three</p><p>four five six</p>{comments_html}<p>end</p></div><div>ours</div>"
    assert main_text(source) == "one two three four five six end"


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from("<div> </div> <p> <li> <h2> </h2> <td> <b> a bc <br>".split())
)


@settings(max_examples=300, deadline=None)
@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=2, max_size=6))
def test_wrapper_alignment_covers_each_block_exactly_once(sources):
    page, blocks = parse_page(sources[0], numbered=True)
    matched = generalise(prune_wrapper(induce_wrapper(sources[1:]), 12), page)
    assert sorted(i for term in matched.walk() for i in term.blocks) == list(
        range(len(blocks))
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=2, max_size=6))
def test_time_and_memory_optimisations_do_not_change_alignment(sources):
    expected = induce_wrapper(sources)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tastevin.llm.wrappers._SCORES_IN_MEMORY", 1)
        patch.setattr("tastevin.llm.wrappers._FEW_PEERS", 0)
        assert induce_wrapper(sources) == expected


def test_infers_wrapper_per_host_and_preserves_edge_case_rows(spark):
    rows, expected = [], []
    for layout in LAYOUTS:
        for source, article in generate_site(layout):
            rows.append((len(rows), f"https://{layout}.example/{len(rows)}", source))
            expected.append((*rows[-1][:2], article))
    rows += [
        rows[0],
        (None, None, "<p>alone"),
        (-1, "http://bare.example", None),
        (-2, "", ""),
    ]
    expected += [
        expected[0],
        (None, None, "alone"),
        (-1, "http://bare.example", ""),
        (-2, "", ""),
    ]
    pages_df = pages(spark, rows).withColumns(
        dict.fromkeys(("host", "wrapper", "text"), lit(1))
    )
    wrappers_df = infer_wrappers(pages_df)
    assert Counter(collect_sorted(extract_text(pages_df, wrappers_df))) == Counter(
        expected
    )
    assert collect_sorted(wrappers_df) == collect_sorted(
        infer_wrappers(pages_df.coalesce(1))
    )


def generate_large_article(seed, table_class="figures"):
    """Generate an article whose wrapper has more than 2,500 terms."""
    rows = [f"<tr><td>key {seed} {i}<td>value {seed} {i}" for i in range(500)]
    table_bodies = "".join(
        f"<tbody>{''.join(rows[i : i + 20])}</tbody>" for i in range(0, 500, 20)
    )
    return f"<article><p>{TextGenerator(seed).text(40)}</p><table class='{table_class}'>{table_bodies}</table>"


NOTICE = "<div><div>Do tell your friends about us.</div></div>"


def test_pruning_keeps_terms_shared_by_all_pages():
    wrapper = induce_wrapper(
        [generate_large_article(seed) + NOTICE for seed in range(3)]
    )
    assert len(list(prune_wrapper(wrapper).walk())) == len(list(wrapper.walk())) > 2500


def test_pruning_prefers_shallow_terms_and_constant_text_on_frequency_ties():
    large_wrapper = induce_wrapper(
        [generate_large_article(seed) + NOTICE for seed in range(2)]
    )
    wrapper = prune_wrapper(
        generalise(large_wrapper, induce_wrapper(["<h1>other</h1>"] * 2)), 10
    )
    assert (
        wrapper.expression()
        == "page[article[p[#] table.figures[tbody[]] div[div[=]]]? h1[=]?]"
    )


def test_removes_boilerplate_notices_from_large_pages(spark):
    rows, expected = [], []
    for i in range(8):
        hosts = {
            "always": ("a", 1),
            "sometimes": ("a", i % 2),
            "two-layouts": ("ab"[i % 2], 1),
        }
        for host, (table_class, has_notice) in hosts.items():
            article = generate_large_article(i, table_class)
            rows.append(
                (
                    len(rows),
                    f"https://{host}.example/{i}",
                    article + NOTICE * has_notice,
                )
            )
            expected.append(strip_tags(article))
    actual = [row.text for row in sorted(extract_text(pages(spark, rows)).collect())]
    assert sum(
        text == article for text, article in zip(actual, expected, strict=True)
    ) == len(rows)


def test_empty_input_returns_empty_output(spark):
    assert extract_text(pages(spark, [])).collect() == []


def test_job_extracts_article_element_from_sample_pages(spark, corpus_dir):
    expected = []
    for page_id, url, source in read_sample_rows(
        corpus_dir, "pages", "page_id", "url", "html"
    ):
        article_html = re.search("(?s)<article>(.*)</article>", source)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_sorted(jobs.main_text(spark, corpus_dir))) == sorted(expected)
