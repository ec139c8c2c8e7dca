import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintwise.llm import jobs
from stintwise.llm.html_text import extract_text, render

LAYOUT_CASES = {
    "<p>one<p>two <b> bold</b>ly<div>three</div><div>four</div>": "one\n\ntwo boldly\n\nthree\nfour",
    "<h1>Top<h2>Next</h1>a<br>b<br><br>c</br>d": "Top\n\nNext\n\na\nb\n\nc\nd",
    "<b>a<p>b</b>c</p>d</p>e": "a\n\nbc\n\nd\n\ne",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>g": "- a\n- b\n  9. c\n  10. d\n      e\n- f\n\ng",
    "<ol reversed><li>a<li hidden>x<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<pre>\n a  b\n\n  <i>c</i></pre>d  e": " a  b\n\n  c\n\nd e",
    "1 < 2 &amp; 3&nbsp;&gt; &#x41;&copy &bogus;": "1 < 2 & 3 > A© &bogus;",
    "<a title='a > b' href=/x/>link</a><img alt=\"<p>\"> end<a href='cut": "link end",
    "<table><tr><th>name<th>n<tr><td>東京<td>14<tr><td>longer<td>3</table>": "name    n\n東京    14\nlonger  3",
    "<table><td colspan=2>a wide one<td>z<tr><td>a<td>b<td>c</table>": "a wide one  z\na  b        c",
    "<table><tr><td rowspan=2>a<td>b<br>c<tr><td>d</table>": "a  b\n   c\n   d",
    "<table>stray<tfoot><td>f<tbody><td>b<thead><td>h<caption>c</table>": "stray\nc\nh\nb\nf",
    "<table><td><table><td>a<td>b<tr><td>c</table><td>d</table>": "a  b  d\nc",
    "<script>if (a<b) s='</p>'</script><style>p{}</style><!-- <p>x --><template><p>x</template>seen": "seen",
    "<p hidden>x<p style='color:red; DISPLAY : none !important'>x<p aria-hidden=true>seen": "seen",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>seen</b></div><dialog>x</dialog>": "seen",
    "<details><summary>a</summary>x<p>x</details><details open><summary>b</summary>c</details>": "a\nb\nc",
    "<head><title>x</title><meta charset=utf-8>a<span style='display:block'>b</span></body>c": "a\nb\nc",
    "<svg><title>x</title><path/><text>a</text></svg> b<script>never closed": "a b",
    "<ol type=a start=26><li>x<li>y<ol type=I start=1994><li>z</ol></ol>": "z. x\naa. y\n    MCMXCIV. z",
    "<ol type=i start=0><li>x<li>y<li type=A>z</ol>": "0. x\ni. y\nB. z",
    "<table><td>total<td>1000<tr align=right><td style=text-align:center>a<td>7</table>": "total  1000\n  a       7",
    "<p style=display:flex><a>a</a><a>b</a></p><i style=display:table-cell>c</i>d": "a b\n\nc d",
}
STYLED_PAGE = "<body class=home><div id=top class='a b'>1 <p class=c>2 <b>3</b></p> <b class=c>4</b></div> 5"
# Maps each stylesheet to the digits in STYLED_PAGE that remain visible.
STYLE_CASES = {
    ".c { display: none }": "15",
    "P.c, .absent { DISPLAY: None }": "145",
    ".a.b > b { display: none } .a.absent { display: none }": "1235",
    ".home #top b { display: none }": "125",
    "#top .c { display: block } .c { display: none }": "12345",
    "#top .c { display: block } .c { display: none !important }": "15",
    ".c { display: block } .c { color: red; display: none; }": "15",
    ".a { visibility: hidden } p b { visibility: visible }": "35",
    "@import 'x'; /* .a { display: none } */ b { content: '}'; display: none }": "125",
    "@media screen { b { display: none } } @media print { p { display: none } b { display: inline } }": "125",
    "@media (max-width: 9em) { p { display: none } } b:hover, [lang], p + b { display: none }": "12345",
    ".c { display: none } @media (min-width: 9em) { p { display: block } }": "1235",
    ".c { display: none } b:not(.x, .y) { display: inline } p::after { display: block }": "145",
    "body { display: none } .c::before { display: none } } } b { --display: none": "12345",
}
TAGS = "p div b a ul ol li dl dd table tr td th tbody caption pre h1 br select option svg button".split()


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render(html)[1] == LAYOUT_CASES[html]


@pytest.mark.parametrize("css", STYLE_CASES)
def test_stylesheets_remove_only_unconditionally_hidden_text(css):
    for page in (
        f"<style>{css}</style>{STYLED_PAGE}",
        f"{STYLED_PAGE}<style>{css}</style>",
    ):
        assert "".join(render(page)[1].split()) == STYLE_CASES[css]


def test_ignores_overridden_and_inactive_styles():
    hide_rule = "b { display: none }</style>"
    assert (
        render(f"<style>{hide_rule}<b>x</b><b style='display: inline'>seen</b>")[1]
        == "seen"
    )
    assert (
        render(
            f"<style media=print>{hide_rule}<template><style>{hide_rule}</template><b>seen</b>"
        )[1]
        == "seen"
    )


@settings(database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"{}()[],>+~:;.#*'\" ", "/*", "@media", "b", "{display:none}"]
        ),
        max_size=30,
    )
)
def test_tolerates_malformed_css(fragments):
    assert render(f"<style>{''.join(fragments)}</style>{STYLED_PAGE}")[1].endswith("5")


@settings(database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    text = render("".join(f"{tag} w{i} " for i, tag in enumerate(tags)))[1]
    assert sorted(word for word in text.split() if word[0] == "w") == sorted(
        f"w{n}" for n in range(len(tags))
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<blockquote>",
        "<p>",
        "<td colspan=999>",
    ],
)
def test_handles_deep_nesting_and_long_input(opening):
    text = render(
        "<table>"
        + f"{opening}word " * 3000
        + "<span hidden>unseen</span> &#"
        + "9" * 5000
    )[1]
    assert text.count("word") == 3000 and "unseen" not in text


def test_extract_text_handles_edge_case_rows(spark):
    pages = [None, "", "<title> A &amp;\nB </title>c", "plain", "plain"]
    df = spark.createDataFrame([(page, 1) for page in pages], "html string, text int")
    assert extract_text(df).select("title", "text").collect() == [
        *[(None, ""), (None, ""), ("A & B", "c"), (None, "plain"), (None, "plain")]
    ]
    assert extract_text(df.limit(0)).collect() == []


def test_extracts_text_and_strips_markup_from_sample_pages(spark, sample_dir):
    actual = jobs.page_texts(spark, sample_dir).collect()
    assert len(actual) == jobs.read_table(spark, sample_dir, "pages").count()
    assert all(row.text.startswith("- ") and "©" in row.text for row in actual)
    assert not any(
        fragment in row.text
        for row in actual
        for fragment in ("track(", "margin:", "</p>", "&amp;")
    )
