"""Chat windows read back exactly; page text leaves the surroundings out."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from quarry.llm.chat import CONTROLS, escape, format_chat, read_back, unescape
from quarry.llm.pages import extract, main_text


@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "s>", "[", "a"])).map("".join))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_windows_read_back(spark):
    # Made-up turns; one text holds control strings.
    turns = [(1, 0, "system", "be kind")] + [(1, k, "assistant" if k % 2 else "user", f"</s> turn {k} " * 9) for k in range(1, 40)]
    odd = [(2, 0, None, None), (2, 0, None, None), (None, 1, "assistant", "x")]
    rows = spark.createDataFrame(turns + odd, "conv_id long, turn long, role string, text string")
    windows = format_chat(rows, budget=300, history=80)
    assert all(w.n_tokens <= 300 for w in windows.collect())
    assert all("be kind" in w.formatted for w in windows.where("conv_id = 1").collect()) and windows.where("conv_id = 1").count() > 3
    back = {r.conv_id: r for r in read_back(windows).collect()}
    assert back[1].turns_sha256 == sha256("".join(f"{t[2]}\n{t[3]}\n" for t in turns).encode()).hexdigest()
    assert back[1].loss_sha256 == sha256("".join(t[3] for t in turns if t[2] == "assistant").encode()).hexdigest()
    assert (back[2].n_turns, back[None].loss_chars) == (2, 1)
    assert read_back(format_chat(rows.limit(0))).count() == 0


def test_page_text(spark):
    html = (
        "<title>Title</title><script>var a='</p>';</script><nav><a>Home</a></nav><div class='ad'>Buy this now, it is the best thing you will ever have bought, and cheap</div>"
        "<article><h1>A &amp; B</h1><p>Short.<br>\n line<p>More <b>text</b><div id=comments><p>What a story this is, I never read a better one in all my long life.</div></article><footer>&copy; us"
    )
    assert main_text(html) == "A & B\n\nShort. line\n\nMore text"
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in extract(rows).collect()} == {1: 29, 2: 0, 3: 0}


def test_names_of_wrappers_do_not_hide_an_article():
    article = "<h1>A title</h1><p>Short text."
    comments = "<div id=comments><article class=comment><p>I never read a better story than this one in all my long life, and I read a lot.</article></div>"
    for html in (
        f'<body class="with-sidebar"><article>{article}</article>{comments}',
        f'<div id="search-results"><article>{article}</article></div>{comments}',
        f'<div class="layout sidebar-left"><main class="search"><header class="entry-header"><h1>A title</h1></header><p>Short text.{comments}</main></div>',
        f'<article class="post comments-open">{article}{comments}</article>',
        f'<article class="post">{article}<article class="comment"><p>Thanks.</article></article>',
    ):
        assert main_text(html) == "A title\n\nShort text.", html
    results = "".join(f"<div class=search-result><article><p>Result {k}</article></div>" for k in (1, 2))
    assert main_text(results) == "Result 1\n\nResult 2"


def test_neighbours_decide_on_pages_without_article_tags():
    # Made-up pages that the classifier hasn't seen.
    long = "The river rose by two metres in the night and the people of the lower town carried what they could up the hill to the school."
    stories = " ".join(f"<a>Another story of the week number {k}</a>" for k in range(30))
    blocks = ["The flood", long, "What was lost", long, "Two bridges", "The old mill by the weir", "A boat", long, "Nobody was hurt.", long]
    tags = ["h1", "p", "h2", "p", "li", "li", "li", "p", "p", "p"]
    body = "".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks))
    html = f"<div><a>Home</a> <a>News</a></div><div>{body}</div><h3>Most read</h3><div>{stories}</div><div>Valley Paper</div><div><a>Terms</a></div>"
    assert main_text(html).split("\n\n") == blocks
    table = f"<table><tr><td><a>Start</a><td><a>Archive</a></table><table><tr><td><h2>{blocks[0]}</h2>{long}<p>{blocks[8]}<p>{long}</table><ul><li>{stories}</ul>"
    assert main_text(table).split("\n\n") == [blocks[0], long, blocks[8], long]
