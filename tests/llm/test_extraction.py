"""Main text of small made-up pages."""

from __future__ import annotations

import time

import pytest

from panelmart.llm.extraction import extract_pages, main_text

BODY = "A long paragraph of the article that says something at some length. " * 3


@pytest.mark.parametrize(
    "html,text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a>Home</a></nav>", ""),
        (f"<nav><a>Home</a></nav><article><h1>Ti&amp;tle</h1><p>{BODY}<p>Sh<b>or</b>t.</article><footer>c</footer>", f"Ti&tle {BODY.strip()} Short."),
        (f'<body><div id="menu">Menu</div><div><p>{BODY}</p><p>x&nbsp; y</p></div><div class="comments"><p>{BODY}</p></div></body>', f"{BODY.strip()} x y"),
        (f"<main><script>var t='</p>'</script><p>{BODY}<form>Name</form><aside>{BODY}</aside></main>", BODY.strip()),
        ("<b>" * 5000 + "deep", "deep"),
    ],
    ids=["null", "empty", "menu only", "article", "divisions", "asides", "unclosed tags"],
)
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content has-sidebar"><article>{}</article><div class="sidebar">Side</div></div>',
        '<article class="post tag-notice">{}</article><div class="related"><article>Teaser</article></div>',
        '<form><div>{}</div><div class="ad">Buy</div></form>',
    ],
    ids=["around the article", "article", "form around the page"],
)
def test_class_names_and_forms_do_not_hide_the_article(wrapper):
    text = f"{BODY}{BODY}".strip()
    assert main_text(f"<body><nav>Menu</nav>{wrapper.format(f'<p>{text}</p>')}</body>") == text


@pytest.mark.parametrize("opening", [1, 2, 6, 40])
@pytest.mark.parametrize("name", ["widget text", "post comments-open", "elementor-widget"])
def test_an_article_is_whole_however_long_its_opening(opening, name):
    start, rest = (BODY * opening).strip(), (BODY * 17).strip()
    page = f'<nav>Menu</nav><article><p>{start}</p><div class="{name}"><p>{rest}</p></div></article><div class="widget">{BODY}</div>'
    assert main_text(page) == f"{start} {rest}"


def test_comments_longer_than_the_article_are_left_out():
    comments = f'<div class="comments"><article class="comment">{BODY * 9}</article></div>'
    assert main_text(f"<main><article><p>{BODY}</p></article>{comments}</main>") == BODY.strip()
    assert main_text(f"<body><div><p>{BODY}</p></div>{comments}</body>") == BODY.strip()


@pytest.mark.parametrize("broken", ["<a ", "<!--", "</", "<![CDATA[", "<![x]>", "<!-->", "<a b='>", "<p ", "<?", "&#", "<a b=\"' "])
def test_time_grows_with_the_length_of_broken_markup(broken):
    start = time.process_time()
    assert main_text(f"<article><p>{BODY}</p>{broken * (1_000_000 // len(broken))}").startswith(BODY.strip())
    assert time.process_time() - start < 20


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>Hi 𝄞", "y"), (None, "u", "", "z")], "page_id bigint, url string, html string, text string")
    assert sorted((r["text"], r["n_chars"]) for r in extract_pages(pages).collect()) == [("", 0), ("", 0), ("Hi 𝄞", 4)]
