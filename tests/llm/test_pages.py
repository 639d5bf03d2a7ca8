"""Page extraction on made-up pages whose articles stand beside links, adverts and hidden content."""

import pytest

from playtime.llm import html

LONG = "This is a sentence of an article with enough words in it to be read."
LAST = "The last paragraph of the text has some more words here."


@pytest.mark.parametrize("page, text", [
    (f"<article><p>{LONG}</p><p>{LAST}</p></article><footer><a href=x>About</a> <a href=y>Terms</a></footer>", [LONG, LAST]),
    (f"<p>{LONG}</p><p>{LAST}</p><footer><a href=x>About</a></footer>", [LONG, LAST]),
    (f"<p>{LONG * 3}</p><ul><li><a href=x>Home</a></li></ul>", [LONG * 3]),
    (f"<article><p>{LONG}</p><p><a href=x>A paragraph that is mostly a link</a> here</p></article>", [LONG, "A paragraph that is mostly a link here"]),
    ("<p>one <svg><path/></svg> two</p>", ["one two"]),
    ("<p>one <script>x</script> two <button>press</button> three</p>", ["one two three"]),
    (f'<p>{LONG} <span class="ad">Buy now</span> And more.</p>', [f"{LONG} And more."]),
    (f'<span class="ad-free"><p>{LONG}</p><p>{LAST}</p></span>', [LONG, LAST]),
    (f'<div><div class="post-header"><h1>The headline</h1></div><p>{LONG}</p><p>{LAST}</p></div>', ["The headline", LONG, LAST]),
    (f'<div class="site-header">Our site</div><p>{LONG}</p><p>{LAST}</p>', [LONG, LAST]),
])
def test_article_is_kept_whole(page, text):
    assert html.main_text(page) == "\n\n".join(text)


def test_most_of_an_article_is_found_without_names(monkeypatch):
    for names in ("ASIDE", "ASIDE_NAMES", "ARTICLE"):
        monkeypatch.setattr(html, names, frozenset())
    links = "".join(f"<li><a href=x>Topic {i}</a></li>" for i in range(6))
    page = f"<nav><ul>{links}</ul></nav><article>{''.join(f'<p>{LONG} {i}</p>' for i in range(8))}</article><footer><ul>{links}</ul></footer>"
    found = html.main_text(page)
    assert found.count(LONG) == 8 and "Topic" not in found
