"""Main text of made-up pages."""

import time

from gradewise.llm.page_text import best_container, extract_main_text, main_text, text_blocks

PAGES = [
    (1, "http://a.org/1", "<html><head><title>T</title></head><body><nav><a>menu</a></nav><article><h1>Head &amp; more</h1><p>One <b>two</b>\n three<p>Four &lt;5&gt;<br>six<script>var x='</p>';</script></article><footer>&copy; x</footer>", "Head & more\nOne two three\nFour <5> six"),
    (2, "http://b.org/1", '<body><div class="top-1">menu words that are many here</div><div class="story-17"><p>First part of it, long enough to win the vote.</p><p>Second</p></div><div class="comments"><p>reader ' + "says " * 90 + "</p></div>", "First part of it, long enough to win the vote.\nSecond"),
    (3, "http://B.org/2", '<body><div class="top-2">' + "menu " * 40 + '</div><div class="story-4"><p>Short.</p></div>', "Short."),
    (4, "http://b.org/3", '<body><div class="story-9"><p>Also one with a longer story, as most have.</p></div><!-- <p>hidden</p> --><form>sign up</form>', "Also one with a longer story, as most have."),
    (5, "http://b.org/4", "<body><main>Only here&nbsp; and\tthere &am</main>", "Only here and there &am"),
    (6, None, None, ""), (7, "not a url", "", ""), (8, None, "<nav>x</nav><!-- open", ""), (9, None, "plain words < 3", "plain words < 3"),
    (9, None, '<div title="a > b">quoted</div', "quoted"), (10, "http://c.org", "<p>" + "<div>" * 3000 + "deep", "deep"),
]


def test_pages(spark):
    pages = spark.createDataFrame([(i, u, h, "x", "y") for i, u, h, _ in PAGES], "page_id long, url string, html string, host string, path string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id, r.url or "", r.text) for r in found.collect()) == sorted((i, u or "", t) for i, u, _, t in PAGES)
    assert extract_main_text(pages.limit(0)).count() == 0


def alone(page, elected=None):
    return main_text(list(text_blocks(page)), elected)


def test_quotes_tables_and_sections_belong_to_the_text_around_them():
    quote = "quoted words " * 20
    page = f'<body><div class="top">Other words</div><div class="story"><p>The first part of a story.</p><div class="quote"><p>{quote}</p></div><table><tr><td>cell</td></tr></table></div></body>'
    assert alone(page) == alone(page, "/body/div.story") == f"The first part of a story.\n{quote.strip()}\ncell"
    parts = "".join(f'<section id="{n}"><p>{n} has some words</p></section>' for n in ("one", "two", "three"))
    assert alone(f'<body><div class="text">{parts}</div></body>').count("has some words") == 3


def test_a_page_whose_article_stands_elsewhere_keeps_it():
    story = ("a long story " * 40).strip()
    page = f'<body><div class="story">Moved.</div><div class="special"><p>{story}</p></div></body>'
    assert best_container(list(text_blocks(page))) == "/body/div.special"
    assert alone(page, "/body/div.story") == story


def test_names_of_wrappers_and_headings_do_not_hide_the_article():
    story = ("a long story " * 40).strip()
    beside = '<div class="sidebar">Beside it</div><div class="ad">Buy</div>'
    for wrapper in ("layout has-sidebar", "no-sidebar", "sidebar-layout", "banner"):
        assert alone(f'<body><div class="{wrapper}"><article><p>{story}</p></article>{beside}</div></body>') == story
        assert alone(f'<body><div class="{wrapper}"><div class="text"><p>{story}</p></div>{beside}</div></body>') == story
    article = '<header class="article-header"><h1>Title</h1></header><h2 id="share-prices">Prices</h2><section id="related-work"><p>Others</p></section>'
    assert alone(f'<body><article>{article}<div class="share">Send</div><p>{story}</p><section id="comments">Hm</section></article></body>') == f"Title\nPrices\nOthers\n{story}"


def test_an_advert_longer_than_the_article_stays_out():
    assert alone(f'<body><div class="ad">{"buy this " * 5}</div><article>Short article.</article><div class="comments">{"me too " * 15}</div></body>') == "Short article."


def test_pages_without_a_closed_head_and_with_drawings_and_formulas_keep_their_text():
    for head in ("<head><title>T</title>", "<head><meta charset=utf-8><title>T</title><style>p{}</style>", "<title>T</title>"):
        assert alone(f"<html>{head}<body><p>All of it</p>") == "All of it"
    assert alone("<p>before <svg class=x /> after</p><p>more</p>") == "before after\nmore"
    assert alone("<p>see <svg><text>A</text></svg>this</p>") == "see this"
    assert alone("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds, stop.</p>") == "If x=2 holds, stop."
    assert alone("<p>one<script>var a = '<p>';</script> block</p>") == "one block"
    assert alone("<p>an open <svg> drawing</p><p>more</p>") == "an open drawing\nmore"


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    mixed = "".join(f'<div class="{"abcdefg"[i % 7]}"><section>' for i in range(40_000))
    assert alone(f"<body>{mixed}deep{'</table>' * 40_000}") == "deep"
    assert time.process_time() - start < 10
