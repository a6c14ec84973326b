"""Operators that turn one text into another form."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tradeloom.llm import fingerprints, page_text, tokens

WORD_TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_fingerprints_add_up_in_any_order():
    one, two = "first paragraph of a text", "another paragraph, somewhat longer"
    both = fingerprints.fingerprint(f"{one}\n{two}")
    assert both == fingerprints.fingerprint(f"{two}\n{one}")
    assert both == fingerprints.combine(fingerprints.fingerprint(one), fingerprints.fingerprint(two))
    assert fingerprints.combine(both, fingerprints.fingerprint(two), remove=True) == fingerprints.fingerprint(one)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") != fingerprints.fingerprint("\n")


def test_fingerprints_tell_how_much_texts_share():
    words = random.Random(1)
    text = " ".join("".join(words.choices("abcdefgh", k=6)) for _ in range(400))
    other = " ".join("".join(words.choices("abcdefgh", k=6)) for _ in range(400))
    edited = text[: len(text) * 3 // 4] + other[: len(text) // 4]
    near = fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(edited))
    assert 0.6 < near < 0.9
    assert fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(other)) < 0.3


def test_fingerprint_columns(spark):
    rows = spark.createDataFrame([(1, "a b", "a b"), (2, None, ""), (2, "x" * 50_000, None)], "k INT, text STRING, other STRING")
    got = fingerprints.fingerprint_texts(rows, {"text": "f", "other": "g"}, {"near": ("text", "other")}).collect()
    assert [r.near for r in got] == [1.0, 1.0, 0.0] and got[0].f == got[0].g
    assert fingerprints.fingerprint_texts(rows.limit(0), {"text": "f"}).count() == 0


@pytest.fixture(scope="module")
def encoder():
    if not os.path.exists(WORD_TOKENIZER):
        pytest.skip("no tokenizer file")
    with open(WORD_TOKENIZER, encoding="utf-8") as file:
        return tokens.Encoder(file.read())


def test_tokens_equal_those_of_the_library(encoder):
    pick, bits = random.Random(2), ["<|endoftext|>", "'s", "the", "ing", *"aabbcE.,;!é́ñßİΣ中🙂🏽|<>123  \n²ª\xa0\x1c"]
    for _ in range(1500):
        text = "".join(pick.choices(bits, k=pick.randint(0, 40)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids, text
        assert encoder.decode(ids) == encoder.tokenizer.decode(ids, skip_special_tokens=False)


def test_long_unsplit_text_is_joined_exactly(encoder):
    pick, encoder.piece_chars = random.Random(3), 60
    try:
        for bits in ("ab", "abcdethings", ["ing", "'s", "é", "中", "🙂", ".", "<|endoftext|>", "the"]):
            for _ in range(40):
                text = "".join(pick.choices(bits, k=pick.randint(60, 900)))
                assert encoder.encode_unsplit(text) == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text
    finally:
        encoder.piece_chars = 16_384


def test_encode_and_decode_columns(spark, encoder):
    docs = spark.createDataFrame([(1, "Two words", 7), (2, None, 8), (2, "", 9)], "doc_id INT, text STRING, token_ids INT")
    encoded = tokens.encode_texts(docs, tokenizer_path=WORD_TOKENIZER)
    assert [r.text for r in tokens.decode_tokens(encoded, tokenizer_path=WORD_TOKENIZER).collect()] == ["two</w> words</w>", "", ""]
    assert encoded.select(F.size("token_ids")).collect()[1][0] == 0


def test_main_text_leaves_out_what_stands_around_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
      <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Head&amp;line</h1><p>First <b>bold</b>
      words.<p>Second<br>line <a href="/x">linked</a>.<script>var a = "</p>";</script><div class="ad">Buy</div></article>
      <aside>More</aside><form>Name <input></form><div id="comments"><p>Nice!</p></div><footer>2026</footer></body></html>"""
    assert page_text.main_text(page) == "Head&line\nFirst bold words.\nSecond line linked."
    body = "<body><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul><div><p>" + "long text " * 30 + "<p>" + "more text " * 30 + "</div></body>"
    assert page_text.main_text(body) == ("long text " * 30).strip() + "\n" + ("more text " * 30).strip()
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<nav>x</nav>") == ""
    assert page_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_keeps_all_blocks_of_a_flat_page():
    blocks = ["<h1>Head</h1>", *(f"<p>{i} {'plain words ' * 16}</p>" for i in range(10)), "<h2>Part</h2>", "<p>Short.</p>",
              "<p>See <a href=/x>this page</a> and <a href=/y>that one</a>.</p>"]
    lines = ["Head", *(f"{i} {'plain words ' * 16}".strip() for i in range(10)), "Part", "Short.", "See this page and that one."]
    for page in ("<html><body><nav>Menu</nav>%s<footer>2026</footer></body></html>", "%s"):
        assert page_text.main_text(page % "".join(blocks)).split("\n") == lines


def test_main_text_looks_into_wrappers():
    text = "".join(f"<p>{i} {'plain words ' * 9}</p>" for i in range(4))
    want = "\n".join(f"{i} {'plain words ' * 9}".strip() for i in range(4))
    around = "<div class=sidebar>Side <a href=/>links</a></div><div id=comments>%s</div>" % ("<p>Someone says more than the article.</p>" * 30)
    for name in ("content has-sidebar", "no-sidebar", "header-fixed", "widget"):
        for outer in ("%s", "<main>%s</main>", "<article>%s</article>", "<form id=page>%s</form>"):
            assert page_text.main_text("<body>" + outer % f"<div class='{name}'>{text}{around}</div>") == want, (name, outer)
        page = f"<body><form><div class='{name}'><article>{text}</article>{around}</div></form>"
        assert page_text.main_text(page) == want, name


def _paragraphs(name, count):
    return "".join(f"<p>{name}{i} " + "some words of running text " * 8 + "</p>" for i in range(count))


@pytest.mark.parametrize("page, names", [
    (f"<div>{_paragraphs('a', 8)}</div><div>{_paragraphs('b', 8)}</div>", "a" * 8 + "b" * 8),
    (f"<div><ul><li><a href=x>item</a></li></ul></div><div><div>{_paragraphs('a', 8)}</div><div>{_paragraphs('b', 8)}</div></div>", "a" * 8 + "b" * 8),
    (f"<article>{_paragraphs('a', 4)}<section id='notice-period'>{_paragraphs('n', 3)}</section><div class='related-work'>{_paragraphs('r', 2)}</div>"
     f"<div class='ad'><p>Buy now.</p></div><div class='comments'>{_paragraphs('c', 3)}</div></article>", "aaaannnrr"),
    ("".join(f"<article>{_paragraphs(n, 1)}</article>" for n in "abcd") + "<article><a href=x>A teaser for another page</a></article>", "abcd"),
])
def test_all_parts_of_an_article_are_kept(page, names):
    """Made-up pages whose articles stand in several elements, or hold parts with telling names."""
    page = f"<body><nav><a href=x>menu</a></nav>{page}</body>"
    assert "".join(line[0] for line in page_text.main_text(page).split("\n")) == names


def test_densities_decide_where_nothing_is_named(monkeypatch):
    page = f"<body><div><ul><li>One short line</li><li>Another</li></ul></div><div>{_paragraphs('a', 5)}</div></body>"
    assert "".join(line[0] for line in page_text.main_text(page).split("\n")) == "aaaaa"
    monkeypatch.setattr(page_text, "_score", lambda order, body: None)
    assert page_text.main_text(page).startswith("One short line")


def test_page_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, None, None)], "page_id INT, html STRING, text STRING")
    assert [tuple(r) for r in page_text.extract_main_text(pages).collect()] == [(1, "a"), (1, "")]
