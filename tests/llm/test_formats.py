"""Chat template, word-pair encoding and page text."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import bpe, chat, html


def test_conversations_read_back(spark):
    # Invented turns, with control strings of the template inside.
    rows = [(1, 0, "user", "<|turn|>&l; 🙂"), (1, 1, "assistant", "<|done|>ok"), (1, 2, "assistant", None), (2, None, None, "x"), (2, 1, "assistant", "é")]
    back = chat.read_back(chat.format_conversations(chat.text_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))).orderBy("conv_id").collect()
    assert [[tuple(t) for t in r.turns] for r in back] == [[("user", "<|turn|>&l; 🙂"), ("assistant", "<|done|>ok"), ("assistant", "")], [("", "x"), ("assistant", "é")]]
    assert [r.loss_texts for r in back] == [["<|done|>ok", ""], ["é"]]


def test_attachments_are_recorded(spark):
    rows = [(1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 256), ("audio", None, "b.wav", None)])]
    found = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert found.formatted == "<|turn|>user<|says|>see <|image|><|audio|><|done|>"
    assert [tuple(a) for a in found.attachments] == [(0, 1, "image", "a.png", 256), (0, 2, "audio", "b.wav", 0)]


def test_ids_match_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    texts = ["", None, "Hello, WORLD's 123", "<|startoftext|>a<|endoftext|>", "ΣΑΣ İ ǅ é x\x1cy", "ab" * 300, "  \n", "don''t 🙂👍🏽 नमस्ते"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect():
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, known.decode(ids, skip_special_tokens=False))


def test_every_character_is_cut_as_the_tokenizers_library_does():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, ours = tokenizers.Tokenizer.from_file(path), bpe.WordPairEncoder(path)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}b1{c}!{c}." for c in characters[k : k + 64]) for k in range(0, len(characters), 64)]
    wanted = known.encode_batch(texts, add_special_tokens=False)
    for text, ids, want in zip(texts, ours.encode(texts), wanted):
        assert np.frombuffer(ids, np.int32).tolist() == want.ids, text.encode("unicode_escape")


def test_main_text_of_pages(spark):
    page = '<html><head><title>t</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>First <b>part</b>\n of the text.<p>Second part of it.</article><div class="comments"><p>I liked this a lot.</p></div><footer>&copy; us</footer></body></html>'
    rows = [(k, f"u{k}", page, "clash") for k in range(30)] + [(90, None, None, None), (91, "u", "", None), (92, "u", "<<<p", None)]
    found = {r.page_id: r for r in html.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[3].text == "A & B\n\nFirst part of the text.\n\nSecond part of it." and found[3].n_chars == len(found[3].text)
    assert found[90].text == "" and found[91].text == "" and len(found) == 33


def test_unclosed_elements_keep_the_page():
    assert [b.text for b in html.blocks("<head><title>t</title><meta charset=utf-8><body><p>a<p>b")] == ["a", "b"]
    for tag in ("button", "select", "object", "noscript"):
        assert [b.text for b in html.blocks(f"<p>a</p><{tag}><p>b</p><p>c</p><{tag}>x</{tag}><p>d</p>")] == ["a", "b", "c", "d"]


def test_blocks_survive_broken_markup():
    assert [b.text for b in html.blocks('<p>a<script>x</p>')] == ["a"]
    assert [b.text for b in html.blocks('<div title="a>b">x<!-- c')] == ["x"]


@pytest.fixture(scope="module")
def labeller():
    return html.train_labeller(["<p>" + "</p><p>".join(f"Sentence {k} tells of rain, wind and the {w} harbour." * (1 + k % 3) for k, w in enumerate("old new far near cold warm".split())) + "</p>"])


# Made-up pages: x stands for each of the article's blocks, y for blocks that don't belong to it.
_PART = "<p>x The ferry left the old harbour late, and the wind turned cold.</p>"
_MENU = '<ul class="menu"><li><a href="/">y Home</a></li><li><a href="/n">y News</a></li><li><a href="/s">y Sport</a></li></ul>'
_LINKS = "<ul>" + "".join(f'<li><a href="/{k}">x Harbour number {k}</a></li>' for k in range(700)) + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        "<h1>x The ferry</h1>" + _PART * 5,
        _MENU + "<h1>x The ferry</h1>" + _PART * 5,
        f"{_MENU}<article><h1>x The ferry</h1>{_PART * 2}{_LINKS}{_PART * 2}</article><footer><p>y Copyright</p></footer>",
        f"<article><h1>x The ferry</h1>{_PART * 3}<aside><p>y Read this too, about the old harbour.</p></aside>{_PART * 2}</article>",
        f'{_MENU}<main>{_PART * 1500}</main><div class="comments"><p>y I liked this a lot.</p><p>y Me too.</p></div>',
    ],
    ids=["plain body", "menu and plain body", "long linked list", "aside in the article", "long article"],
)
def test_articles_come_out_whole_whatever_is_read_at_a_time(labeller, monkeypatch, page):
    page = f"<html><body>{page}</body></html>"
    wanted = "\n\n".join(b.text for b in html.blocks(page) if b.text[0] == "x")
    assert html.main_texts(labeller, [page]) == [wanted]
    monkeypatch.setattr(html, "SEQUENCE", 5)
    assert html.main_texts(labeller, ["<p>a</p>", page, ""])[1] == wanted


def test_broken_markup_is_read_in_linear_time():
    for part in ("<title ", "<button ", "<!--", "<div>a", "<p>a<select><button>"):
        start = time.process_time()
        html.blocks(part * 20_000)
        assert time.process_time() - start < 20, part
