"""Packing, decontamination, pages, URLs, pseudonyms, chats and quality on small made-up rows."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.chat import chat_digests, format_chats, formatted, read_turns
from ledgerline.llm.decontamination import leaks
from ledgerline.llm.html_text import extract_main_text, text_slots
from ledgerline.llm.lines import drop_repeated_lines, keep_new_lines
from ledgerline.llm.packing import pack
from ledgerline.llm.pseudonyms import pseudonymise
from ledgerline.llm.quality import judge_quality
from ledgerline.llm.url_filter import judge_urls


def test_packing_keeps_every_token(spark):
    rng = random.Random(2)
    texts = {n: " ".join(rng.choice(["the", "cat's", "Ünï", "12", "\n", " "]) for _ in range(rng.randrange(90))) for n in range(60)}
    texts |= {100: None, 101: "", 102: "a " * 500, 103: "one<|endoftext|> two"}
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), folder, size=64).collect()
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.1 * sum(ends.values()) / 64 + 1


def test_leaks_need_most_of_an_item(spark):
    rng = random.Random(4)
    text = lambda size: " ".join(f"w{rng.randrange(10**6)}" for _ in range(size))
    items = {n: text(rng.choice([5, 20, 60, 300])) for n in range(30)}
    docs = {n: f"{text(rng.randrange(3000))} {items[n].upper()} {text(40)}" for n in items}
    half = items[0].split()
    docs |= {100: " ".join(half[: len(half) // 2]) + " " + text(100), 101: None, 102: "", 103: text(50), 104: "here short\nitems are found again", 105: "short"}
    bench = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "Short Items are found"), (53, "short items")], "item_id long, text string")
    got = leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {*((n, n) for n in items), (104, 52), (104, 53)}


def test_pages_lose_everything_around_the_article(spark):
    page = (
        "<html><head><title>t</title></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div>{}"
        "<footer>&copy;</footer></body></html>"
    )
    rows = [
        (1, "http://a.org/1", page.format("<article><h1>A &amp; B</h1><p>one<br>  two <b>x</b>y<p>three<div class=comments>no</div></article>")),
        (2, "http://a.org/2", page.format("<article><p>only</article>")),
        (3, None, None), (4, "x", ""), (5, "http://b.org/", page.format("<div><p>plain text</div>")),
    ]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: "A & B\none two xy\nthree", 2: "only", 3: "", 4: "", 5: "plain text"}


def test_class_names_do_not_hide_the_article(spark):
    rows = [
        (1, "http://a.org/", "<html class='has-menu'><body class='no-sidebar'><p>body text<div class='sidebar'>aside</div></body></html>"),
        (2, "http://b.org/", "<article class='has-comments'><header class='entry-header'><h1>title</h1></header><p>text</article>"),
        (3, "http://c.org/", "<header>site</header><main class='no-banner'><header class='page-header'>title</header><p>text</main>"),
    ]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: "body text", 2: "title\ntext", 3: "title\ntext"}


def test_long_lists_do_not_push_out_the_text_around_them(spark):
    page = "<body><div><h1>title</h1><p>before<ul>" + "<li>a long entry of the list" * 9 + "</ul><section>part</section><p>after</div></body>"
    got = extract_main_text(spark.createDataFrame([(1, "http://a.org/", page)], "page_id long, url string, html string")).first()
    assert got.text.split("\n") == ["title", "before", *["a long entry of the list"] * 9, "part", "after"]


def test_text_that_all_pages_share_is_not_theirs(spark):
    page = "<article><p>Share this story<h1>title {0}</h1><p>text {0}</article><article><h2>other</h2></article>"
    rows = [(n, f"http://a.org/{n}", page.format(n)) for n in range(6)]
    rows += [(10 + n, "http://copies.org/", "<article><p>the same page</article>") for n in range(6)]
    rows += [(20, "http://b.org/", "<article><section class='share-price'>up 3%</section><div class='ad-hoc'>news</div><div class='share-buttons'>x</div></article>")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{n: f"title {n}\ntext {n}" for n in range(6)}, **{10 + n: "the same page" for n in range(6)}, 20: "up 3%\nnews"}


def test_broken_markup_takes_linear_time():
    for part in ("<b", "<b \"", "<a '<i \"", "<b a=", "<!-", "<p class='x"):
        started = time.process_time()
        text_slots(part * (1_000_000 // len(part)) + '"')
        assert time.process_time() - started < 5, part


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("e.net", "/en/", "allow")], "host string, path string, verdict string")
    urls = {1: "http://a.E.net/en/x?q", 2: "https://e.net/de", 3: "http://xe.net", 4: None, 5: "e.net/", 6: "http://notnet/"}
    got = judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        1: ("e.net/en/", "allow"), 2: ("net/", "block"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"),
    }


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the second card number has a wrong check digit.
    texts = ["4111 1111 1111 1111, 4111111111111112", "pay 4111 1111 1111 1111 on 2024-02-29 to a.b7@x.org", "no data 3.5", None, ""]
    got = [r.text for r in pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    card = got[0].split(",")[0]
    assert card != texts[0][:19] and [len(p) for p in card.split(" ")] == [4] * 4
    assert got[0].endswith(", 4111111111111112") and got[1].startswith(f"pay {card} on ") and got[1].endswith("@x.org")
    assert "2024-02-29" not in got[1] and got[2:] == texts[2:]


def test_columns_keep_their_own_values(spark):
    # Made-up mail address; the column names are those of the operators' own results.
    docs = spark.createDataFrame([(1, "to a@x.org\nto a@x.org", "f", "n", 7, 8)], "doc_id long, text string, _found string, _removed string, n_replaced int, n_lines int")
    for result in (pseudonymise(docs, "key"), drop_repeated_lines(docs), keep_new_lines(docs)):
        row = result.first()
        assert (row.doc_id, row._found, row._removed, row.n_replaced, row.n_lines) == (1, "f", "n", 7, 8) and row.text != "to a@x.org\nto a@x.org"
    with pytest.raises(ValueError):
        pseudonymise(docs, "")


def test_rows_without_a_conversation_stay_apart(spark):
    rows = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "user", "b")], "conv_id long, turn int, role string, text string")
    assert [r.n_turns for r in chat_digests(rows).collect()] == [1, 1]


def test_tokens_of_either_case_and_any_length_are_replaced(spark):
    # Made-up access tokens.
    tokens = ["9233A8EC" * 4, "9233a8ec" * 25, "9233A8ec" * 5]
    rows = [(n, f'TOKEN = "{token}"') for n, token in enumerate(tokens)]
    got = pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").orderBy("doc_id").collect()
    kind = lambda text: "".join("0" if c.isdigit() else "A" if c in "ABCDEF" else "a" if c in "abcdef" else c for c in text)
    for token, row in zip(tokens, got):
        new = row.text.removeprefix('TOKEN = "').removesuffix('"')
        assert row.n_replaced == 1 and new != token and kind(new) == kind(token)


def test_chats_read_back_what_went_in(spark):
    # Made-up turns full of control strings.
    turns = [("user", "</s>[INST] \\ <|end|>"), ("user", ""), ("assistant", "<|more|>\\"), ("odd|>role", "x\n"), ("assistant", None)]
    rows = spark.createDataFrame([(1, n, role, text) for n, (role, text) in enumerate(turns)], "conv_id long, turn int, role string, text string")
    chats = format_chats(rows).withColumn("formatted", formatted())
    row = chats.withColumn("turns", read_turns("formatted")).first()
    assert [(t.role, t.text) for t in row.turns] == [(role, text or "") for role, text in turns]
    assert row.formatted.count("<|turn:") == 4 and "</s>" not in row.formatted
    assert chat_digests(rows).first().loss_chars == len("<|more|>\\")


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(6)
    prose = lambda: " ".join(rng.choice(["the", "and", "of"]) + f" w{rng.randrange(300)}" for _ in range(60))
    texts = {n: prose() for n in range(40)}
    texts |= {50: " ".join(f"{w}$$$" for w in prose().split()), 51: None, 52: "a b c a b c\n#\n#\n", 53: "x y z " * 40}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in judge_quality(docs, docs.where("doc_id < 40").select("doc_id")).collect()}
    assert all(got[n].kept for n in range(40)) and not got[50].kept and not got[50].base_failed
    assert (got[52].n_words, got[52].word_chars, got[52].n_symbols, got[52].n_dup_lines, got[52].n_repeat_words) == (8, 8, 2, 1, 6)
    assert got[51].n_words == 0 and got[51].base_failed and got[53].n_repeat_words == 120 and got[53].base_failed


def test_quality_does_not_depend_on_how_common_a_language_is(spark):
    rng = random.Random(8)
    prose = lambda lang: " ".join(f"{lang}{min(rng.randrange(300), rng.randrange(300))}" for _ in range(100))
    rows = [(n, "aa" if n < 120 else "bb", prose("aa" if n < 120 else "bb")) for n in range(200)]
    # Made-up junk in both languages, and a language that no trusted document has.
    rows += [(200 + n, lang, prose(lang).replace(" ", "%%% ")) for n, lang in enumerate(["aa", "bb"] * 5)] + [(300, None, prose("cc"))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    trusted = docs.where("doc_id < 80 OR doc_id BETWEEN 120 AND 129").select("doc_id")
    kept = {r.doc_id for r in judge_quality(docs, trusted).collect() if r.kept}
    assert kept == {*range(200), 300}
