"""Token counts equal those of the library on whole texts."""

import os

from tokenizers import Tokenizer

from ledgerline.llm import token_counts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, n_tokens string"
TEXTS = [
    None, "", "   \n\t ", "plain words, plain words.", "it's 2024: we'll see!!", "<|endoftext|> and<|startoftext|>inside", "< |endoftext|>",
    "été ́x Å Å", "ΣΑΣ İstanbul ẞ", "a b c　d\x1ce\x85f", "漢字かな交じり文 " * 50, "x" * 30_000, "\x00 \x0b\x0c", "🙂👍🏽 no-break",
]


def library_count(text: str | None) -> int:
    return len(Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(spark):
    rows = [(n, text, "not read") for n, text in enumerate(TEXTS)] + [(None, "no id", None), (3, TEXTS[3], "repeated")]
    got = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), VOCABULARY, limit=60)
    want = [(i, len((t or "").encode()), n := library_count(t), n > 60) for i, t, _ in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert any(over for *_, over in want)


def test_a_full_cache_starts_afresh(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 3)
    lengths = token_counts.WordLengths({b"known": 1}, VOCABULARY)
    for word in [b"unbelievable", b"known", b"qqqzzz", b"x" * 100, b"1234"]:
        assert lengths[word] == library_count(word.decode())
    assert len(lengths) == 4  # the overlong word is not kept
    lengths.trim()
    assert lengths == {b"known": 1}


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), VOCABULARY, 10).collect() == []
