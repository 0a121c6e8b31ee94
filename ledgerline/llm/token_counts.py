"""Token counts of documents without encoding every word again.

Tokenizers that drop white space encode each word on its own, so a document's count is the
sum over its words. Two tiers answer a word: a table of the corpus's frequent words, built
once and broadcast, and behind it a cache in every worker that encodes what the table lacks.
Texts and their words never leave the task that reads them; only each task's short list of
frequent words is added up to find the table's words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TABLE_WORDS = 50_000  # size of the broadcast table
TASK_WORDS = 2_000  # frequent words that a task reports
CACHED_WORDS = 500_000  # entries a worker keeps at most
LONGEST_KEPT = 64  # bytes; longer words hardly come back


@lru_cache(maxsize=1)
def tokenizer(path: str) -> Tokenizer:
    """The vocabulary, read once per process."""
    return Tokenizer.from_file(path)


def length_of(word: bytes, path: str) -> int:
    return len(tokenizer(path).encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)


class WordLengths(dict):
    """Tokens per word: the shared table, filled up with words encoded here."""

    def __init__(self, table: dict[bytes, int], path: str):
        super().__init__(table)
        self.table, self.path = table, path

    def __missing__(self, word: bytes) -> int:
        length = length_of(word, self.path)
        if len(word) <= LONGEST_KEPT:
            self[word] = length
        return length

    def trim(self) -> None:
        """Start the worker's own entries afresh once there are too many."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.update(self.table)


def texts_of(batch: pa.RecordBatch) -> Iterator[bytes]:
    """UTF-8 bytes of each text, null as empty. `bytes.split` parts them at ASCII white space only."""
    return (text.as_py() or b"" for text in batch.column("text").cast(pa.binary()))


def frequent_words(docs: DataFrame) -> list[bytes]:
    """At most TABLE_WORDS of the words that occur most often; which ones only matters for speed."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in texts_of(batch):
                seen.update(text.split())
                if len(seen) > CACHED_WORDS:
                    seen = Counter(dict(seen.most_common(CACHED_WORDS // 2)))
        words = [(word, n) for word, n in seen.most_common(TASK_WORDS) if n > 1 and len(word) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.binary()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(tally, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row.word) for row in counts.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).collect()]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) per row.

    `vocabulary` is the path of a `tokenizers` file whose pre-tokenizer drops white space;
    every executor reads it. Begin and end tokens are not added; special strings inside a
    text count as the library counts them. A null or empty text has no tokens. Repeated rows
    are counted each, rows without a doc_id too; other columns are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast({word: length_of(word, vocabulary) for word in frequent_words(docs)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordLengths(table.value, vocabulary)
        for batch in batches:
            sizes, counts = [], []
            for text in texts_of(batch):
                sizes.append(len(text))
                counts.append(sum(map(lengths.__getitem__, text.split())))
                lengths.trim()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
