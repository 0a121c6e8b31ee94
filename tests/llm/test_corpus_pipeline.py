"""The whole way from documents to sequences, on small made-up tables."""

import random

import corpus_pipeline


def test_each_step_takes_effect(spark, scratch):
    pick = random.Random(9)
    prose = lambda: ". ".join(" ".join(f"word{min(pick.randrange(400), pick.randrange(400))}" for _ in range(12)) for _ in range(10))
    texts = {n: prose() for n in range(40)}
    item = " ".join(f"question{n}" for n in range(20))
    shared = " ".join(f"word{n}" for n in range(15))
    texts |= {50: texts[3], 51: f"{prose()} {item} {prose()}", 52: "too short", 53: f"{shared}\n{prose()}", 54: f"{shared}\n{prose()}", 55: None}
    rows = [(n, text, "en", "web", len(text or "")) for n, text in texts.items()]
    spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/step{number}")
        docs = spark.read.parquet(f"{scratch}/step{number}")
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    good = [*range(8), 7, *range(8, 40), 50, 51, 53, 54]
    assert kept[0] == good  # the short and the missing text are gone
    lines = {r.doc_id: r.text for r in spark.read.parquet(f"{scratch}/step1").collect()}
    assert kept[1] == [n for n in good if n != 50] and shared in lines[53] and shared not in lines[54]
    assert kept[2] == [*range(40), 51, 53, 54]  # a repeated row stays once
    assert sorted(set(kept[4])) == kept[3] == [*range(40), 53, 54]
    assert corpus_pipeline.run(spark, scratch).count() == len(kept[4])
