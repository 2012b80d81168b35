"""The whole corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_clean_texts_come_out_once_with_their_batches(spark, documents, scratch):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in ("gar", "hou", "ri", "moun", "fo", "lan") for b in ("den", "se", "ver", "tain", "rest", "tern")]
    texts = [" ".join(draw.choice(words) for _ in range(80)) + "." for _ in range(6)]
    secret = "password=Tr0ub4dor999"  # made up
    rows = [*enumerate(texts), (10, texts[0]), (11, None), (12, ""), (13, "too short"), (14, texts[5][::-1] + " " + secret)]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    found = {row["doc_id"]: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 5, 14]
    assert [found[n]["text"] for n in range(6)] == texts
    assert secret.split("=")[1] not in found[14]["text"]
    assert all(row["batch"] is not None and row["n_tokens"] <= row["padded"] for row in found.values())


def test_empty_corpus(spark, documents, scratch):
    documents([]).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
