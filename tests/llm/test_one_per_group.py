"""One document stays of each group of near copies, whatever their ids, on made-up texts."""

from gated_progress.llm import simhash


def test_shared_and_missing_ids_neither_lose_nor_keep_texts(documents):
    one, two, three = (" ".join(f"{name}{i}" for i in range(200)) for name in "abc")
    rows = [(1, one), (1, two), (1, two), (2, one), (None, three), (None, three), (None, one)]
    kept = simhash.keep_one_per_group(documents(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, three), (1, one), (1, two)]
