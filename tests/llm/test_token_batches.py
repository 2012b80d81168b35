"""Documents are packed by their tokens, on made-up texts."""

from gated_progress.llm import packing


def test_a_document_is_cut_by_tokens_and_not_by_bytes(documents):
    rows = packing.pack_tokens(documents([(1, "the house " * 2000), (2, None)])).collect()
    assert sorted((r["doc_id"], r["part"]) for r in rows) == [(1, 0), (2, 0)]
    assert 0 < max(r["n_tokens"] for r in rows) < 8192
