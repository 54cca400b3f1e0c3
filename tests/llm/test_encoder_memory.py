"""New pieces are encoded a few at a time."""

from types import SimpleNamespace

import pyarrow as pa

from dialkit.llm import token_files


def test_few_encodings_are_held_at_once(monkeypatch):
    asked = []

    def encode(texts, add_special_tokens):
        asked.append(len(texts))
        return [SimpleNamespace(ids=[len(t)]) for t in texts]

    monkeypatch.setattr(token_files, "ENCODED_AT_ONCE", 10, raising=False)
    encoder = token_files.PieceEncoder.__new__(token_files.PieceEncoder)
    encoder.tokenizer, encoder.end_id, encoder.max_pieces, encoder.max_ids = SimpleNamespace(encode_batch_fast=encode), 0, 1000, 1000
    encoder._forget()
    ids, ends = encoder.encode(pa.array(["x" * n for n in range(1, 26)]))
    assert max(asked) == 10 and sum(asked) == 25
    assert ids[::2].tolist() == list(range(1, 26)) and ends[-1] == 50
