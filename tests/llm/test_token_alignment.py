"""Token groups and links against a token-by-token walk. All texts are made up."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from rillet.llm import token_alignment
from rillet.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]


def encoders(files):
    """The libraries' own encoders, and the bytes of each B token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    spelt = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
             for i in range(b.get_piece_size())]
    return a, b, spelt


def groups(text, encode, spelt, tokens_a):
    """Lists of A and B ids between common ends; None if the text has no tokens."""
    a, b, found = encode[0].encode(f" {text}", add_special_tokens=False).ids, encode[1].encode(text or ""), []
    if not text or b"".join(spelt[i] for i in b) != f" {text}".encode():
        return None
    end_a = end_b = at = 0
    ours, theirs = [], []
    for token in a:
        ours.append(token)
        end_a += len(tokens_a[token])
        while end_b < end_a:
            theirs.append(b[at])
            end_b += len(spelt[b[at]])
            at += 1
        if end_a == end_b:
            found.append((ours, theirs))
            ours, theirs = [], []
    return found


def test_alignment_against_a_walk(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE", 500)
    rng = np.random.default_rng(3)
    texts = [" ".join("".join(rng.choice(list("aeinrstéß中😀-1"), rng.integers(1, 12))) for _ in range(30)) for _ in range(12)]
    texts += [None, "", " ", "a ▁ b", "<s> <|endoftext|> <unk>", "a" * 3000, "\x00\n\n  x\t", texts[0], texts[0]]
    *encode, spelt = encoders(files)
    with open(files[0], encoding="utf-8") as file:
        tokens_a = token_alignment.Codec.of_description(file.read()).tokens
    found = [groups(t, encode, spelt, tokens_a) for t in texts]
    links = [Counter((a, b) for ours, theirs in g or () for a in ours for b in theirs) for g in found]
    held = Counter(pair for one in links for pair in one)
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = [(sum(len(o) for o, _ in g or ()), sum(len(t) for _, t in g or ()), len(g or ()), sum(one.values()),
             "" if g is None else hashlib.sha256(";".join(
                 ",".join(map(str, o)) + "|" + ",".join(map(str, t)) for o, t in g).encode()).hexdigest(),
             sum(n for pair, n in one.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in one.items()))
            for g, one in zip(found, links)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, id string, pairs string")
    rows = token_alignment.token_links(docs.repartition(3), *files).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == want
    assert [i for i, g in enumerate(found) if g is None] == [12, 13, 15]


def test_without_rows(spark, files):
    assert token_alignment.token_links(spark.createDataFrame([], "doc_id string, text string"), *files).collect() == []
