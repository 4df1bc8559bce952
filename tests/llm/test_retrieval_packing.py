"""Packing beside like documents: every token is placed once, and neighbours come from the index."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from staffline.llm import retrieval_packing as packing
from staffline.llm.tokens import tokenizer_path

NAME = "byte_bpe_50k.json"


def test_every_token_is_placed_once_without_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCS", 20)
    monkeypatch.setattr(packing, "TASK_DOCS", 60)
    rng = random.Random(1)
    texts = [None, "", " ", "long " * 3000, "same text", "same text"] + [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 90))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, sequence_id int")
    rows = packing.pack_related_documents(docs, tokenizer_path(NAME), 64).collect()
    library = Tokenizer.from_file(tokenizer_path(NAME))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    placed, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.start == placed[r.doc_id] and len(part) == r.length > 0 and r.ids_crc32 == zlib.crc32(part.tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        placed[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert placed == {i: len(x) for i, x in ids.items()}
    lengths = []
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        lengths.append(int(ends[-1]))
    assert all(n & (n - 1) == 0 and n <= 64 for n in lengths) and sum(n < 64 for n in lengths) < 6 * 5
    assert packing.pack_related_documents(docs.limit(0), tokenizer_path(NAME)).count() == 0


def test_closest_document_is_the_one_brute_force_finds():
    rng = np.random.default_rng(3)
    documents = [rng.zipf(1.3, rng.integers(1, 60)).clip(max=299).astype("<u2") for _ in range(80)]
    holding = np.zeros(300, np.int64)
    for ids in documents:
        holding[np.unique(ids)] += 1
    mean = np.mean(list(map(len, documents)))
    shard, unused = packing.Shard(documents, packing.TermWeights(holding, len(documents), mean)), set(range(80))

    def score(asked, ids):
        total = 0
        for t in set(asked.tolist()):
            times, rarity = (ids == t).sum(), np.log((80 - holding[t] + 0.5) / (holding[t] + 0.5))
            total += max(rarity, 0) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(ids) / mean))
        return total

    asked = documents[0]
    for _ in range(80):
        best = max(score(asked, documents[i]) for i in unused)
        found = shard.take_closest(packing.np.unique(asked).astype(np.int64))
        assert np.isclose(score(asked, documents[found]), best, rtol=1e-4) or best == 0
        unused.remove(found)
        asked = documents[found]
    assert shard.take_closest(asked) is None


def test_documents_of_a_topic_share_sequences(spark):
    rng = random.Random(8)
    topics = [[f"{a}{b}" for b in "klmnprst"] for a in ["ba", "ce", "di", "fo", "gu", "hy"]]  # made-up words
    texts = [" ".join(rng.choices(topics[i % 6], k=30)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sequences = defaultdict(list)
    for r in packing.pack_related_documents(docs, tokenizer_path(NAME), 256).collect():
        sequences[r.sequence_id].append(r.doc_id % 6)
    same = [max(map(held.count, held)) / len(held) for held in sequences.values()]
    assert np.mean(same) > 0.9
