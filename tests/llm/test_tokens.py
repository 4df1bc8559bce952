"""Token counts and packing against the tokenizer library itself."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from staffline.llm.packing import OpenSequences, pack_documents, packed_sequences
from staffline.llm.token_counts import count_tokens
from staffline.llm.tokens import TextEncoder, tokenizer_path

# Invented texts that are awkward to tokenize.
ODD = [None, "", " ", "\n\n", "plain words only", "Two  spaces,\ttabs\r\nand lines ", "naïve café Ünï 東京 🙂 é", "<|endoftext|> [UNK] </w>",
       "don't can't 12,345.67 a_b-c/d", "x" * 3000, "word " * 4000, "\x1c\x1d odd   blanks   here", "ends with space ", "CamelCase ALLCAPS",
       "End. of,a.b...c ,. é. 日本. x.) it's. A.B.C., ß,\u0301 3.14,15 <|endoftext|>. <|endoftext|.>"]


def ids_of(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_encoding_gives_the_library_ids(name):
    rng = random.Random(4)
    bits = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x85", "\x1e", "\x1f", "a", "B", "'s", "'T", "'", "1", "½", "É", "e\u0301", "ß", "İ", "Σ", "ΑΣ",
            "漢", "한", "🙂", "\u200d", ".", "--", "_", "<|endoftext|>", "<|startoftext|>", "\x00", "ﬁ", "\U0001d4b3", "\ua7cb", "</w>"]
    texts = ODD + ["".join(rng.choices(bits, k=rng.randint(1, 20))) for _ in range(3000)]
    library = Tokenizer.from_file(tokenizer_path(name))
    ids, bounds = TextEncoder(tokenizer_path(name)).encode(texts)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)[:60]


def test_counts_come_from_the_cache_on_a_second_run(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD + ODD)] + [(None, "a b", 7)], "doc_id long, text string, n_tokens int")
    cache, tokenizer = f"file://{tmp_path}/counts", tokenizer_path("byte_bpe_50k.json")
    want = {(i, len((t or "").encode()), len(ids_of("byte_bpe_50k.json", t))) for i, t in enumerate(ODD + ODD)} | {(None, 3, len(ids_of("byte_bpe_50k.json", "a b")))}
    for _ in range(2):
        rows = count_tokens(docs, tokenizer, cache).collect()
        assert {tuple(r)[:3] for r in rows} == want and len(rows) == len(want)
        assert all(r.over_limit == (r.n_tokens > 1024) for r in rows)
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD}) + 1  # each text once
    assert count_tokens(docs.limit(0), tokenizer).count() == 0


def test_tightest_open_sequence_is_taken():
    rng, tree, rooms = random.Random(2), OpenSequences(64), {}
    for step in range(2000):
        length = rng.randint(1, 64)
        found = tree.take_tightest(length)
        fitting = [r for r in rooms.values() if r >= length]
        assert (found and found[1]) == (min(fitting) if fitting else None)
        if found:
            assert rooms.pop(found[0]) == found[1]
        if rng.random() < 0.7:
            rooms[step] = rng.randint(1, 64)
            tree.add(step, rooms[step])


def test_packed_sequences_hold_every_document(spark):
    texts = ODD + [" ".join(["some words of a text"] * n) for n in range(1, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    name, capacity = "word_bpe_49k.json", 256
    placed = pack_documents(docs, tokenizer_path(name), capacity)
    rows = placed.collect()
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, placed, tokenizer_path(name), capacity).collect()}
    pieces, used = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        part = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r.start == len(pieces[r.doc_id])
        pieces[r.doc_id] += part
        used[r.sequence_id].append((r.offset, r.length))
    assert [pieces[i] for i in range(len(texts))] == [ids_of(name, t) + [0] for t in texts]
    for parts in used.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(used) <= sum(r.length for r in rows) / capacity + 2
    assert pack_documents(docs.limit(0), tokenizer_path(name)).count() == 0
