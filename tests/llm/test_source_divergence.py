"""Divergence of sources against the sums taken term by term."""

import random
import re
from collections import Counter, defaultdict

from staffline.llm.source_divergence import source_divergence

DOCS = "text string, lang string, source string, value int"


def divergence_of(rows, least, top):
    docs, times, held = defaultdict(set), defaultdict(Counter), Counter()
    for n, (text, lang, source, _) in enumerate(rows):
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang].add(source)
        times[lang, source].update(terms)
        held.update((lang, t) for t in set(terms))
    result = set()
    for lang, sources in docs.items():
        kept = [t for (at, t), n in held.items() if at == lang and n >= least]
        whole = sum((times[lang, s] for s in sources), Counter())

        def share(counts, t):
            return 1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept))

        def excess(p, q):
            return (p - q) ** 2 // q

        shares = {s: {t: share(times[lang, s], t) for t in kept} for s in sources}
        for s in sources:
            pairs = [(-sum(excess(shares[s][t], shares[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-excess(shares[s][t], share(whole, t)), t) for t in kept
                     if times[lang, s][t] and shares[s][t] > share(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


def test_sums_over_the_tree_equal_sums_over_terms(spark):
    rng = random.Random(6)
    words = ["the", "The", "of", "a", "ünï", "ÜNÏ", "naïve", "x1y", "z_z", "日本", "rare", "don't", "É"] + [f"w{c}" for c in "abcdefghij"]
    rows = [(" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 25))),
             rng.choice(["en", "en", "fr", None]), rng.choice(["s1", "s1", "s2", "s3", "S", None]), 1) for _ in range(150)]
    rows += [(None, "en", "silent", 1), ("once", "xx", "s1", 1), ("never", "xx", "s2", 1), ("", "yy", None, 1)] + [rows[0]] * 3
    found = source_divergence(spark.createDataFrame(rows, DOCS), 3, 4).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == divergence_of(rows, 3, 4)
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0
