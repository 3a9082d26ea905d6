"""The source audit against a plain count of all terms."""

from __future__ import annotations

import collections
import itertools
import re

import numpy as np
import pytest

from fieldpulse.llm import divergence, queries

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows: list[tuple], top: int) -> list[tuple]:
    """The audit of rows (lang, source, text)."""
    counts, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        sources = {s: counts[lang, s] for x, s in counts if x == lang}
        everywhere = sum(sources.values(), collections.Counter())

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // (total + len(kept)) for t in kept}

        share, usual = {s: shares(c) for s, c in sources.items()}, shares(everywhere)
        for s, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in share.items() if o != s]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if sources[s][t] and p[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("cells", [40, 1 << 18])
def test_audit_matches_a_plain_count(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    words = ["barley", "Barley", "barleywine", "barleywines", "ÄHRE", "ähre", "日本語", "oats", "a", "b2c", "oat", "x" * 300, "x" * 299 + "y"]
    rows = [(lang, f"s{k % 5}", " ".join(words[(k * j) % len(words)] for j in range(1, k % 9 + 2))) for k in range(60) for lang in ("en", "de")]
    rows += [("fr", "s1", "seul"), ("fr", None, None), (None, "s1", "no language"), (None, None, ""), ("en", "empty", "12 34"), ("en", "s1", "barley " * 20_000)]
    rows += [("es", "s1", "uno dos"), ("es", "s1", "uno dos"), ("es", "s2", "uno dos tres")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")
    assert sorted(map(tuple, divergence.audit(docs, top_terms=4).collect())) == plain_audit(rows, 4)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_audit_of_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "source", "text").collect()
    assert sorted(map(tuple, queries.audit_sources(spark, sf001).collect())) == plain_audit(list(map(tuple, rows)), 200)


def test_pointers_are_sorted_by_their_terms():
    terms = ["".join(t) for n in (1, 3) for t in itertools.product(["ab", "abcdefgh", "é"], repeat=n)] * 2
    data = np.frombuffer(" ".join(terms).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) + 1 for t in terms]) - 1
    order, run = divergence.sort_pointers(data, ends - [len(t.encode()) for t in terms], ends)
    assert [terms[k].encode() for k in order] == sorted(t.encode() for t in terms)
    assert len(set(run.tolist())) == len(set(terms)) == len({(terms[k], r) for k, r in zip(order, run, strict=True)})
