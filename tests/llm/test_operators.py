"""The corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import math
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fieldpulse.llm import byte_bpe, exact_dedup, id_filter, importance, jaccard_join, licenses, mixing, queries, substring_dedup, warc
from fieldpulse.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PROSE = " ".join(f"wheat{k % 17} field{k % 29} row{k}" for k in range(40))
ODD = [
    (1, PROSE, "a"), (2, PROSE.replace(" ", "\n\t"), "a"), (3, PROSE + " end", None), (4, None, "b"), (5, "", "b"), (5, "", "b"),
    (6, " \n\t ", None), (7, "one", "c"), (8, "ONE", "c"), (None, "no id here", "c"), (9, "x" * 70_000, "a"), (10, "stone " * 30_000, "a"),
    (11, "under the MIT license, Apache License, Version 2.0", "c"), (11, "a second text of this id", "c"), (12, "日本語 ünï 🎉 text's  we'll", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "kept") for row in ODD], "doc_id long, text string, source string, score string")


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def rows(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns or "*").collect())


def test_mix_comes_near_its_targets(corpus, docs, empty):
    for table in (corpus, docs):
        plan = mixing.plan_mix(table).toPandas()
        assert len(plan) == table.count()
        assert list(plan["size"].sort_values()) == sorted(len(WORD.findall(r.text or "")) for r in table.select("text").collect())
        assert (plan["taken"] <= 3 * plan["size"]).all()
        by_source = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
        assert ((by_source["taken"] - by_source["target"]).abs() <= 8 + 0.01 * by_source["target"]).all()
        assert (by_source["target"] <= 3 * by_source["size"] + 1e-6).all()
        assert by_source["target"].sum() == pytest.approx(by_source["size"].sum())
        mixed = mixing.mix(table)
        assert mixed.columns == table.columns
        assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == plan["taken"].sum()
    assert mixing.mix(empty).count() == 0


def test_mix_keeps_columns_of_any_name(docs):
    names = [*mixing.ADDED, "quota", "source_key", "shard", "blocks", "_draw", "_turn"]
    wide = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names])
    mixed = mixing.mix(wide)
    assert mixed.columns == wide.columns
    assert rows(mixed.drop(*names)) == rows(mixing.mix(docs))
    assert mixed.where(" or ".join(f"{name} <> concat('{name}', doc_id)" for name in names)).isEmpty()


def test_words_are_counted_without_listing_them(spark):
    texts = [None, "", " ", "\n\t \r\f\v", "x", " x ", "one  two\n\nthree ", "\u00a0 \u2028 \U0001f33e", "$1 \\ x"]
    counted = spark.createDataFrame([(x,) for x in texts], "text string").select("text", mixing.word_count(F.col("text")).alias("size"))
    assert {r["text"]: r["size"] for r in counted.collect()} == {x: len(WORD.findall(x or "")) for x in texts}
    assert "regexp_extract_all" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_mix_counts_the_words_of_a_text_once_in_its_last_step(docs):
    for planned in (mixing.plan_mix(docs).select("doc_id", "taken"), mixing.plan_mix(docs)):
        assert planned._jdf.queryExecution().optimizedPlan().toString().count("regexp_") == 1


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    weights = {"a": 53_000, "b": 24_000, "c": 23_000, "d": 1, "e": 0}
    seats = dict.fromkeys(weights, 0)
    for _ in range(97):
        seats[max(weights, key=lambda k: (weights[k] / (2 * seats[k] + 1), -ord(k)))] += 1
    claims = spark.createDataFrame([(k, float(w), 97) for k, w in weights.items()], "name string, weight double, seats long")
    assert {r["name"]: r["quota"] for r in mixing.apportion(claims, [], "name", "weight", "seats").collect()} == seats


def test_license_phrases_match_brute_force(spark, corpus, docs, empty):
    token = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    separators = [(k, f"some{c}words under the MIT license and{c} Apache License, Version 2.0{c} end") for k, c in enumerate("\x85\u2028\u2029")]
    for table in (corpus, docs, spark.createDataFrame(separators, "doc_id long, text string")):
        want = collections.Counter()
        for doc_id, text in table.select("doc_id", "text").collect():
            words = token.findall((text or "").translate(LOWER))
            places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
            starts = [k for k, _ in places]
            want[doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))] += 1
        assert rows(licenses.scan_licenses(table), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == want
    assert licenses.scan_licenses(empty).count() == 0


def test_license_rules_settle_overlaps(spark):
    texts = {
        "This is licensed under the GNU Lesser General Public License, version 3": "lgpl-3",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        "see https://www.mozilla.org/MPL/2.0 and the ISC license": "isc,mpl-2",
        "a licence to fish": "",
        "License: Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        "the GNU Library General Public License version 2": "lgpl-2",
        "FreeBSD license": "bsd-2",
        "Expat license": "mit",
        "OpenRAIL license": "openrail",
    }
    found = licenses.scan_licenses(spark.createDataFrame([(k,) for k in texts], "text string")).select("text", "labels").collect()
    assert {r.text: r.labels for r in found} == texts


def spellings(pattern):
    """Texts that a pattern matches, with and without each part that may be missing."""
    inner = re.search(r"\(([^()]*)\)(\?)?|\[(.)[^]]*(.)\]\*?|(.)\?", pattern)
    if not inner:
        return {pattern}
    group, optional, first, last, letter = inner.groups()
    options = group.split("|") if group is not None else [first, last] if first else [letter]
    options += [""] if optional or letter else []
    return set().union(*(spellings(pattern[: inner.start()] + x + pattern[inner.end() :]) for x in options))


def test_each_license_rule_finds_its_notice_alone(spark):
    rules = [(label, pattern.replace(licenses.GRANT_WORDS, "licensed under the "), pattern) for label, pattern, *_ in licenses.rules()]
    texts = set()
    for _, short, pattern in rules:
        alone = spellings(short)
        assert alone and all(re.fullmatch(pattern, x) for x in alone)
        texts |= alone
    compiled = [(label, re.compile(f" (?:{pattern})(?= )")) for label, _, pattern in rules]
    want = {}
    for text in texts:
        kept = []
        for label, pattern in compiled:
            for x in pattern.finditer(f" {text} "):
                if not any(start <= x.start() and x.end() <= end for start, end, _ in kept):
                    kept.append((*x.span(), label))
        phrases = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {text} "}
        want[text.replace(" ", "-\n")] = ",".join(sorted({label for *_, label in kept} | phrases))
    assert len(rules) == 288 and all(want.values())
    found = licenses.scan_licenses(spark.createDataFrame([(x,) for x in want], "text string").repartition(8)).select("text", "labels").collect()
    assert {r.text: r.labels for r in found} == want


def test_license_notices_that_touch_are_all_found(spark):
    texts = {
        "CC BY, MIT license": "cc-by,mit",
        "SPDX-License-Identifier: MIT\nMIT license; mit Bus und Bahn": "mit",
        "mit Bus und Bahn": "",
        "PO\u017fTGRESQL license, blue oa\u212a model license": "",
        "\u017f\u212a": "",
        "...": "",
        "": "",
        None: "",
    }
    table = spark.createDataFrame([(k,) for k in texts], "text string")
    found = licenses.scan_licenses(table.union(table)).select("text", "labels", "n_words").collect()
    assert len(found) == 2 * len(texts)
    assert {r.text: r.labels for r in found} == texts
    assert {r.text: r.n_words for r in found if not r.labels} == {"mit Bus und Bahn": 4, "PO\u017fTGRESQL license, blue oa\u212a model license": 6, "\u017f\u212a": 1, "...": 0, "": 0, None: 0}


def test_license_scan_lists_no_words_and_cuts_each_text_once(docs):
    plan = licenses.scan_licenses(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all(coalesce(text" not in plan
    assert plan.count("coalesce(text") == 1


def test_quality_statistics_match_brute_force(corpus, docs, empty):
    ratios = importance.fit_ratios(corpus, corpus)
    assert abs(ratios).max() < 1e-6
    for table in (corpus, docs):
        want = collections.Counter()
        for doc_id, text in table.select("doc_id", "text").collect():
            words, covered, seen, again = WORD.findall(text or ""), set(), set(), 0
            windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
            for k, n in enumerate(map(collections.Counter(windows).__getitem__, windows)):
                covered |= set(range(k, k + 8)) if n > 1 else set()
            for line in (text or "").split("\n"):
                again += bool(WORD.search(line)) and line in seen
                seen.add(line)
            want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)] += 1
        assert rows(importance.judge(table, ratios), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == want
    assert importance.judge(empty, ratios).count() == 0


def test_exact_copies_match_brute_force(corpus, docs, empty):
    for table in (corpus, docs):
        groups = collections.defaultdict(list)
        for doc_id, text in table.select("doc_id", "text").collect():
            groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id is None, doc_id))
        want = collections.Counter()
        for text, members in groups.items():
            for _, _, doc_id in members:
                want[doc_id, min(members)[2], len(members), doc_id == min(members)[2], hashlib.sha256(text.encode()).digest()] += 1
        got = exact_dedup.find_copies(table).select("doc_id", "keep_id", "group_size", "kept", "digest").collect()
        assert collections.Counter((*r[:4], bytes(r[4])) for r in got) == want
        left = exact_dedup.deduplicate(table)
        assert left.columns == table.columns and left.count() == len(groups)
    assert exact_dedup.find_copies(empty).count() == 0


def test_tokens_equal_a_public_encoder_and_decode_to_the_text(docs, corpus, empty):
    ranks = queries.byte_bpe_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=known, special_tokens={})
    for table in (docs, corpus):
        for row in byte_bpe.decode(byte_bpe.encode(table, ranks), ranks).collect():
            assert bytes(row.decoded) == (row.text or "").encode()
            assert bytes(row.token_ids) == b"".join(x.to_bytes(4, "little") for x in other.encode_ordinary(row.text or ""))
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_linked_groups_match_all_pairs(corpus, docs, empty):
    for table, (size, percent) in itertools.product((corpus, docs), ((4, 85), (5, 80))):
        sets, holders, common = [], collections.defaultdict(list), collections.Counter()
        for doc_id, text in table.select("doc_id", "text").collect():
            words = WORD.findall((text or "").translate(LOWER))
            sets.append((doc_id, {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()))
            for shingle in sets[-1][1]:
                holders[shingle].append(len(sets) - 1)
        for having in holders.values():
            common.update(itertools.combinations(having, 2))
        root = list(range(len(sets)))
        for (a, b), n in common.items():
            if 100 * n >= percent * (len(sets[a][1]) + len(sets[b][1]) - n) and root[a] != root[b]:
                root = [root[a] if x == root[b] else x for x in root]
        low = {r: min((sets[k][0] for k, x in enumerate(root) if x == r and sets[k][0] is not None), default=None) for r in set(root)}
        want = collections.Counter((doc_id, len(found), low[root[k]]) for k, (doc_id, found) in enumerate(sets))
        for block in (jaccard_join.BLOCK_SETS, 2):
            assert rows(jaccard_join.linked_groups(table, size, percent, block), "doc_id", "n_shingles", "component_id") == want
    assert jaccard_join.linked_groups(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark):
    """A chain of texts in which only neighbours link, next to many copies of one text with small changes."""
    words = [f"w{k}" for k in range(400)]
    chain = [(k, " ".join(words[6 * k : 6 * k + 100])) for k in range(30)]
    copies = [(100 + k, " ".join([*words[200:300], f"own{k}"])) for k in range(40)]
    table = spark.createDataFrame([*chain, *copies, (500, "nothing like it")], "doc_id long, text string")
    want = {r.doc_id: r.component_id for r in jaccard_join.linked_groups(table).collect()}
    assert len(set(want.values())) < 20 and want[139] == want[100]
    for block in (3, 10):
        assert {r.doc_id: r.component_id for r in jaccard_join.linked_groups(table, block=block).collect()} == want


def test_near_copies_go_but_other_texts_of_their_ids_stay(spark):
    table = [(1, PROSE), (2, PROSE + " end"), (2, "a second text of this id"), (None, PROSE + " end of it"), (None, "no id here"), (3, None), (4, "")]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    assert rows(jaccard_join.keep_one_of_each(docs), "doc_id", "text") == collections.Counter([table[0], table[2], *table[4:]])


def test_components_follow_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(k, 1) for k in range(1, 41)} | {(100, 100), (101, 100)}


def test_shared_passages_are_found(corpus, docs, empty):
    found = {r.doc_id for r in substring_dedup.shared_passages(corpus).collect()}
    long, short = collections.defaultdict(set), collections.defaultdict(set)
    for doc_id, text in corpus.select("doc_id", "text").collect():
        words = WORD.findall((text or "").translate(LOWER))
        for size, seen in ((51, long), (20, short)):
            for k in range(len(words) - size + 1):
                seen[hash(tuple(words[k : k + size]))].add(doc_id)
    sharing = lambda seen: set().union(*(x for x in seen.values() if len(x) > 1))
    assert sharing(long) <= found <= sharing(short)
    assert {(r.doc_id, r.removed) for r in substring_dedup.shared_passages(docs).collect()} == {(1, False), (2, True), (3, True)}
    assert substring_dedup.shared_passages(empty).count() == 0


def test_id_filter_misses_no_id(spark):
    ids = spark.range(0, 3000).select(F.xxhash64("id").alias("x")).union(spark.createDataFrame([(0,), (-1,), (2**63 - 1,)], "x long"))
    held, others = (np.array([r["x"] for r in table.collect()]) for table in (ids, spark.range(5000, 8000).select(F.xxhash64("id").alias("x"))))
    table = id_filter.bitmap_of(ids)
    assert id_filter.may_hold(table, held).all() and id_filter.may_hold(table, others).sum() < 10
    assert not id_filter.may_hold(id_filter.bitmap_of(ids.limit(0)), held).any()


@pytest.mark.parametrize("frequent", [2, 10_000])
def test_text_is_removed_only_where_a_copy_stays(spark, monkeypatch, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    first, second = (" ".join(f"{name}{k}" for k in range(60)) for name in ("oats", "rye"))
    texts = [(1, first), (5, f"{first}\n{second}"), (9, second)]
    found = substring_dedup.shared_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    assert rows(found) == collections.Counter([(1, 0, 60, 1, False), (5, 0, 60, 1, True), (5, 60, 120, 5, False), (9, 0, 60, 5, True)])


def test_trusted_texts_set_the_weight(spark):
    trusted, raw = ["barley oats barley"] * 3, ["barley oats barley", "zzqz zzqz zzqz", "ü barley"]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    grams = lambda texts: collections.Counter(b[k : k + 3] for b in (t.encode() for t in texts) for k in range(len(b) - 2))
    bucket = lambda gram: (int.from_bytes(gram, "little") * 0x9E3779B1 & 0xFFFFFFFF) >> 16
    counts = [collections.Counter() for _ in range(2)]
    for count, texts in zip(counts, (trusted, raw)):
        for gram, n in grams(texts).items():
            count[bucket(gram)] += n
    scale = counts[0].total() / counts[1].total()
    ratio = lambda b: math.log((counts[0][b] + 5) / (counts[1][b] * scale + 5))
    weight = lambda text: sum(n * ratio(bucket(g)) for g, n in grams([text]).items()) / grams([text]).total()
    judged = importance.judge(frame(raw), importance.fit_ratios(frame(trusted), frame(raw)), min_weight=0.0)
    found = {r.text: r.weight for r in judged.collect()}
    assert found == pytest.approx({text: weight(text) for text in raw}, abs=1e-5)
    assert found[raw[0]] > 0 > found[raw[1]]


def test_archive_round_trip(spark, scratch):
    page = "<p>" + "grain " * 40 + "</p>"
    table = [(3, "u3", page), (1, "u1\r\nx", page), (2, None, page), (4, "u4", "short"), (5, "u5", "short"), (6, "u6", None), (None, "u", "ü" * 90)]
    records = warc.with_revisits(spark.createDataFrame(table, "page_id long, url string, html string"))
    warc.write_archive(records, f"{scratch}/archive")
    read = {r.page_id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in read.items()} == {k: ("revisit", 1) if k in (2, 3) else ("response", None) for k, _, _ in table}
    for page_id, _, html in table:
        raw = (html or "").encode()
        assert (read[page_id].payload_bytes, read[page_id].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
    bundles = [open(f"{scratch}/archive/{x}", "rb").read() for x in os.listdir(f"{scratch}/archive") if x.startswith("part-")]
    assert any(warc._index(b, warc._footer(b)) and warc.read_record(b, 1)[1] == page.encode() for b in bundles if any(i[0] == 1 for i in warc._index(b, warc._footer(b))))
