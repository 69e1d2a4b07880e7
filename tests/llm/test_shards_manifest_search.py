"""Shards, the hash tree and ranked search against plain versions of them, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest, ranked_search, shards
from tessera.session import new_work_folder

#: The last columns have names that the operators use inside.
DDL = "doc_id long, text string, lang string, key long, shard string, node string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["Ab", "cd", "ef1", "gh", "ß", "zé"]) + rng.choice("abcdefgh") for _ in range(rng.randint(1, 60)))
             for _ in range(400)]
    texts += ["same text in many rows"] * 150 + ["long " * 4000] * 2 + [None, "", " .,!", "\U0001F600 x"]
    langs = [None, "en", "de", "en", "en"]
    return [(i * 7, t, "zz" if i == 5 else langs[i % 5], 1, "x", "y") for i, t in enumerate(texts)]


def test_shards_are_even_and_keep_every_row(spark, rows):
    dealt = shards.shard_documents(spark.createDataFrame(rows, DDL).repartition(5), 6, new_work_folder(spark, "shards"))
    found = dealt.select("document.*", F.col("size"), F.col("shard").alias("place"), "slot").collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in found))) == sorted(map(repr, rows))
    assert all(r["size"] == 16 + len((r["text"] or "").encode()) for r in found)
    held, slots = Counter(), defaultdict(list)
    for r in found:
        held[r["place"]] += r["size"]
        slots[r["place"]].append(r["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    # Two texts are larger than an even share, so each has a shard to itself.
    assert sorted(held.values())[-2:] == [20016, 20016] and len(held) == 6
    others = sorted(held.values())[:4]
    assert others[-1] - others[0] < 0.05 * others[-1]


def test_splitters_lie_where_counting_puts_them(spark):
    rng = random.Random(3)
    keys = [(rng.getrandbits(63), rng.randint(1, 50)) for _ in range(3000)] + [(5 << 40, 40_000)]
    total = sum(size for _, size in keys)
    targets = [total * i / 7 for i in range(1, 7)]
    found = shards.find_splitters(spark.createDataFrame(keys, "key long, size long"), targets, 10)
    below = [sum(size for key, size in keys if key < s) for s in found]
    assert found == sorted(found)
    assert all(abs(b - t) <= 25 or abs(b - t) <= 20_000 and t < 45_000 for b, t in zip(below, targets, strict=True))


def test_an_empty_table_has_no_shards(spark):
    assert shards.shard_documents(spark.createDataFrame([], DDL), 6, new_work_folder(spark, "shards")).count() == 0


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root, and each leaf's siblings from the bottom up."""
    below, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for a in runs:
            for k, leaves in enumerate(below[a:a + 8]):
                for leaf in leaves:
                    siblings[leaf] += nodes[a:a + k] + nodes[a + k + 1:a + 8]
        nodes, below = [_hash("".join(nodes[a:a + 8])) for a in runs], [sum(below[a:a + 8], []) for a in runs]
    return nodes[0], siblings


def test_every_row_proves_itself(spark, rows):
    frame = spark.createDataFrame(rows, DDL).repartition(4)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = {r.doc_id: r for r in manifest.prove_rows(frame, ["doc_id", "text"], "lang", "doc_id", {"text": changed}).collect()}
    groups = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        written = "-" if text is None else f"{len(text.encode())}:{text}"
        groups[lang].append((doc_id, _hash(f"{len(str(doc_id))}:{doc_id}{written}")))
    names = sorted(groups, key=lambda lang: lang or "")
    trees = {lang: _tree([leaf for _, leaf in sorted(groups[lang])]) for lang in names}
    root, above = _tree([trees[lang][0] for lang in names])
    texts = {r[0]: r[1] for r in rows}
    for lang, over in zip(names, above, strict=True):
        for (doc_id, leaf), siblings in zip(sorted(groups[lang]), trees[lang][1], strict=True):
            r = found[doc_id]
            assert (r.leaf, r.subroot, r.root) == (leaf, trees[lang][0], root)
            assert "".join(s.left + s.right for s in r.proof) == "".join(siblings + over)
            same = doc_id % 3 or texts[doc_id] in (None, (texts[doc_id] or "").lower())
            assert r.verified == bool(same) == (r.folded_root == root)
    assert len(found) == len(rows)


def test_a_manifest_of_nothing_and_of_repeated_rows(spark, rows):
    assert manifest.prove_rows(spark.createDataFrame([], DDL), ["text"], "lang", "doc_id").count() == 0
    twice = spark.createDataFrame(rows[:20] * 2 + [(None, None, None, 1, "x", "y")], DDL)
    proven = manifest.prove_rows(twice, ["doc_id", "text"], "lang", "doc_id")
    assert proven.count() == 41 and proven.where("not verified").count() == 0


def _terms(text):
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return Counter(re.findall(ranked_search.TERM, lower))


def test_ranked_search_finds_the_highest_scores(spark, rows, monkeypatch):
    items = [(1, "ab efa CD gh same"), (2, None), (3, ""), (4, "unknown"), (5, "text text text ßa zéb"), (6, "long x"),
             (7, " ".join(r[1] or "" for r in rows[:40])), (8, "same text in many rows")]
    held = {r[0]: _terms(r[1]) for r in rows if _terms(r[1])}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    holders = Counter(t for c in held.values() for t in c)
    expected = []
    for item_id, text in items:
        scores = []
        for doc_id, own in held.items():
            norm = 75 + 25 * sum(own.values()) * n // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 12 * norm)) for t, k in _terms(text).items() if own[t])
            scores += [(-score, doc_id)] if score else []
        expected += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:9])]
    index = ranked_search.build_index(spark.createDataFrame(rows, DDL).repartition(3), new_work_folder(spark, "index"))
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    assert sorted(map(tuple, ranked_search.search_index(index, asked, 9).collect())) == expected
    monkeypatch.setattr(ranked_search, "_QUERY_TERMS", 50)  # several groups of items
    assert sorted(map(tuple, ranked_search.search_index(index, asked, 9).collect())) == expected


def test_ranked_search_in_nothing_or_for_nothing(spark, rows):
    asked = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    empty = ranked_search.build_index(spark.createDataFrame([], DDL), new_work_folder(spark, "index"))
    assert ranked_search.search_index(empty, asked, 3).count() == 0
    index = ranked_search.build_index(spark.createDataFrame(rows[:9], DDL), new_work_folder(spark, "index"))
    assert ranked_search.search_index(index, asked.limit(0), 3).count() == 0
