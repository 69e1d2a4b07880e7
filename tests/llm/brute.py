"""Plain versions of the operators, written for clarity; the tests compare results with them."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np


def components(ids, links):
    """Smallest id reachable from each."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def shingle_components(rows, size, percent):
    """doc_id -> (n_shingles, component_id)"""
    sets = {i: shingles(t, size) for i, t in rows}
    by_shingle, shared = defaultdict(list), defaultdict(int)
    for i in sorted(sets):
        for s in sets[i]:
            by_shingle[s].append(i)
    for ids in by_shingle.values():
        for x, a in enumerate(ids):
            for b in ids[x + 1:]:
                shared[a, b] += 1
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    found = components(sets, links)
    return {i: (len(sets[i]), found[i]) for i in sets}


SECRETS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]


def secrets(text):
    """(start, place of the rule, kind, end) of every base finding, sorted."""
    return sorted((m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(SECRETS)
                  for m in pattern.finditer(text or "") if len(m.group(group)) >= least)


def license_places(text, phrases):
    """Number of words, and (start, label) of every phrase."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def mix_targets(sizes, weights, most=3):
    """source -> target, for source -> words; None comes last."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        open_ = [s for s in order if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return target | {s: most * sizes[s] for s in full}
        full |= over


def usable(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(x != 0 for x in v)


def vector_links(rows, threshold):
    """vec_id -> (n_links, component_id) for rows of vec_id, vector, label."""
    sound = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), label) for i, v, label in rows
             if label is not None and usable(v)]
    links = [(a, b) for x, (a, u, k) in enumerate(sound) for b, v, m in sound[x + 1:]
             if k == m and len(u) == len(v) and u @ v >= threshold]
    n = defaultdict(int)
    for a, b in links:
        n[a] += 1
        n[b] += 1
    found = components([r[0] for r in rows], links)
    return {r[0]: (n[r[0]], found[r[0]]) for r in rows}


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


def notice_blocks(text, notices, share):
    """(label, first word, last word) of every block that holds ``share`` of a notice's distinct words."""
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    words, longest = split(text), max(len(split(t)) for t in notices.values())
    return sorted((label, begin, min(begin + 2 * longest, len(words)) - 1)
                  for begin in range(0, len(words), longest) for label, notice in notices.items()
                  if len(set(split(notice)) & set(words[begin:begin + 2 * longest])) >= share * len(set(split(notice))))
