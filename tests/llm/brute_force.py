"""Brute-force Python reference implementations of the corpus operators."""

import re
import string
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_shingles(text, width=5):
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_jaccard_pairs(texts, width=5, percent=80):
    """Return the Jaccard similarity for each pair of keys in ``texts`` that meets the ``percent`` threshold.

    All pairs that share at least one shingle are compared.
    """
    shingles = {key: make_shingles(text, width) for key, text in texts.items()}
    inverted_index = defaultdict(list)
    for key in sorted(shingles):
        for shingle in shingles[key]:
            inverted_index[shingle].append(key)
    overlaps = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    similarity = {
        (a, b): Fraction(n, len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: float(value)
        for pair, value in similarity.items()
        if 100 * value >= percent
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for left, right in edges:
        if members[left] is not members[right]:
            merged = members[left] | members[right]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "base_failed": len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words),
    }


def get_url_verdict(url, rules, default="allow"):
    """Match the URL against every (rule, verdict) pair in ``rules`` and apply the longest matching rule."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.translate(_LOWER), slash + path
    domains = [
        host,
        *(host[dot + 1 :] for dot, character in enumerate(host) if character == "."),
    ]

    def matches_url(rule):
        rule_host, slash, rule_path = rule.removesuffix("$").partition("/")
        host_glob = rule_host.translate(_LOWER)
        path_glob = slash + rule_path + "*" * (not rule.endswith("$"))
        return any(
            _glob_matches(host_glob, domain) for domain in domains
        ) and _glob_matches(path_glob, path)

    matching_rules = [
        (len(rule), verdict == "block", rule, verdict)
        for rule, verdict in rules
        if matches_url(rule)
    ]
    *_, rule, verdict = max(matching_rules, default=(None, default))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def _glob_matches(glob, text):
    return re.fullmatch(".*".join(map(re.escape, glob.split("*"))), text, re.DOTALL)


def compute_source_targets(sizes, weights, max_copies=3):
    """Allocate the total size by weight, capping sources and redistributing the excess until none exceeds its cap."""
    targets, caps = {}, {source: max_copies * size for source, size in sizes.items()}
    while remaining := [source for source in sizes if source not in targets]:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()),
            sum(weights[source] for source in remaining),
        )
        capped = {
            source: caps[source]
            for source in remaining
            if scale * weights[source] > caps[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return {source: float(target) for source, target in targets.items()}


def winnowed_positions(ranks, window):
    """Return the positions selected by winnowing: the rightmost minimum rank in each window."""
    window = min(window, len(ranks))
    starts = range(len(ranks) - window + 1) if ranks else []
    return sorted(
        {
            min(reversed(range(start, start + window)), key=ranks.__getitem__)
            for start in starts
        }
    )
