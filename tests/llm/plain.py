"""Simple, unoptimized reference implementations of the corpus operators."""

import itertools
import math
import re
import string
from collections import Counter

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def deduplicate_substrings(texts: list, window_size: int) -> list[list[str]]:
    tokenized = [split_words(text) for text in texts]
    ngrams = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in tokenized
    ]
    counts = Counter(itertools.chain.from_iterable(ngrams))
    removed = [
        {
            i + j
            for i, ngram in enumerate(doc)
            if counts[ngram] > 1
            for j in range(window_size)
        }
        for doc in ngrams
    ]
    return [
        [word for i, word in enumerate(words) if i not in indices]
        for words, indices in zip(tokenized, removed)
    ]


def find_component_ids(ids: list[int], edges) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges are pairs of indices into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(ids[node] for node in component) for component in components]


def build_shingles(text: str | None) -> set[tuple]:
    words = split_words(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def near_copy_groups(docs: list[tuple], threshold_pct: int) -> list[tuple]:
    ids = [doc_id for doc_id, _ in docs]
    sets = [build_shingles(text) for _, text in docs]
    pairs = itertools.combinations(range(len(docs)), 2)
    candidates = (
        (a, b)
        for a, b in pairs
        if 100 * min(len(sets[a]), len(sets[b])) >= threshold_pct * len(sets[a]) > 0
    )
    edges = [
        (a, b)
        for a, b in candidates
        if (100 + threshold_pct) * len(sets[a] & sets[b])
        >= threshold_pct * (len(sets[a]) + len(sets[b]))
    ]
    return [
        (i, len(shingles), min_id, i == min_id)
        for i, shingles, min_id in zip(ids, sets, find_component_ids(ids, edges))
    ]


def vector_groups(ids: list[int], vectors: np.ndarray, threshold: float) -> list[tuple]:
    with np.errstate(invalid="ignore"):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = find_component_ids(ids, np.argwhere(np.triu(adjacency)).tolist())
    return [
        (i, int(n), min_id, i == min_id)
        for i, n, min_id in zip(ids, adjacency.sum(axis=1), component_ids)
    ]


def compute_base_scores(texts: list, held_out: list[bool]) -> list[tuple]:
    docs = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for doc, is_held_out in zip(docs, held_out)
        if not is_held_out
        for token in doc
    )
    total = counts.total()
    scores = [
        sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in doc
        )
        for doc in docs
    ]
    return [
        (len(doc), sum(token in counts for token in doc), total, score)
        for doc, score in zip(docs, scores)
    ]


def compute_mixture_targets(
    sizes: dict, weights: dict, scale: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = scale * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weights[source] / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def find_secrets_by_pattern(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def split_into_chunks(ids: list[int], capacity: int) -> list[tuple]:
    """Split token IDs into (chunk index, start offset, IDs) tuples. Only the first chunk may be under capacity."""
    ends = range(len(ids), 0, -capacity)[::-1]
    return [
        (index, max(end - capacity, 0), ids[max(end - capacity, 0) : end])
        for index, end in enumerate(ends)
    ]
