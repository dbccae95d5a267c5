"""Brute-force reference implementations of the text operators, favouring clarity over speed."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import xxhash

from tests.llm.corpora import Document


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def order(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def windows(items: Sequence, size: int) -> list[Sequence]:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def merge_marked_windows(mask: Iterable[bool], size: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows selected by ``mask`` into (start, end) spans."""
    spans = []
    for start in itertools.compress(itertools.count(), mask):
        span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
        spans.append((span_start, start + size))
    return spans


def remove_spans(items: Sequence, spans: Sequence[tuple[int, int]]) -> list:
    return [
        item
        for i, item in enumerate(items)
        if not any(start <= i < end for start, end in spans)
    ]


def quality_counts(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 5))
    n_repeat_words = sum(
        end - start
        for start, end in merge_marked_windows(
            (counts[w] > 1 for w in windows(tokens, 5)), 5
        )
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeat_words,
        len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens),
    )


def exact_duplicate_groups(
    documents: Sequence[Document], select_id=max, normalise=folded
) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[normalise(text or "")].append(doc_id)
    rows = []
    for text, ids in groups.items():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        rows += [
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, sha256(text))
            for doc_id in ids
        ]
    return rows


def repeated_bytes(documents: Sequence[Document], size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(hash(window) for text in texts for window in windows(text, size))
    rows = []
    for (doc_id, _), text in zip(documents, texts):
        spans = merge_marked_windows(
            (counts[hash(window)] > 1 for window in windows(text, size)), size
        )
        rows.append((doc_id, len(text), spans, bytes(remove_spans(text, spans))))
    return rows


def repeated_passages(documents: Sequence[Document], size: int) -> list[tuple]:
    first_doc_ids: dict[tuple, float] = {}
    for doc_id, text in sorted(documents, key=lambda row: order(row[0])):
        for window in windows(tuple(words(text)), size):
            first_doc_ids.setdefault(window, order(doc_id))
    rows = []
    for doc_id, text in documents:
        tokens = tuple(words(text))
        spans = merge_marked_windows(
            (first_doc_ids[window] < order(doc_id) for window in windows(tokens, size)),
            size,
        )
        rows.append((doc_id, spans, remove_spans(tokens, spans)))
    return rows


def fingerprint(text: str | None) -> int:
    tokens = words(folded(text))
    shingles = windows(tokens, min(4, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_components(fingerprints: Iterable[int], max_distance: int) -> dict:
    pairs = itertools.combinations(nodes := set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return connected_components(nodes, edges)


def simhash_groups(documents: Sequence[Document]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    components = hamming_components((simhash for _, simhash in fingerprints), 4)
    return [
        (
            doc_id,
            f"{simhash:016x}",
            min(
                (i for i, other in fingerprints if other in components[simhash]),
                key=order,
            ),
        )
        for doc_id, simhash in fingerprints
    ]


def levenshtein(a: str, b: str, max_edits: int) -> int:
    """Return the edit distance, capped at ``max_edits + 1``."""
    if abs(len(a) - len(b)) > max_edits:
        return max_edits + 1
    # For each diagonal (index in b minus index in a), track the furthest index in a
    # reachable with the current number of edits.
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        for diagonal in range(max(-edits, -len(a)), min(edits, len(b)) + 1):
            steps = ((diagonal, 1), (diagonal + 1, 1), (diagonal - 1, 0))
            pos = max(
                previous[source] + step for source, step in steps if source in previous
            )
            end = min(len(a), len(b) - diagonal)
            while pos < end and a[pos] == b[pos + diagonal]:
                pos += 1
            furthest[diagonal] = min(pos, end)
        if furthest.get(len(b) - len(a)) == len(a):
            return edits
    return max_edits + 1


def similar_lines(documents: Sequence[Document], max_edits: int | None) -> list[tuple]:
    lines = {
        line
        for _, text in documents
        for line in (text or "").split("\n")
        if words(line)
    }
    pairs = []
    for a, b in itertools.combinations(sorted(lines), 2):
        threshold = min(len(a) // 16, len(b) // 16, max_edits or len(a))
        if (distance := levenshtein(a, b, threshold)) <= threshold:
            pairs.append((a, b, distance))
    return pairs


def deduplicated_lines(
    documents: Sequence[Document], max_edits: int | None
) -> list[tuple]:
    first_seen: dict[str, tuple] = {}
    for doc_id, text in sorted(documents, key=lambda row: order(row[0])):
        for i, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(line, (order(doc_id), i))
    near_duplicates = {
        max(a, b, key=first_seen.get) for a, b, _ in similar_lines(documents, max_edits)
    }
    rows = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        is_exact_duplicate = [
            first_seen[line] < (order(doc_id), i) for i, line in enumerate(lines)
        ]
        removed_indices = [
            i
            for i, line in enumerate(lines)
            if words(line) and (is_exact_duplicate[i] or line in near_duplicates)
        ]
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        rows.append(
            (
                doc_id,
                [(i, is_exact_duplicate[i]) for i in removed_indices],
                len(lines),
                cleaned_text,
            )
        )
    return rows
