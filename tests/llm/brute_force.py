"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import xxhash


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(s).encode(), seed=42).intdigest():064b}"
        for s in shingles
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def simhash_groups(documents):
    hashes = {doc_id: simhash(text) for doc_id, text in documents}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    group_ids = components(hashes, edges)
    return [
        (doc_id, f"{hashes[doc_id]:016x}", group_ids[doc_id]) for doc_id, _ in documents
    ]


def benchmark_overlap(documents, items):
    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(len(words) - 9, 1)):
                ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    rows = []
    for doc_id, text in documents:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        digest = sha256(",".join(sorted(matched_ids)))
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return rows


def _find_spans(detectors, text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]


def secrets(text):
    assignment = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    detectors = {
        "assign": (assignment, lambda match: len(match[2]) >= 12),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    }
    return sorted(_find_spans(detectors, text), key=lambda span: span[1])


def personal_data(text):
    def get_digits(match):
        return [int(character) for character in match[0] if character.isdigit()]

    def is_card(match):
        luhn_terms = (
            d * (1 + i % 2) for i, d in enumerate(reversed(get_digits(match)))
        )
        return (
            16 <= len(get_digits(match)) <= 19
            and sum(d // 10 + d % 10 for d in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"\d+\.\d+\.\d+\.\d+",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"\d([ -]?\d)+", is_card),
        "phone": (r"\+\d[ ().\d-]+\d", lambda match: 8 <= len(get_digits(match)) <= 15),
    }
    return _find_spans(detectors, text)


def build_span_report(documents, find_spans, kinds):
    rows = []
    for doc_id, text in documents:
        spans = find_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        rows.append((doc_id, *counts, sha256(format_spans(spans))))
    return rows


def repeated_passages(documents, window=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    first_doc_ids = {}
    for doc_id, data in sorted(encoded_docs):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    rows = []
    for doc_id, data in encoded_docs:
        drop_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_ids[data[start : start + window]] < doc_id:
                drop_mask[start : start + window] = b"\1" * window
        deduped = bytes(byte for byte, removed in zip(data, drop_mask) if not removed)
        rows.append(
            (
                doc_id,
                len(data),
                sum(drop_mask),
                len(re.findall(b"\1+", drop_mask)),
                sha256(deduped),
            )
        )
    return rows
