"""Naive reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter

import numpy as np
import xxhash


def plain_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_overlaps(texts, items):
    overlaps = []
    for doc_id, doc in enumerate(
        re.findall(r"[^\W_]+", text.lower()) for text in texts
    ):
        for item_id, item in enumerate(
            re.findall(r"[^\W_]+", text.lower()) for text in items
        ):
            covered = set()
            for shift in range(-len(item), len(doc)) if len(item) >= 7 else ():
                match_positions = [
                    shift + i
                    for i, token in enumerate(item)
                    if doc[max(shift + i, -1) :][:1] == [token]
                ]
                match_positions = [pos for pos in match_positions if pos >= 0]
                for start in match_positions:
                    window = [
                        pos for pos in match_positions if start <= pos < start + 13
                    ]
                    covered |= (
                        set(window) if len(window) >= min(11, len(item)) else set()
                    )
            overlaps += (
                [(doc_id, item_id, min(covered), max(covered))] if covered else []
            )
    return overlaps


def reference_components(fingerprints, max_distance):
    bits = np.array(fingerprints).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return to_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_spans(text, whole_matches=False):
    keyword_pattern = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c
        for c in "(password|passwd|secret|token|api_?key)"
    )
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_window_matches(texts, items, window_size=13, min_matches=11):
    """Find overlaps by comparing every text window with every benchmark item at every alignment."""

    def build_windows(words):
        starts = range(1 - window_size, len(words))
        return {
            s: {
                (i - s, word)
                for i, word in enumerate(words)
                if s <= i < s + window_size
            }
            for s in starts
        }

    item_specs = [
        (min(len(words), min_matches), build_windows(words).values())
        for words in map(str.split, items)
    ]
    positions_by_pair = {}
    for doc_id, text in enumerate(texts):
        for start, doc_window in build_windows(text.split()).items():
            for item_id, (threshold, item_windows) in enumerate(item_specs):
                if positions := [
                    start + offset
                    for item_window in item_windows
                    if len(doc_window & item_window) >= threshold
                    for offset, _ in doc_window & item_window
                ]:
                    positions_by_pair.setdefault((doc_id, item_id), []).extend(
                        positions
                    )
    return [
        (*pair, min(positions), max(positions))
        for pair, positions in positions_by_pair.items()
    ]
