"""Brute-force reference implementations of the corpus operators over a {doc_id: text} mapping."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(sequence: list, length: int) -> list[tuple]:
    return list(zip(*[sequence[offset:] for offset in range(length)]))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def unigram_scores(texts: dict) -> list[tuple]:
    tokens_by_doc = {
        doc_id: [*words(lower(text)), None] for doc_id, text in texts.items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id in texts
        if not held_out[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    return [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]


def quality_counts(texts: dict) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        tokens, lines = words(text), [
            line for line in (text or "").split("\n") if words(line)
        ]
        counts = Counter(windows(tokens, 8))
        repeated = {
            pos + k
            for pos, window in enumerate(windows(tokens, 8))
            if counts[window] > 1
            for k in range(8)
        }
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
        rows.append(
            (
                doc_id,
                len(tokens),
                len("".join(tokens)),
                n_symbols,
                len(lines) - len(set(lines)),
                len(repeated),
                failed,
            )
        )
    return rows


def pattern_secrets(texts: dict) -> list[tuple]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows = []
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), rule_no, kind, match.end())
            for rule_no, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [sum(span[1] == rule_no for span in spans) for rule_no in range(3)]
        rows.append(
            (
                doc_id,
                *counts,
                sha256(
                    ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
                ),
            )
        )
    return rows


def pinned_licenses(texts: dict) -> list[tuple]:
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    rows = []
    for doc_id, text in texts.items():
        tokens = plain_words(text)
        matches = [
            (pos, label)
            for phrase, label in phrases.items()
            for pos, window in enumerate(windows(tokens, phrase.count(" ") + 1))
            if " ".join(window) == phrase
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return rows


def remove_duplicate_windows(texts: dict, length: int) -> dict[int, list[str]]:
    """Return each document's words after removing windows that occur in an earlier document."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        removed = {
            pos + k
            for pos, window in enumerate(windows(tokens, length))
            if window in seen
            for k in range(length)
        }
        deduplicated[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]
        seen.update(windows(tokens, length))
    return deduplicated


def jaccard_components(
    texts: dict, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(lower(text))
        shingles[doc_id] = set(windows(tokens, shingle_size)) or (
            {tuple(tokens)} if tokens else set()
        )
    adjacency = defaultdict(set)
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            0
            < threshold_pct * max(len(left), len(right))
            <= 100 * min(len(left), len(right))
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                adjacency[left_id].add(right_id)
                adjacency[right_id].add(left_id)
    component = {}
    for doc_id in sorted(texts):
        frontier = [doc_id]
        while frontier:
            if (node := frontier.pop()) not in component:
                component[node] = doc_id
                frontier += adjacency[node]
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], len(adjacency[doc_id]))
        for doc_id in texts
    ]


def overlapping_words(
    texts: dict, items: dict, window: int = 13, substitutions: int = 2
) -> set[tuple]:
    """Return (doc_id, item_id, word position) for every word in an overlap, checking all alignments."""
    items = {item_id: plain_words(text) for item_id, text in items.items()}
    postings = defaultdict(list)
    for item_id, item_tokens in items.items():
        for i, word in enumerate(item_tokens):
            postings[word].append((item_id, i))
    overlaps = set()
    for doc_id, text in texts.items():
        tokens = plain_words(text)
        match_counts = Counter(
            (item_id, i - j)
            for i, word in enumerate(tokens)
            for item_id, j in postings[word]
        )
        for (item_id, shift), count in match_counts.items():
            item_tokens = items[item_id]
            length = min(window, len(item_tokens))
            min_matches = length - substitutions if length == window else length
            if count < max(min_matches, 7):
                continue
            for start in range(
                max(shift, 0), min(len(tokens), shift + len(item_tokens)) - length + 1
            ):
                if (
                    sum(
                        tokens[i] == item_tokens[i - shift]
                        for i in range(start, start + length)
                    )
                    >= min_matches
                ):
                    overlaps.update(
                        (doc_id, item_id, i) for i in range(start, start + length)
                    )
    return overlaps
