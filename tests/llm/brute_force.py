"""Brute-force reference implementations that compute the operators' expected results."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

from tokenizers import Tokenizer

from raidmeter.llm.tokenizing import get_tokenizer_path

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text))


def normalize_words(text: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(_LOWER)))


def windows(tokens: Sequence, length: int) -> list:
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def remove_repeated_spans(
    docs: dict[int, Sequence], length: int
) -> dict[int, tuple[list, list]]:
    """Return the remaining tokens and the removed spans for each document."""
    counts = Counter(
        ngram for tokens in docs.values() for ngram in windows(tokens, length)
    )
    result = {}
    for doc_id, tokens in docs.items():
        removal_mask = bytearray(len(tokens))
        for start, ngram in enumerate(windows(tokens, length)):
            if counts[ngram] > 1:
                removal_mask[start : start + length] = b"\1" * length
        grouped = groupby(range(len(tokens)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in grouped if is_removed]
        remaining_tokens = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        result[doc_id] = remaining_tokens, [
            (run[0], run[-1] + 1) for run in removed_runs
        ]
    return result


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str, shingle_size: int) -> set:
    tokens = words(text.translate(_LOWER))
    return set(windows(tokens, min(shingle_size, len(tokens)))) if tokens else set()


def find_jaccard_pairs(
    texts: dict[int, str], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return every document pair that meets the threshold, with its Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    return [
        (a, b, n_shared / n_union)
        for a, b in combinations(shingle_sets, 2)
        if (n_shared := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_shared
        >= threshold_pct
        * (n_union := len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
    ]


def cluster_by_jaccard(
    texts: dict[int, str], shingle_size: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Return the shingle count and component ID for each document."""
    component_ids = connected_components(
        texts,
        [pair[:2] for pair in find_jaccard_pairs(texts, shingle_size, threshold_pct)],
    )
    return {
        doc_id: (len(shingles(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in texts.items()
    }


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def compute_contamination(
    texts: dict[int, str], items: list[tuple], ngram_size: int = 13
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, item IDs and contamination flag."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := normalize_words(text or ""):
            for ngram in windows(tokens, min(ngram_size, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        tokens = normalize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        result[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(item_ids),
            is_contaminated,
        )
    return result


def compute_base_statistics(text: str) -> tuple:
    """Return the base quality statistics for a text.

    These are the counts of words, word characters, symbols, duplicate lines and repeated words,
    followed by whether the text is too short or too repetitive.
    """
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    n_repeated = len(tokens) - len(remove_repeated_spans({0: tokens}, 5)[0][0])
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens),
    )


def tokenize_texts(
    texts: dict[int, str], file_name: str, end_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file_name))
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.values()
    )
    return {
        doc_id: [*encoding.ids, end_id] for doc_id, encoding in zip(texts, encodings)
    }
