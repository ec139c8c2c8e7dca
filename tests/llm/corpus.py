"""Synthetic test data and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

SYLLABLES = "an be cor dal en fi gor ha in jo ka lu mer no or pa qui ra sol tu ur ve wen ya zo é ñu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no\xa0break\u2003here \x1c \x85",
    "naïve 東京 🙂\r\n\r\nnaïve 東京 🙂\r",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words):
    """Generate `num_words` synthetic words with a compression ratio similar to natural language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans(rows, window_size):
    """Map each document ID to its original word count and the words left after removing previously seen n-grams."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        result[doc_id] = len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return result


def build_shingle_sets(rows, shingle_size):
    words_by_doc = {
        doc_id: split_words((text or "").translate(_LOWER)) for doc_id, text in rows
    }
    return {
        doc_id: {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for doc_id, words in words_by_doc.items()
    }


def find_similar_pairs(shingles, threshold):
    exact_threshold = Fraction(str(threshold))
    pairs = combinations(sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2)
    candidates = (
        (a, b)
        for a, b in pairs
        if 0.99 * threshold <= len(shingles[a]) / len(shingles[b]) <= 1.01 / threshold
    )
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in candidates)
    return {
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= exact_threshold * len(shingles[a] | shingles[b])
    }


def find_connected_components(nodes, edges):
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components
