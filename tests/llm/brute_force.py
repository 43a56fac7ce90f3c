"""Naive Python reference implementations of the corpus operators. Rows are (doc_id, text, source)."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.corpus import ascii_lower, words


def remove_boilerplate_lines(rows, min_sources):
    def normalize(line):
        return " ".join(words(line)).lower()

    sources_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in filter(words, (text or "").split("\n")):
            sources_by_line[normalize(line)].add(source)
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if len(sources_by_line[normalize(line)]) < min_sources
        ]
        yield doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines)


def compute_quality_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [
        tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
    ]
    counts = Counter(windows)
    repeated_word_count = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 20 or 100 * repeated_word_count > 30 * len(doc_words)
    return (
        len(doc_words),
        len("".join(doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_simhash(text):
    doc_words = words(ascii_lower(text))
    shingles = [
        doc_words[start : start + 4]
        for start in range(max(len(doc_words) - 3, bool(doc_words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def remove_repeated_substrings(rows, window_size):
    def build_windows(doc_words):
        return [
            tuple(doc_words[start : start + window_size])
            for start in range(len(doc_words) - window_size + 1)
        ]

    counts = Counter(
        window for _, text, _ in rows for window in build_windows(words(text))
    )
    for doc_id, text, _ in rows:
        doc_words = words(text)
        starts = [
            start
            for start, window in enumerate(build_windows(doc_words))
            if counts[window] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, len(doc_words), len(removed_indices), [
            word for i, word in enumerate(doc_words) if i not in removed_indices
        ]


START, END, UNKNOWN = " start", " end", " unknown"


def tokens(text):
    return [*words(ascii_lower(text)), END]


def ngrams(sequence, order):
    padded = [START] * (order - 1) + sequence
    return [tuple(padded[start : start + order]) for start in range(len(sequence))]


class ReferenceKatzModel:
    def __init__(self, texts, order, keep_singletons):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        self.seen = {}
        for length in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in ngrams(tokens(text), length)
            )
            count_of_counts, counts_by_context = Counter(counts.values()), defaultdict(
                dict
            )
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            min_count = 1 if length < 3 or keep_singletons else 2
            for context, word_counts in counts_by_context.items():
                discounted = {
                    word: count * self.discount(count, count_of_counts)
                    for word, count in word_counts.items()
                    if count >= min_count
                }
                total = sum(word_counts.values()) + (discounted == word_counts)
                self.seen[context] = {
                    word: count / total for word, count in discounted.items()
                }
        self.weight = cache(self.weight)

    @staticmethod
    def discount(count, count_of_counts):
        if count > 5:
            return 1
        if 6 * count_of_counts[6] < count_of_counts[1]:
            correction = 6 * count_of_counts[6] / count_of_counts[1]
            factor = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
                - correction
            ) / (1 - correction)
            if 1e-9 < factor < 1 - 1e-9:
                return factor
        return 1 - 0.5 / count

    def weight(self, context):
        seen_probs = self.seen.get(context, {})
        return (1 - math.fsum(seen_probs.values())) / (
            1 - math.fsum(self.probability(context[1:], word) for word in seen_probs)
        )

    def probability(self, context, word):
        if word in self.seen.get(context, {}):
            return self.seen[context][word]
        if not context:
            return 1 - math.fsum(self.seen[()].values())
        return self.weight(context) * self.probability(context[1:], word)

    def row(self, text):
        doc_tokens = tokens(text)
        total = self.words.total()
        unigram_log_prob = sum(
            math.log10(
                (self.words[token] + 0.1) / (total + 0.1 * (len(self.words) + 1))
            )
            for token in doc_tokens
        )
        mapped_tokens = [
            token if token in self.words else UNKNOWN for token in doc_tokens
        ]
        katz_log_prob = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in ngrams(mapped_tokens, self.order)
        )
        return (
            len(doc_tokens),
            len(doc_tokens) - mapped_tokens.count(UNKNOWN),
            total,
            unigram_log_prob,
            katz_log_prob,
        )


def find_nearest_neighbours(vectors, query_id, k):
    scored = [
        (-float(np.dot(vectors[query_id], vector)), other_id)
        for other_id, vector in vectors.items()
        if other_id != query_id
    ]
    return [
        (other_id, -neg_similarity) for neg_similarity, other_id in sorted(scored)[:k]
    ]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    rules = {
        pii_type: rule
        for pii_type, rule in BASE_RULES.items()
        if pii_type != "email" or "@" in (text or "")
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_mix_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, budget, targets = (
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)},
        sum(sizes.values()),
        {},
    )
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets
