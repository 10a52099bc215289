"""Brute-force reference implementations of the corpus operators over ``{doc_id: text}``."""

import re
from collections import Counter, defaultdict

import xxhash

WHITESPACE = " \t\n\x0b\x0c\r"


def split_words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def base_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def deduplicate_lines(texts, min_length, min_documents, select_canonical=max):
    def normalize(line):
        return ascii_lower(line.strip(WHITESPACE))

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(doc_ids) < min_documents
            or doc_id == select_canonical(doc_ids)
        )

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    return {
        doc_id: [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in lines_by_doc.items()
    }


def deduplicate_byte_spans(texts, window_size):
    """Return the retained bytes and the number of removed spans for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    digests = {
        doc_id: [
            xxhash.xxh128_digest(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for doc_id, data in encoded.items()
    }
    digest_counts = Counter(
        digest for doc_digests in digests.values() for digest in doc_digests
    )
    result = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start, digest in enumerate(digests[doc_id]):
            if digest_counts[digest] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[doc_id] = retained_bytes, len(re.findall(b"x+", duplicate_mask))
    return result


def deduplicate_word_spans(texts, window_size):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        result[doc_id] = " ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
    return result


def fingerprint(text):
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    """Map each key of ``fingerprints`` to the smallest key in its connected component."""
    cluster_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in cluster_ids else [root]
        while frontier:
            current = fingerprints[frontier.pop()]
            for key, candidate in fingerprints.items():
                if (
                    key not in cluster_ids
                    and ((current ^ candidate) % 2**64).bit_count() <= max_distance
                ):
                    cluster_ids[key] = root
                    frontier.append(key)
    return cluster_ids


def source_targets(word_counts, weights, scale_factor, max_copies):
    """Compute the target word count for each source from ``{source: word_count}``."""
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[index % len(weights)]
        for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while uncapped_weights:
        words_per_weight = (
            scale_factor * sum(word_counts.values()) - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        sources_over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if words_per_weight * weight > max_copies * word_counts[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = max_copies * word_counts[source]
            del uncapped_weights[source]
    return capped_targets


def match_url_rule(url, rules):
    """Return the URL's host, path and longest matching rule."""
    _, separator, rest = (url or "").partition("://")
    address = re.split("[?#]", rest)[0] if separator else ""
    host, slash, path = address.partition("/")
    host, path = ascii_lower(host), slash + path

    def matches(rule):
        rule_host, _, rule_path = rule.partition("/")
        return f".{host}".endswith(f".{rule_host}") and path.startswith(f"/{rule_path}")

    return host, path, max(filter(matches, rules), key=len, default=None)
