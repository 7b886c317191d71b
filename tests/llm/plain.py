"""Naive reference implementations of the corpus operators, used as test oracles."""

import re


def find_rule_based_pii(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate):
        doubled = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        )
        checksum = sum(sum(divmod(value, 10)) for value in doubled)
        return 13 <= len(extract_digits(candidate)) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 9 <= len(extract_digits(phone)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_benchmark_hits(text, items):
    """Match a text against the word n-grams of the (id, text) benchmark items.

    Return the text's word count, the number of matched words and the matching item ids.
    """

    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        n = min(10, len(item_words := tokenize(item_text)))
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), matched_ids


def re_pair_size(ids, min_frequency):
    """Return the Re-Pair grammar size: the symbols in the rules plus the final sequence.

    Each iteration replaces the single most frequent pair.
    """
    text, num_rules = "".join(map(chr, ids)), 0
    while len(text) > 1:
        pair = max(
            sorted({text[i : i + 2] for i in range(len(text) - 1)}), key=text.count
        )
        if text.count(pair) < min_frequency:
            break
        text, num_rules = text.replace(pair, chr(0x10000 + num_rules)), num_rules + 1
    return 2 * num_rules + len(text)
