"""Candidate PII span extraction and heuristic labeling functions.

A labeler checks a span's format (regex), words (gazetteer) or surrounding text (context), and votes
for it, votes against it, or abstains. Labelers can be noisy: ``label_model`` estimates the
reliability of each.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pinpost.llm.label_model import ABSTAIN, AGAINST, FOR
from pinpost.llm.pii_patterns import Span, find_email_offsets

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

# Gazetteers: common given names and surnames in English, Spanish, French and German.
_GIVEN_NAMES = """
    james john robert michael william david richard thomas daniel peter paul george mary patricia
    jennifer linda elizabeth susan sarah emma olivia alice jane anna josé juan carlos luis javier
    miguel maría carmen ana laura lucía jean pierre michel louis nicolas marie sophie camille claire
    hans klaus stefan andreas jürgen lukas ursula sabine petra monika
"""
_SURNAMES = """
    smith johnson williams brown jones miller davis wilson taylor anderson clark walker evans garcía
    rodríguez martínez lópez gonzález fernández sánchez pérez martin bernard dubois durand moreau
    lefebvre müller schmidt schneider fischer weber meyer wagner becker wang chen kim nguyen patel
"""
# Street types and other words that indicate a non-person entity.
_STREET_TYPES = """
    street st road rd avenue ave lane drive boulevard court way close terrace square crescent rue
    calle avenida straße weg
"""
_NON_PERSON_WORDS = f"""
    {_STREET_TYPES} university college school hospital museum bank company inc ltd gmbh foundation
    council department city county river lake park bridge north south east west new united national
    january february march june july september october november december license licence rights
"""
_TITLES = (
    "mr mrs ms miss dr prof sir madam sr sra señor señora mme monsieur madame herr frau"
)
_GREETINGS = (
    "dear hello hi thanks regards sincerely contact name named patient customer signed"
)
_MAIL_PROVIDERS = "gmail outlook hotmail yahoo icloud proton protonmail gmx mail"
# API key prefixes of well-known services.
_KEY_PREFIXES = (
    "sk-",
    "sk_",
    "pk_",
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "AKIA",
    "AIza",
)
# Codes of countries that use IBANs.
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT RO SE"

_UPPER, _LOWER = "A-ZÀ-ÖØ-Þ", "a-zß-öø-ÿ"
_WORD_TAIL_PATTERN = f"[{_LOWER}]{{1,24}}+(?:[-']?[{_UPPER}][{_LOWER}]{{1,24}}+)?"
_CAPITALISED_WORD_PATTERN = f"[{_UPPER}]{_WORD_TAIL_PATTERN}"
_NAME_PREFIX_WORDS = "|".join(f"{_TITLES} {_GREETINGS} the by".split())
_NAME_PREFIX_PATTERN = re.compile(f"(?i)(?:(?:{_NAME_PREFIX_WORDS}) )*")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"(?i)(?: ?[\[(]at[\])] ?| at )[a-z0-9-]{1,63}+"
    r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]{1,63}+){1,8}+"
)
_CANDIDATE_PATTERNS = {
    "number": re.compile(r"[(0-9](?<![\w+(].)[0-9](?:[ ()./-]{0,2}+[0-9]){5,}+(?!\w)"),
    "account": re.compile(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
    ),
    "secret": re.compile(
        r"(?a)(?<![\w+-])(?=[\w+-]{20})(?=[0-9_+-]*+[A-Za-z])[A-Za-z_+-]*+\d[\w+-]*"
    ),
    "name": re.compile(
        rf"[{_UPPER}](?<!\w.){_WORD_TAIL_PATTERN}(?: (?:[{_UPPER}]\. )?{_CAPITALISED_WORD_PATTERN}){{1,4}}+(?!\w)"
    ),
    "address": re.compile(
        rf"[0-9](?<!\w.)[0-9]{{0,4}}[a-z]?(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}+(?!\w)"
    ),
}


class Candidate(NamedTuple):
    """A span's ``text``, the context ``before`` and ``after`` it, and the words from each."""

    text: str
    before: str
    after: str
    words: list[str]
    words_before: list[str]
    words_after: list[str]


Labeler = Callable[[Candidate], str]


def _make_regex_labeler(
    positive: str, negative: str = "(?!)", part: str = "text"
) -> Labeler:
    """Build a labeler that votes when a regex matches in the candidate field named by ``part``."""
    patterns = {FOR: re.compile(positive), AGAINST: re.compile(negative)}
    return lambda candidate: next(
        (
            vote
            for vote, pattern in patterns.items()
            if pattern.search(getattr(candidate, part))
        ),
        ABSTAIN,
    )


def _make_keyword_labeler(
    part: str, positive: str, negative: str = "", otherwise: str = ABSTAIN
) -> Labeler:
    """Build a labeler that votes by the last keyword in the candidate field named by ``part``."""
    votes = dict.fromkeys(positive.split(), FOR) | dict.fromkeys(
        negative.split(), AGAINST
    )
    return lambda candidate: next(
        (votes[word] for word in reversed(getattr(candidate, part)) if word in votes),
        otherwise,
    )


def _label_by_iban_checksum(candidate: Candidate) -> str:
    iban = candidate.text.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return FOR if int(digits) % 97 == 1 else AGAINST


LABELERS: dict[str, dict[str, Labeler]] = {
    "mailbox": {
        "regex: spelled out": _make_regex_labeler(r"(?i)[\[(]at[\])]|\bdot\b", " at "),
        "gazetteer: provider": _make_keyword_labeler("words", _MAIL_PROVIDERS, "www"),
        "context: cue": _make_keyword_labeler(
            "words_before",
            "email mail write contact reach correo courriel",
            "is are see visit",
        ),
    },
    "number": {
        "regex: grouping": _make_regex_labeler(
            r"^(\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\d{3}-\d\d-\d{4}"
            r"|\(?0\d{1,4}\)?([ ./-]\d{2,7}){1,4})$",
            r"^(\d+\.\d+|\d{4}-\d{4}|97[89][\d-]+|\d{1,3}([ .]000)+)$",
        ),
        "context: cue": _make_keyword_labeler(
            "words_before",
            "phone telephone tel call mobile cell fax teléfono téléphone telefon ssn security"
            " passport licence license insurance account card born birth dob",
            "order invoice isbn version build issue part model serial total page pages ticket",
        ),
        "context: unit": _make_regex_labeler(
            "(?!)",
            r"^ ?(%|[$€£]|(km|kg|bytes|people|rows|dollars|euros|times|years)\b)",
            "after",
        ),
    },
    "account": {
        "regex: checksum": _label_by_iban_checksum,
        "gazetteer: country": _make_regex_labeler(
            f"^({'|'.join(_IBAN_COUNTRIES.split())})", ""
        ),
        "context: cue": _make_keyword_labeler(
            "words_before",
            "iban account bank pay cuenta compte konto",
            "parcel tracking serial",
        ),
    },
    "secret": {
        "regex: mixed case": _make_regex_labeler(
            "^(?=.*[a-z])(?=.*[A-Z])", "^([A-Za-z]++[_-]){3}"
        ),
        "gazetteer: prefix": _make_regex_labeler(f"^({'|'.join(_KEY_PREFIXES)})"),
        "context: cue": _make_keyword_labeler(
            "words_before",
            "token key apikey secret password passwd pwd bearer credentials",
            "commit sha md checksum hash digest revision uuid etag",
        ),
        "context: assigned": _make_regex_labeler(r"""[=:] ?["']\Z""", r"/\Z", "before"),
    },
    "name": {
        "regex: initial": _make_regex_labeler(r" \w\. "),
        "gazetteer: given name": _make_keyword_labeler("words", _GIVEN_NAMES),
        "gazetteer: surname": _make_keyword_labeler(
            "words", _SURNAMES, _NON_PERSON_WORDS
        ),
        "context: cue": _make_keyword_labeler(
            "words_before", f"{_TITLES} {_GREETINGS}", "the in at near"
        ),
        "context: verb": _make_regex_labeler(
            r"^(,? (said|says|wrote|aged|lives)\b| <)", part="after"
        ),
    },
    "address": {
        "regex: postcode": _make_regex_labeler(
            r"^,[^.]*\b([A-Z]{1,2}\d\w? \d[A-Z]{2}|\d{5})\b", part="after"
        ),
        "gazetteer: street": _make_keyword_labeler(
            "words", _STREET_TYPES, otherwise=AGAINST
        ),
        "context: cue": _make_keyword_labeler(
            "words_before", "address lives live living home deliver ship"
        ),
    },
}


def find_candidates(
    text: str, high_confidence_spans: Sequence[Span]
) -> Iterator[tuple[Span, Candidate]]:
    """Yield candidates that overlap no high-confidence span, by ``LABELERS`` order, then start."""
    intervals = sorted((span.start, span.end) for span in high_confidence_spans)
    running_max_end = [0, *accumulate((end for _, end in intervals), max)]
    for span in _find_candidate_spans(text):
        if (
            running_max_end[bisect_left(intervals, (span.end,))]
            <= span.start
            < span.end
        ):
            span_text = text[span.start : span.end]
            before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
            after = text[span.end : span.end + _CONTEXT_CHARACTERS]
            words, words_before, words_after = (
                _WORD_PATTERN.findall(part.lower())
                for part in (span_text, before, after)
            )
            context = words_before[-_CONTEXT_WORDS:], words_after[:_CONTEXT_WORDS]
            yield span, Candidate(span_text, before, after, words, *context)


def apply_labelers(kind: str, candidate: Candidate) -> str:
    """Return a vote string with one character per labeler for ``kind``."""
    return "".join(labeler(candidate) for labeler in LABELERS[kind].values())


def _find_candidate_spans(text: str) -> Iterator[Span]:
    for start, end in find_email_offsets(text, _OBFUSCATED_DOMAIN_PATTERN):
        yield Span("mailbox", start, end)
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        for match in pattern.finditer(text):
            prefix_length = (
                _NAME_PREFIX_PATTERN.match(match[0]).end() if kind == "name" else 0
            )
            yield Span(kind, match.start() + prefix_length, match.end())
