"""PII candidate span generators, and the features used to score the candidates.

All patterns run in linear time and without recursion, so a megabyte of digits or letters is as
safe as prose. Offsets are zero-based code point indices, and end offsets are exclusive.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.llm.pii.expressions import (
    extract_digits,
    iban_remainder,
    let,
    luhn_remainder,
    prefix_scan,
)

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 28
# No pattern matches either. _MARK delimits matches, so any in the input is replaced with _NO_MARK.
_MARK, _NO_MARK = "\x01", "\x02"
_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Context keywords that precede each PII type, and those that precede non-PII numbers.
_CONTEXT_PATTERNS = {
    "email": "mail|write|contact|reach|correo|courriel",
    "ip": r"\bip|host|server|client|address|login",
    "card": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|cell|fax|dial|m[oó]vil|appel",
    "ssn": r"ssn|social security|tax ?(?:id|payer)|national id",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "secret": "token|key|secret|passw|bearer|auth|credential",
}
_NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|isbn|serial|version|build|commit|sha|md5|hash|checksum|track|ticket|part|"
    r"\bref|date|time|total|page|item|product|patent|file"
)


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    Texts without the ``trigger``, which every match contains, are skipped. ``proof`` is an optional
    validator: matches that pass it are treated as certain PII, and the rest are dropped. Without a
    validator, matches are scored by the model.
    """

    kind: str
    trigger: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(extract_digits(value)).between(min_digits, max_digits)


GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.rlike(f"^{_IPV4_OCTET}$")
        ),
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _has_digit_count(value, 13, 19) & (luhn_remainder(value) == 0),
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _has_digit_count(value, 9, 15),
    ),
    CandidateGenerator(
        "email",
        "spelled_out",
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z][\w-]{1,62}+){1,4}+",
    ),
    CandidateGenerator(
        "ip",
        "colon",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?<!\w.)[0-9]{3}"
        r"(?:[0-9]{9,15}+|([ ./-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"[+(0-9](?<![\w+].)(?<![0-9][./-].)(?:[ ()./-]{0,2}+[0-9]){6,15}+(?!\w)",
    ),
    CandidateGenerator(
        "ssn", "digit", r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        "digit",
        r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}",
    ),
)


def propose(text: Column) -> Column:
    """Return the candidate spans from all generators for a non-null text. Spans may overlap.

    Each has ``kind``, ``start``, ``end``, a ``certain`` flag, the matched ``value``, and the
    context immediately ``before`` and ``after`` it.
    """
    triggers = F.struct(
        text.contains("@").alias("at_sign"),
        text.contains(":").alias("colon"),
        text.rlike("[0-9]").alias("digit"),
        (text.contains("dot") | text.contains("[at]") | text.contains("(at)")).alias(
            "spelled_out"
        ),
    )

    clean_text = F.replace(text, F.lit(_MARK), F.lit(_NO_MARK))

    def run_generators(flags: Column) -> Column:
        splits = (
            F.when(flags[gen.trigger], _split_on_matches(clean_text, gen))
            for gen in GENERATORS
        )
        return F.filter(
            F.array(*splits), lambda split: F.array_size(split["matches"]) > 0
        )

    return F.flatten(F.transform(let(triggers, run_generators), _compute_match_offsets))


def _split_on_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Split text into alternating gap and match ``parts``; ``matches`` indexes the valid matches."""

    def build_split(parts: Column) -> Column:
        last_match_idx = F.size(parts) - 2
        matches = F.when(
            last_match_idx > 0, F.sequence(F.lit(1), last_match_idx, F.lit(2))
        )
        if generator.proof:
            matches = F.filter(matches, lambda i: generator.proof(parts[i]))
        return F.struct(
            F.lit(generator.kind).alias("kind"),
            F.lit(generator.proof is not None).alias("certain"),
            parts.alias("parts"),
            matches.alias("matches"),
        )

    delimited = F.regexp_replace(text, generator.pattern, f"{_MARK}$0{_MARK}")
    return let(F.split(delimited, _MARK), build_split)


def _compute_match_offsets(split: Column) -> Column:
    """Build candidates with offsets from cumulative part lengths, as SQL gives no match offsets."""
    parts = split["parts"]

    def build_candidate(ends: Column, i: Column) -> Column:
        before = F.concat_ws("", *(F.get(parts, i - lag) for lag in (3, 2, 1)))
        return F.struct(
            split["kind"].alias("kind"),
            ends[i - 1].alias("start"),
            ends[i].alias("end"),
            split["certain"].alias("certain"),
            parts[i].alias("value"),
            F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(parts[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    return let(
        prefix_scan(F.transform(parts, lambda part: F.length(part)), add),
        lambda ends: F.transform(split["matches"], lambda i: build_candidate(ends, i)),
    )


def features(candidate: Column) -> Column:
    """Return an array of small integer features describing a candidate's format and context."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def first_match_length(pattern: str) -> Column:
        return F.length(F.regexp_extract(value, pattern, 0))

    has_context_keyword = F.coalesce(
        *(
            F.when(kind == name, before.rlike(f"(?iu){pattern}"))
            for name, pattern in _CONTEXT_PATTERNS.items()
        )
    )
    passes_validation = (
        F.when(kind == "card", luhn_remainder(value) == 0)
        .when(kind == "iban", iban_remainder(value) == 1)
        .when(
            kind == "email",
            value.rlike(r"[\[(]at|\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$"),
        )
        .when(kind == "secret", value.rlike(r"^(?:[a-z]{2,4}[_-]|A[KS]IA|eyJ)\w*[A-Z]"))
        .otherwise(value.contains("::"))
    )
    format_features = [
        F.length(value),
        *map(
            count_matches,
            ("[0-9]", "[0-9]+", "[A-Z]", "[G-Zg-z]", " ", "-", r"\.", ":", "[/_]"),
        ),
        first_match_length("[0-9]+"),
        first_match_length("(?<![0-9])[0-9]++$"),
        value.contains("("),
        value.rlike(r"^\(?[+0]"),
        value.rlike(r"^\(?(?:19|20)[0-9]{2}\b|\b(?:19|20)[0-9]{2}$"),
        passes_validation,
    ]
    context_features = [
        has_context_keyword,
        before.rlike(f"(?i){_NON_PII_CONTEXT_PATTERN}"),
        before.rlike("[:=] ?[\"']?$"),
        before.rlike("[#$€£] ?$")
        | after.rlike(r"^ ?(?:%|€|EUR|USD|km|kg|ms\b|bytes|people)"),
    ]
    all_features = [
        *(kind == name for name in PII_TYPES),
        *format_features,
        *context_features,
    ]
    return F.array(
        *(F.least(feature.cast("int"), F.lit(63)) for feature in all_features)
    )
