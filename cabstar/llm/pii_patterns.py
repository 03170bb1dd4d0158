"""PII regexes: strict base patterns, permissive candidate patterns and candidate features.

Every quantifier is possessive or bounded, and no pattern retries inside a run that failed to match,
so matching takes linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstar.llm.spans import Pattern, find_matches, span

KINDS = ("email", "ip", "card", "phone")


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum mod 10 (zero if valid), doubling every second digit from the right."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(F.when(position % 2 == 1, doubled).otherwise(digit)) - ord("0")

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10


def _is_ip_address(match: Column) -> Column:
    octets = F.regexp_extract_all(match, F.lit("[0-9]+"), 0)
    return F.forall(octets, lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    return F.length(extract_digits(match)).between(14, 19) & (
        luhn_remainder(extract_digits(match)) == 0
    )


def _is_phone(match: Column) -> Column:
    return F.length(extract_digits(match)).between(10, 15)


BASE_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)

_AT = r"(?: ?[\[({]at[\])}] ?| at | @ |@)"
_DOT = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"
_LABEL = r"[\p{L}0-9_%+-]{1,64}+"

# These patterns produce many false positives, and their spans may overlap.
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        rf"(?i)(?<![\p{{L}}0-9_%+-]){_LABEL}(?:{_DOT}{_LABEL}){{0,4}}+"
        rf"{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,5}}+",
    ),
    Pattern("ip", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}+[0-9a-f]{1,4}+(?!\w|:\w)"),
    Pattern("ip", rf"(?i)(?<![0-9])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}(?![0-9])"),
    Pattern("card", r"(?<![0-9])[0-9]{4}(?:[\s._/-]{1,3}+[0-9]{4}){3}(?![0-9])"),
    Pattern(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}+)(?![0-9])",
    ),
    Pattern(
        "phone",
        r"(?<![0-9+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    Pattern("phone", r"(?<![0-9+(])[+(]?[0-9](?:[ ./()-]{0,2}+[0-9]){6,14}+(?![0-9])"),
)

# Context keywords, in four languages, that indicate each PII kind or a non-PII number.
_CUES = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo|kontakt",
    "ip": "ip|ipv[46]|host|server|client|gateway|address|login|serveur|servidor",
    "card": "card|visa|mastercard|amex|credit|debit|carte|tarjeta|kreditkarte|karte",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|téléphone|teléfono|telefon|móvil",
}
_OTHER_CUES = (
    "order|invoice|tracking|serial|isbn|sku|part|ref|reference|ticket|version|build|release|id|"
    "timestamp|total|price|section|commande|facture|pedido|factura|bestellung|rechnung"
)

# Boolean regex features, grouped by the match field they are evaluated against.
_FEATURE_PATTERNS = {
    "text": {
        "dialling_prefix": r"^(?:\+|00|\(?0[1-9])",
        "area_code": r"\([0-9]{2,5}\)",
        "issuer_prefix": r"^(?:4|5[1-5]|2[2-7]|3[47]|6[05])",
        "disguised": r"(?i)[\[({](?:at|dot|\.)[\])}]| dot ",
        "at_sign": "@",
        "ends_in_letters": r"\p{L}{2}$",
        "common_domain": r"(?i)\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|ca)$",
        "whole_ipv6": r"(?i)^(?:[23][0-9a-f]{3}|f[cde][0-9a-f]{2}):(?:.*:)?:|^(?:\w+:){7}\w{3}",
        "date": r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b",
        "dotted_quad": r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
    },
    "before": {"glued_before": r"[\p{L}0-9_$€£#/][.,-]?\z"},
    "after": {"glued_after": r"^(?:[\p{L}_]|[.,/-][0-9])"},
}

FEATURES = (
    "generator",
    "length",
    "digits",
    "digit_groups",
    "passes_luhn",
    "parts_fit_bytes",
    "own_cue",
    "other_cue",
    *(name for patterns in _FEATURE_PATTERNS.values() for name in patterns),
)


def base_spans(text: Column) -> Column:
    return F.concat(*(pattern.spans(text) for pattern in BASE_PATTERNS))


def candidates(text: Column) -> Column:
    """Return all candidate pattern matches as structs of a ``span`` and its ``features``."""

    def find_candidates(pattern_index: int, pattern: Pattern) -> Column:
        def annotate_match(match: Column) -> Column:
            has_cue = match["before"].rlike(_trailing_cue_pattern(_CUES[pattern.kind]))
            return F.struct(
                match.alias("match"),
                F.lit(pattern.kind).alias("kind"),
                F.lit(pattern_index).alias("generator"),
                has_cue.alias("own_cue"),
            )

        return F.transform(find_matches(text, pattern.expression), annotate_match)

    return F.transform(
        F.concat(*(find_candidates(*entry) for entry in enumerate(CANDIDATE_PATTERNS))),
        _featurize_candidate,
    )


def _featurize_candidate(candidate: Column) -> Column:
    match = candidate["match"]
    digits = extract_digits(match["text"])
    features = {
        "generator": candidate["generator"],
        "length": F.length(match["text"]),
        "digits": F.length(digits),
        "digit_groups": F.regexp_count(match["text"], F.lit("[0-9]+")),
        "passes_luhn": (candidate["kind"] == "card") & (luhn_remainder(digits) == 0),
        "parts_fit_bytes": _is_ip_address(match["text"]),
        "own_cue": candidate["own_cue"],
        "other_cue": match["before"].rlike(_trailing_cue_pattern(_OTHER_CUES)),
    }
    for field, patterns in _FEATURE_PATTERNS.items():
        features.update(
            {name: match[field].rlike(pattern) for name, pattern in patterns.items()}
        )
    values = F.array(*(features[name].cast("double") for name in FEATURES))
    return F.struct(
        span(match, candidate["kind"]).alias("span"), values.alias("features")
    )


def _trailing_cue_pattern(cues: str) -> str:
    """Build a regex that matches a cue within the last three words."""
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
