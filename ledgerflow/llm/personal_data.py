"""Detects PII using weak supervision and only built-in Spark functions.

Regexes extract candidate spans, and six labeling functions vote on each: two based on format, two on
gazetteers and two on context. `label_model` estimates their accuracy over the whole corpus and trains the
final classifier. Strictly valid emails, IPv4 addresses, cards and international phones are always flagged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exp,
    explode,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ledgerflow.llm.arrays import let, prefix_scan
from ledgerflow.llm.documents import document_text
from ledgerflow.llm.label_model import SpanClassifier, train_span_classifier

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "address", "name")
LABELING_FUNCTIONS = (
    "valid_form",
    "inside_token",
    "listed",
    "listed_as_harmless",
    "cue",
    "contrary_cue",
)
CONTEXT_CHARACTERS = 48

# Gazetteers: common given names, mail providers, street types, and words that indicate a non-person name.
GIVEN_NAMES = (
    "Ahmed Alice Ana Andreas Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elizabeth "
    "Emily Emma Fatima Hans James Jane Javier Jean Jennifer John José Joseph Juan Julia Klaus Laura Linda "
    "Lucas Luis Maria Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Richard Robert Sarah "
    "Sophie Stefan Susan Thomas William"
).split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo".split()
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Street St Way".split()
)
NON_PERSON_WORDS = "Airport Avenue Bank College Company Inc License Ltd Public Road Street University".split()

# Preceding words that indicate a span is a non-PII reference number.
NEGATIVE_CUES = "build invoice isbn order part product ref release serial sku ticket tracking version".split()

_NEVER_MATCH_PATTERN = "(?!)"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_ip(span: Column) -> Column:
    return forall(
        split(span, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card(span: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - 48) * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(span)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return length(_extract_digits(span)).between(12, 19) & passes_luhn


@dataclass(frozen=True)
class SpanRecognizer:
    """A regex for one PII type, plus the settings used by its labeling functions.

    `hint` is a cheap prefilter regex that must match any text `pattern` matches. `is_valid` may return null
    to abstain. `listed` and `harmless` are matched against the span, and `cues` against the preceding words.
    """

    kind: str
    pattern: str
    hint: str
    cues: str
    is_valid: Callable[[Column], Column] = lambda span: lit(None).cast("boolean")
    listed: str = _NEVER_MATCH_PATTERN
    harmless: str = _NEVER_MATCH_PATTERN
    is_strict: bool = False


_EMAIL_OPTIONS = {
    "cues": "e-?mail|mail|mailto|contact|write|reach|correo|courriel",
    "listed": rf"(?i)\b({'|'.join(MAIL_PROVIDERS)})\b",
    "harmless": r"(?i)^(no-?reply|postmaster)\b|\b(png|jpg|gif)$",
}
_PHONE_OPTIONS = {
    "cues": "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    "harmless": r"^(\+1)?\W*(800|833|844|855|866|877|888)",
}

# Possessive quantifiers and lookbehinds keep matching linear and stack-safe without changing the matches.
RECOGNIZERS = (
    SpanRecognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        is_valid=lambda span: lit(True),
        is_strict=True,
        **_EMAIL_OPTIONS,
    ),
    SpanRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        cues="ip|address|host|client|server|login",
        is_valid=_is_ip,
        harmless=r"^(0|127|255)\.",
        is_strict=True,
    ),
    SpanRecognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        hint="[0-9]",
        cues="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        is_valid=_is_card,
        listed="^(4|5[1-5]|3[47]|6011)",
        harmless=r"^(0000|1234)",
        is_strict=True,
    ),
    SpanRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        is_valid=lambda span: length(_extract_digits(span)).between(9, 15),
        listed=r"^\+(1|33|34|44|49)",
        is_strict=True,
        **_PHONE_OPTIONS,
    ),
    SpanRecognizer(
        "email",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
        hint="(?i)dot",
        is_valid=lambda span: when(
            span.rlike(r"(?i)\b(com|org|net|edu|gov|de|es|fr|uk)$"), True
        ),
        **_EMAIL_OPTIONS,
    ),
    SpanRecognizer(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        is_valid=lambda span: span.rlike(r"^\(?[2-9]"),
        **_PHONE_OPTIONS,
    ),
    SpanRecognizer(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues="ssn|social security",
        is_valid=lambda span: ~span.rlike("^(000|666|9)|-00-|-0000"),
    ),
    SpanRecognizer(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{'|'.join(STREET_TYPES)})\b",
        hint="[0-9]",
        cues="address|live|lives|living|home|ship|deliver",
        listed="(Avenue|Boulevard|Lane|Road|Street)$",
    ),
    SpanRecognizer(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)(?:(?<=(?:Mr|Mrs|Ms|Dr|Prof)\.? .|name is .)\p{{Ll}}++"
        rf"|\p{{Ll}}++(?= \p{{Lu}})(?<={'|'.join(GIVEN_NAMES)})) \p{{Lu}}\p{{Ll}}++",
        hint="",
        cues="mr|mrs|ms|dr|prof|name|dear|signed|contact|patient|customer",
        listed=f"^({'|'.join(GIVEN_NAMES)}) ",
        harmless=rf"\b({'|'.join(NON_PERSON_WORDS)})$",
    ),
)


def fit_span_classifiers(docs: DataFrame) -> list[SpanClassifier]:
    """Train one classifier per entry in `PII_TYPES` from the votes on all candidate spans, without labels.

    Only vote pattern counts per type are collected to the driver, at most 7 * 3**6 rows.
    """
    candidates = docs.select(
        explode(_find_candidate_spans(document_text())).alias("span")
    )
    counts = candidates.groupBy("span.kind", "span.votes").count().collect()
    counts_by_kind = (
        sorted((votes, n) for kind, votes, n in counts if kind == i)
        for i in range(len(PII_TYPES))
    )
    return [
        train_span_classifier(vote_counts, len(LABELING_FUNCTIONS))
        for vote_counts in counts_by_kind
    ]


def find_personal_data(
    docs: DataFrame, classifiers: Sequence[SpanClassifier] = ()
) -> DataFrame:
    """Add `personal_spans`, an array of structs with `kind`, `start`, `end`, `is_strict` and `probability`.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then `PII_TYPES` order.
    Strict spans of different types may overlap; non-strict spans that overlap a strict span are dropped.
    Null and empty texts have no spans, and each row is evaluated independently, regardless of its id.
    """
    classifiers = classifiers or fit_span_classifiers(docs)
    accepted = F.filter(
        _find_candidate_spans(document_text()),
        lambda span: span.is_strict | (_predict_probability(span, classifiers) > 0.5),
    )
    spans = transform(
        let(sort_array(accepted), _drop_overlapping_spans),
        lambda span: struct(
            lit(list(PII_TYPES))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            span.is_strict.alias("is_strict"),
            _predict_probability(span, classifiers).alias("probability"),
        ),
    )
    return docs.withColumn("personal_spans", spans)


def _find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans with their votes, evaluating each distinct `hint` prefilter once."""
    spans_by_hint = []
    for hint in dict.fromkeys(recognizer.hint for recognizer in RECOGNIZERS):
        spans = (
            _extract_spans_with_votes(text, recognizer)
            for recognizer in RECOGNIZERS
            if recognizer.hint == hint
        )
        spans_by_hint.append(when(text.rlike(hint), concat(*spans)).otherwise(array()))
    return concat(*spans_by_hint)


def _extract_spans_with_votes(text: Column, recognizer: SpanRecognizer) -> Column:
    """Extract one recognizer's matches with their offsets and votes.

    End offsets are the cumulative sum of gap and match lengths. The gaps also provide each match's context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            prefix_scan(add, segment_lengths),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                lit(PII_TYPES.index(recognizer.kind)).alias("kind"),
                end.alias("end"),
                (
                    recognizer.is_valid(matches[i])
                    if recognizer.is_strict
                    else lit(False)
                ).alias("is_strict"),
                _apply_labeling_functions(
                    recognizer,
                    right(gaps[i], lit(CONTEXT_CHARACTERS)),
                    matches[i],
                    gaps[i + 1],
                ),
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, recognizer.pattern))
        return let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _apply_labeling_functions(
    recognizer: SpanRecognizer,
    left_context: Column,
    span: Column,
    right_context: Column,
) -> Column:
    """Return one vote per entry in `LABELING_FUNCTIONS`: 1 (PII), -1 (not PII) or 0 (abstain)."""

    def vote(condition: Column, value: int) -> Column:
        return when(condition, value).otherwise(0)

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(rf"(?iU)\b({cues})\b(\W+\w+){{0,2}}\W*$")

    return array(
        coalesce(recognizer.is_valid(span).cast("int") * 2 - 1, lit(0)),
        vote(
            left_context.rlike(r"[\w/-]\z")
            | left(right_context, lit(2)).rlike(r"^[/-]?\w"),
            -1,
        ),
        vote(span.rlike(recognizer.listed), 1),
        vote(span.rlike(recognizer.harmless), -1),
        vote(is_preceded_by(recognizer.cues), 1),
        vote(is_preceded_by("|".join(NEGATIVE_CUES)), -1),
    ).alias("votes")


def _predict_probability(span: Column, classifiers: Sequence[SpanClassifier]) -> Column:
    weights = lit([classifier.vote_weights for classifier in classifiers])[span.kind]
    bias = lit([classifier.bias for classifier in classifiers])[span.kind]
    weighted_votes = zip_with(span.votes, weights, lambda vote, weight: vote * weight)
    return 1 / (1 + exp(-aggregate(weighted_votes, bias, lambda acc, x: acc + x)))


def _drop_overlapping_spans(spans: Column) -> Column:
    """Drop non-strict spans that overlap any strict span. `spans` must be sorted by start."""
    strict_ends = transform(spans, lambda span: when(span.is_strict, span.end))
    strict_starts = transform(
        reverse(spans), lambda span: when(span.is_strict, span.start)
    )
    prev_ends = prefix_scan(greatest, strict_ends)
    next_starts = reverse(prefix_scan(least, strict_starts))

    def null_if_overlapping(span: Column, bounds: Column) -> Column:
        overlaps = coalesce(
            (span.start < bounds[0]) | (span.end > bounds[1]), lit(False)
        )
        return when(span.is_strict | ~overlaps, span)

    allowed_bounds = zip_with(
        prev_ends, next_starts, lambda end, start: array(end, start)
    )
    return F.filter(
        zip_with(spans, allowed_bounds, null_if_overlapping),
        lambda span: span.isNotNull(),
    )
