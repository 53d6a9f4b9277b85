"""PII detection and redaction as native column expressions, with no Python UDFs and no shuffle.

A regular expression finds candidate spans, a validator checks them, and nearby context words raise or lower each
score. The cost scales with the length of the text, regardless of the number of matches or partial matches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import integer_divide, row_as_struct
from wardbook.operators.columns import quoted

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3
# Context words suggesting that a number is not a personal identifier.
NON_PII_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_BLOCK_CHARACTERS = 512


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _weighted_sum(
    digits: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``weight_fn(digit, index)`` over a string of digits."""
    return F.aggregate(
        F.transform(F.split(digits, "").cast("array<int>"), weight_fn),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def luhn(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    return F.when(
        F.length(digits).between(13, 19),
        _weighted_sum(F.reverse(digits), luhn) % 10 == 0,
    ).otherwise(False)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and a valid mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    return F.length(compact).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def is_routing_number(match: Column) -> Column:
    """Validate the ABA checksum: the nine digits, with repeating weights 3, 7, 1, must sum to a multiple of ten."""
    return (
        _weighted_sum(
            match, lambda digit, index: digit * F.get(F.lit([3, 7, 1]), index % 3)
        )
        % 10
        == 0
    )


def is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that the match is outside the SSN ranges that are never issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regular expression, and every match must contain a character in the class ``[needs]``.
    Matches that pass the ``confirm`` validator get the base ``score``, plus a bonus if a ``context`` word is nearby.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    needs: str = "0-9"


_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
)

# Possessive quantifiers prevent JVM stack overflows on long runs. The lookbehinds in the first two patterns only
# skip start positions that cannot match because the previous position failed. The first five kinds reach the
# default minimum score in any context; the last three need a supporting context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.95,
        ("contact", "correo", "courriel", "email", "mail"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ip_address,
        0.85,
        ("address", "client", "host", "ip"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        0.9,
        (
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number, 0.85, _PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        is_iban,
        0.9,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        0.4,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "routing",
        r"(?<![\w+-])[0-9]{9}(?![\w-])",
        is_routing_number,
        0.3,
        ("aba", "routing", "wire"),
    ),
    Recognizer(
        "tel",
        r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        is_phone_number,
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return validated spans scoring at least ``min_score``, as structs of ``kind``, ``start``, ``end``, ``score``.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code points, and the end is exclusive.
    Each recognizer uses its leftmost non-overlapping matches and does not retry substrings of a rejected match;
    spans of different kinds may overlap. Null or empty text returns an empty array. Rows are processed
    independently, so duplicate rows get identical spans and other columns have no effect.
    """
    text = text.cast("string")
    could_match = text.rlike(
        f"[{''.join(dict.fromkeys(recognizer.needs for recognizer in recognizers))}]"
    )
    spans = F.concat(*[_find_spans(text, recognizer) for recognizer in recognizers])
    return F.when(
        could_match, F.filter(spans, lambda span: span["score"] >= min_score)
    ).otherwise(_empty_spans())


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the ``spans`` in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the placeholder of the earliest span, with ties going to the longest.
    Null text and text without spans are returned unchanged.
    """
    text = text.cast("string")

    def replace_spans(sorted_spans: Column, max_ends: Column, blocks: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    _substring_from_blocks(blocks, prev_end, span["start"]), placeholder
                ),
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def redact(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(F.greatest, sorted_spans["end"])
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0)
        redacted = _let(
            max_ends,
            lambda ends: _let(
                blocks, lambda chunks: replace_spans(sorted_spans, ends, chunks)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "shortness": -span["end"],
            "end": span["end"],
            "kind": span["kind"],
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return _let(F.sort_array(F.transform(spans, to_sort_key)), redact)


def mask_documents(
    docs: DataFrame, text_column: str = "text", length_column: str = "n_chars"
) -> DataFrame:
    """Redact PII in ``text_column``, and update ``length_column``, if present, for rows whose text changed."""
    text = F.col(quoted(text_column))
    row = F.col("row")
    masked_df = docs.select(
        row_as_struct(docs), redact_spans(text, detect_pii_spans(text)).alias("masked")
    )
    updates = {text_column: F.col("masked")}
    if length_column in docs.columns:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        updates[length_column] = F.when(
            F.col("masked") != row[text_column], length
        ).otherwise(row[length_column])
    return masked_df.select(
        *[updates.get(name, row[name]).alias(name) for name in docs.columns]
    )


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for each valid match and null for each invalid one, or an empty array if none is valid.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(ends: Column, match: Column, index: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (F.get(ends, index) - F.length(match)).alias("start"),
                F.get(ends, index).alias("end"),
                _score_with_context(
                    recognizer, F.get(gaps, index), F.get(gaps, index + 1)
                ).alias("score"),
            )
            return F.when(recognizer.confirm(match), span)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(F.get(gaps, index)) + F.length(match)
        )
        return _let(
            _prefix_scan(add, segment_lengths),
            lambda ends: F.transform(
                matches, lambda match, index: build_span(ends, match, index)
            ),
        )

    def build_valid_spans(matches: Column) -> Column:
        spans = _let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(
            F.exists(matches, lambda match: recognizer.confirm(match)), spans
        ).otherwise(_empty_spans())

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_valid_spans
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    """Adjust the recognizer's base score using nearby context words, looking no further than adjacent matches."""
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.lower(
        F.concat_ws("\n", F.right(before, window_size), F.left(after, window_size))
    )

    def has_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?U)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    adjustment = CONTEXT_BONUS * has_any(
        recognizer.context
    ) - CONTEXT_PENALTY * has_any(NON_PII_CONTEXT_WORDS)
    return F.round(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), recognizer.score + adjustment)), 2
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a loop."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative integers.

    Appending to an array copies it, so this updates all elements with a doubling stride (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.zeroifnull(F.get(acc, index - stride))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int")),
            initial,
            scan_step,
        )

    return _let(values, scan)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from text split into blocks; plain ``substr`` would rescan up to ``start`` on each call."""
    first, last = (
        integer_divide(position, _BLOCK_CHARACTERS).cast("int")
        for position in (start, end)
    )
    joined_blocks = F.array_join(
        F.transform(F.sequence(first, last), lambda index: F.get(blocks, index)), ""
    )
    return F.substr(joined_blocks, start % _BLOCK_CHARACTERS + 1, end - start)
