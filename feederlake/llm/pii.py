"""PII detection using regex matching, checksum validation and context-based scoring.

Everything is a Column expression, so a scan needs no shuffle and no Python worker. The patterns
use possessive quantifiers and match only from the start of a run of their characters, which keeps
matching linear and avoids recursion on very long runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    conv,
    forall,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from feederlake.llm.expressions import let, text
from feederlake.llm.spans import merge_and_sort_spans, mask_spans, find_matches

MIN_SCORE = 0.4
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "serial",
    "order",
    "invoice",
    "isbn",
    "sku",
    "sample",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _split_characters(value: Column) -> Column:
    return regexp_extract_all(value, lit("."), 0)


def _weighted_sum(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum `term_fn(digit, pos)` over the digits, where position 0 is the rightmost digit."""
    terms = transform(
        _split_characters(reverse(digits)),
        lambda digit, pos: term_fn(digit.cast("int"), pos),
    )
    return aggregate(terms, lit(0), lambda acc, value: acc + value)


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn (mod 10) checksum."""

    def luhn_term(digit: Column, pos: Column) -> Column:
        return when((pos % 2 == 0) | (digit == 9), digit).otherwise(digit * 2 % 9)

    return _weighted_sum(digits, luhn_term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN has a valid mod-97 checksum. The input must not contain spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(_split_characters(rotated), lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid_card(value: Column) -> Column:
        has_valid_length = F.length(_extract_digits(value)).between(
            min_digits, max_digits
        )
        return when(has_valid_length, passes_luhn(_extract_digits(value))).otherwise(
            False
        )

    return is_valid_card


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    iban = replace(value, lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_cpf(value: Column) -> Column:
    """Validate both mod-11 check digits of a Brazilian taxpayer number (CPF)."""
    digits = _extract_digits(value)

    def check_digit_matches(length: int) -> Column:
        total = _weighted_sum(
            substring(digits, 1, length), lambda digit, i: digit * (i + 2)
        )
        return total * 10 % 11 % 10 == substring(digits, length + 1, 1).cast("int")

    return check_digit_matches(9) & check_digit_matches(10) & ~digits.rlike(r"^(.)\1*$")


def _is_social_security(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. `hint` is a cheap regex used to prefilter texts."""

    kind: str
    pattern: str
    score: float
    supporting_words: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull
    hint: str = "[0-9]"

    def find(self, text_col: Column, min_score: float) -> Column:
        """Return the spans of validated matches that score at least `min_score`."""

        def has_context(match: Column, words: Sequence[str]) -> Column:
            return (
                match["context"].rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            )

        def to_scored_span(match: Column) -> Column:
            adjustment = CONTEXT_BOOST * has_context(
                match, self.supporting_words
            ) - CONTEXT_PENALTY * has_context(match, NEGATIVE_CONTEXT_WORDS)
            return struct(
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.round(least(self.score + adjustment, lit(1.0)), 2).alias("score"),
            )

        valid_matches = F.filter(
            find_matches(text_col, self.pattern), lambda m: self.confirm(m["value"])
        )
        spans = F.filter(
            transform(valid_matches, to_scored_span),
            lambda span: span["score"] >= min_score,
        )
        return when(text_col.rlike(self.hint), spans).otherwise(array())


_CARD_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "cartão",
    "karte",
    "carte",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefone",
    "telefon",
    "téléphone",
)

# These base scores are high enough to reach `MIN_SCORE` regardless of context.
BASIC_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("email", "mail", "contact", "write"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        ("ip", "address", "host", "client", "login"),
        _is_ipv4_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.7, _CARD_WORDS, _make_card_validator(14, 19)
    ),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, _PHONE_WORDS, _is_phone),
)

# Recognizers with a base score below `MIN_SCORE` need a supporting context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
        r"|(?: [A-Z0-9]{4}){1,6}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,4}){2})\b",
        0.7,
        ("iban", "account", "bank", "transfer", "konto", "conta", "compte", "cuenta"),
        _is_iban,
    ),
    Recognizer(
        "cpf", r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b", 0.7, ("cpf",), _is_cpf
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.2,
        ("ssn", "social security"),
        _is_social_security,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        0.2,
        _CARD_WORDS,
        _make_card_validator(12, 13),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}\b",
        0.2,
        _PHONE_WORDS,
    ),
)

RECOGNIZERS = BASIC_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_pii_spans(
    text_col: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans (`kind`, `start`, `end`, `score`), sorted by start, then by recognizer."""
    hint_pattern = "|".join(
        dict.fromkeys(recognizer.hint for recognizer in recognizers)
    )
    spans = merge_and_sort_spans(
        [recognizer.find(text_col, min_score) for recognizer in recognizers]
    )
    return when(text_col.rlike(hint_pattern), spans).otherwise(array())


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a `spans` column holding the PII detected in each row.

    Rows are processed independently, so duplicate rows and null IDs pass through, and empty input
    gives empty output. Null or empty text has no spans. Spans of different kinds may overlap.
    """
    return documents.withColumn("spans", find_pii_spans(text(), recognizers, min_score))


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    All rows and other columns are preserved. Text without spans, including null, is unchanged.
    """

    def make_placeholder(span: Column) -> Column:
        return concat(lit("<"), upper(span["kind"]), lit(">"))

    pii_spans = find_pii_spans(text(), recognizers, min_score)
    original_text = col("text").cast("string")
    return documents.withColumn(
        "text",
        let(
            pii_spans, lambda spans: mask_spans(original_text, spans, make_placeholder)
        ),
    )
