"""Secret scanning that classifies credentials by how many owners share the same value.

Candidates are found by regex. Each value is then hashed, and its distinct repositories and owners
are counted across the corpus. A value with many owners is treated as an example copied from
documentation; a high-entropy value with a single owner is probably live. Values are stored and
shuffled only as hashes, and only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    log2,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from feederlake.llm.expressions import let, row_key, text
from feederlake.llm.spans import merge_and_sort_spans, find_matches
from feederlake.session import materialize

EXAMPLE_OWNERS = 3
MIN_ENTROPY_BITS = 40
# Common markers of a placeholder credential.
_PLACEHOLDERS = "(?i)example|sample|changeme|placeholder|dummy|your[_-]|xxxx"


@dataclass(frozen=True)
class Detector:
    """Detection rule for one credential type. `lead` matches a prefix excluded from the value."""

    kind: str
    pattern: str
    min_length: int = 0
    lead: str = ""

    def find(self, text_col: Column) -> Column:
        """Return spans whose value meets `min_length`, with `digest` and `looks_random` fields."""

        def extract_value(match: Column) -> Column:
            return regexp_replace(match["value"], f"^{self.lead}", "")

        def to_span(match: Column) -> Column:
            return struct(
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                unhex(sha2(extract_value(match), 256)).alias("digest"),
                let(extract_value(match), _looks_random).alias("looks_random"),
            )

        matches = find_matches(text_col, self.lead + self.pattern)
        return transform(
            F.filter(matches, lambda m: length(extract_value(m)) >= self.min_length),
            to_span,
        )


BASIC_DETECTORS = (
    Detector(
        "assign",
        "[A-Za-z0-9+/_.=-]++",
        min_length=6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?""",
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}+"),
    Detector("hex", "[0-9a-f]{24,}+"),
)

# Published token formats, which can be recognized without a nearby keyword.
FORMAT_DETECTORS = (
    Detector(
        "vendor",
        r"(?:gh[opsur]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}+",
    ),
    Detector(
        "jwt", r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+(?:\.[A-Za-z0-9_-]{8,}+){2}"
    ),
    Detector("url", r"[^\s/@]++(?=@)", min_length=6, lead=r"://[^\s/:@]++:"),
    Detector(
        "private_key",
        r"[A-Za-z0-9+/=\r\n]++",
        min_length=40,
        lead=r"-----BEGIN (?:[A-Z]++ )?PRIVATE KEY-----\s*+",
    ),
)

DETECTORS = BASIC_DETECTORS + FORMAT_DETECTORS


def _looks_random(value: Column) -> Column:
    """Check that a value's estimated entropy meets the threshold and it is not a placeholder."""
    alphabet_size = size(array_distinct(split(value, "")))
    return (length(value) * log2(alphabet_size) >= MIN_ENTROPY_BITS) & ~value.rlike(
        _PLACEHOLDERS
    )


def scan_secrets(
    documents: DataFrame,
    repository: Column,
    owner: Column,
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Return `doc_id` and credential `spans` (sorted by start, then detector) for each input row.

    Each span has `kind`, `start`, `end`, the counts of `repositories` and `owners` that share its
    value, and a `verdict`:

    - `example`: the value has at least `min_example_owners` owners;
    - `weak`: it is short, repetitive or a placeholder;
    - `live`: it has high entropy and one owner, in any number of repositories;
    - `shared`: it has high entropy and multiple owners, but fewer than `min_example_owners`.

    Null or empty text has no spans. Null owners count as one owner, and an owner's null
    repositories count as one repository. Duplicate rows are preserved without inflating the counts.
    Null IDs pass through, other columns are ignored, and empty input gives empty output.
    """
    detections = materialize(
        documents.select(
            "doc_id",
            row_key().alias("row"),
            repository.cast("string").alias("repository"),
            owner.cast("string").alias("owner"),
            merge_and_sort_spans(
                [detector.find(text()) for detector in detectors]
            ).alias("spans"),
        )
    )
    exploded_spans = detections.select("*", posexplode("spans").alias("order", "span"))
    candidates = exploded_spans.select("row", "repository", "owner", "order", "span.*")

    verdict = (
        when(col("owners") >= min_example_owners, "example")
        .when(~col("looks_random"), "weak")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    span = struct(
        "kind", "start", "end", "repositories", "owners", verdict.alias("verdict")
    )
    classified_spans = (
        candidates.join(
            materialize(count_repositories_and_owners(candidates)), "digest"
        )
        .groupBy("row")
        .agg(
            sort_array(collect_set(struct("order", span.alias("span")))).alias("judged")
        )
    )
    spans = coalesce(col("judged.span"), array())
    return detections.join(classified_spans, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct `repositories` and `owners` for each `digest`.

    Each step uses map-side partial aggregation, so a hot key does not overload a single task.
    """
    distinct_locations = candidates.select("digest", "owner", "repository").distinct()
    return (
        distinct_locations.groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
    )
