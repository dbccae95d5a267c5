"""Detect secrets and multi-part credentials using only DataFrame operations.

Some strings can be identified as secrets by format alone. Others, such as a username, a host or
a short password, are only sensitive in combination. These weak candidates are reported only
when a complementary part appears in the same scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.llm.corpus import document_key, select_keyed_texts, let, read_table
from basketcast.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of credential part.

    Attributes:
        kind: The label reported for matching spans.
        role: Determines linking. Secrets pair with identifiers or endpoints, and vice versa.
        pattern: A Java regular expression that must not match the empty string.
        strong: Whether a match is reported even without a complementary part.
        accept: A validation pattern; matches that do not contain it are dropped.
        lead: A pattern for leading context in a match, which is excluded from the span.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint", "scope"]
    pattern: str
    strong: bool = False
    accept: str = ""
    lead: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_SCHEME_PATTERN = "(?:https?|s?ftp|s3a?|postgres(?:ql)?|mysql|mongodb|redis|amqp)"

# Three strong detectors, followed by the weak detectors that require a complementary part.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        strong=True,
        accept=f"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{12}}",
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{14,}", strong=True),
    Detector("hex", "secret", "[0-9a-f]{16,}", strong=True),
    Detector("session_id", "identifier", "ASIA[A-Z0-9]{16}(?![A-Z0-9])"),
    Detector(
        "account",
        "identifier",
        r"(?i)(?:user(?:_?name|[_ ]?id)?|login|(?:client|account|app)_?s?id)"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
    ),
    Detector(
        "key_blob",
        "secret",
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}(?![A-Za-z0-9+/])",
        accept="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "short_password",
        "secret",
        rf"""(?i)(?:passw(?:or)?d|pwd|secret){_ASSIGNMENT_PATTERN}+(?!{_VALUE_CHAR_PATTERN}{{12}})[^\s"';,]{{4,}}""",
    ),
    Detector("url_login", "secret", r"://[^\s:/@]++:[^\s/@]++(?=@)"),
    Detector(
        "endpoint",
        "endpoint",
        rf"""(?i){_SCHEME_PATTERN}://[^\s"'<>@]++(?!@)"""
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}",
    ),
    Detector(
        "url_host", "endpoint", r"://[^\s/@]{3,}+@[\w.-]+(?::[0-9]+)?", lead="^[^@]+"
    ),
)

# A scope ends at a blank line or a config file section header.
_SCOPE_BREAK = Detector("", "scope", r"\n[\t\r ]*+(?:\n|(?=\[[\w .-]{1,64}\]))")


def find_credentials(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    link_distance: int | None = None,
) -> DataFrame:
    """Scan each document's full text, returning ``doc_id`` and credential ``spans`` per input row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` (zero-based code point offsets).
    It is ``linked`` if its scope contains a non-overlapping complementary part. If
    ``link_distance`` is set, that part must be within that many characters. Parts have no length
    limit. Strong matches are always reported; weak matches are reported only if linked. Matches
    of the same kind are leftmost and non-overlapping. Spans are sorted by start, then by the
    order of ``detectors``.

    Null or empty text has no spans. Duplicate rows get the same spans, null ids pass through,
    and other columns are ignored. Empty input returns no rows.
    """
    if link_distance is not None and link_distance < 1:
        raise ValueError("link_distance must be at least 1")
    parts = materialize(_parts(documents, detectors))
    linked_parts = (
        _filter_linked_by_scope(parts)
        if link_distance is None
        else _filter_linked_by_distance(parts, link_distance)
    )
    kinds = F.lit([detector.kind for detector in detectors])
    part_struct = F.struct(
        "start", "detector", "end", F.col("linked").isNotNull().alias("linked")
    )
    findings = (
        parts.join(linked_parts, ["doc", "detector", "start"], "left")
        .filter("strong OR linked")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(part_struct)).alias("found"))
    )

    def build_span(part: Column) -> Column:
        fields = (part[name].alias(name) for name in ("start", "end", "linked"))
        return F.struct(kinds[part.detector].alias("kind"), *fields)

    return (
        documents.select(document_key())
        .join(findings, "doc", "left")
        .select(
            "doc.doc_id",
            F.coalesce(F.transform("found", build_span), F.array()).alias("spans"),
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets and linked weak credential parts in each document."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]
    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(*strong_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span.linked))
        .cast("long")
        .alias("n_linked"),
    )


def _parts(documents: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every accepted match with its ``start``, ``end`` and ``scope`` index."""

    def append_scope_breaks(matches: Column) -> Column:
        scope_breaks = _find_matches(_SCOPE_BREAK, len(detectors))
        return F.when(F.size(matches) > 1, F.concat(matches, scope_breaks)).otherwise(
            matches
        )

    matches = F.concat(
        *(_find_matches(detector, index) for index, detector in enumerate(detectors))
    )
    detector_window = Window.partitionBy("doc", "detector").orderBy("turn")
    document_window = Window.partitionBy("doc").orderBy("start")
    return (
        select_keyed_texts(documents)
        .select(
            "doc",
            F.posexplode(let(matches, append_scope_breaks)).alias("turn", "match"),
        )
        .select("doc", "turn", "match.*")
        .repartition("doc")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(detector_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(F.col("role") == "scope").over(document_window))
        .filter("accepted AND role <> 'scope'")
        .select("doc", "scope", "detector", "role", "strong", "start", "end")
    )


def _find_matches(detector: Detector, detector_index: int) -> Column:
    """Return a detector's matches in order, each with its length and preceding ``gap`` length."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        prefix_length = (
            F.length(F.regexp_extract(match, detector.lead, 0))
            if detector.lead
            else F.lit(0)
        )
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.strong).alias("strong"),
            (F.length(gap) + prefix_length).alias("gap"),
            (F.length(match) - prefix_length).alias("length"),
            match.rlike(detector.accept).alias("accepted"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
        ).otherwise(F.array())

    return let(F.regexp_extract_all("text", F.lit(detector.pattern), 0), zip_with_gaps)


def _filter_linked_by_scope(parts: DataFrame) -> DataFrame:
    """Keep parts with a complement in scope, using min end and max start to avoid a self-join."""
    scope_window = Window.partitionBy("doc", "scope")
    is_secret = F.col("role") == "secret"

    def has_complement(is_complement: Column) -> Column:
        min_end = F.min(F.when(is_complement, F.col("end"))).over(scope_window)
        max_start = F.max(F.when(is_complement, F.col("start"))).over(scope_window)
        return (min_end <= F.col("start")) | (max_start >= F.col("end"))

    is_linked = F.when(is_secret, has_complement(~is_secret)).otherwise(
        has_complement(is_secret)
    )
    return parts.select("doc", "detector", "start", is_linked.alias("linked")).filter(
        "linked"
    )


def _filter_linked_by_distance(parts: DataFrame, max_distance: int) -> DataFrame:
    """Keep parts with a nearby complement, using a range join expressed as an equi-join on bins.

    If a part starts within ``max_distance`` of another's end, it starts in the same bin or the
    next. Each bin contains few parts, regardless of how many the document has.
    """
    part_struct = F.struct(
        "detector", "start", "end", (F.col("role") == "secret").alias("secret")
    )
    end_bin = F.floor(F.col("end") / max_distance)
    candidate_bins = F.explode(F.array(end_bin, end_bin + 1))
    left_parts = parts.select(
        "doc", "scope", candidate_bins.alias("cell"), part_struct.alias("a")
    )
    start_bin = F.floor(F.col("start") / max_distance)
    right_parts = parts.select(
        "doc", "scope", start_bin.alias("cell"), part_struct.alias("b")
    )
    return (
        left_parts.join(right_parts, ["doc", "scope", "cell"])
        .filter(
            f"a.secret <> b.secret AND b.start - a.end BETWEEN 0 AND {max_distance}"
        )
        .select("doc", F.inline(F.array("a", "b")))
        .select("doc", "detector", "start", F.lit(True).alias("linked"))
        .distinct()
    )
