"""Detect credentials in text using only built-in Spark functions.

Strong rule matches are always reported. Weak rules match values that are harmless alone, such as a
username, host or random-looking token. They are reported only when an interval join finds a
complementary part of a credential nearby, in the same paragraph or configuration section.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.joins import enrich_documents, row_key, temp_column_name
from milepost.llm.tables import stored, sanitized_text


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule that matches ``lead`` followed by ``value`` and reports the value's span.

    Matches are leftmost and non-overlapping. A match whose value is shorter than ``min_chars``
    consumes its text but is discarded. If ``hints`` are given, every match must contain one, so
    texts without any are skipped.
    """

    kind: str
    role: str
    lead: str
    value: str
    min_chars: int = 1
    hints: tuple[str, ...] = ()


# The separator between a setting's name and value, which always contains one of these operators.
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"


def _build_setting_pattern(name_pattern: str) -> str:
    return f"(?<![A-Za-z])(?i:{name_pattern}){_ASSIGNMENT_PATTERN}"


STRONG_RULES = (
    DetectionRule(
        "assign",
        "secret",
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        "[A-Za-z0-9+/_.=-]+",
        min_chars=8,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule("access", "identifier", "", "AKIA[A-Z0-9]{12,}", hints=("AKIA",)),
    DetectionRule("hex", "key", "", "[0-9a-f]{32,}"),
)
WEAK_RULES = (
    DetectionRule(
        "login",
        "identifier",
        _build_setting_pattern(
            "user(?:_?name|_?id)?|login|uid|client_?id|account_?(?:name|s?id)|key_?id"
        ),
        "[A-Za-z0-9@_.+-]{3,}",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule("login", "identifier", "", "ASIA[A-Z0-9]{16}", hints=("ASIA",)),
    DetectionRule(
        "login", "identifier", "://", r"[^\s:/@\[]++(?=:[^\s/@]++@)", hints=("://",)
    ),
    DetectionRule(
        "password",
        "secret",
        _build_setting_pattern("password|passwd|pwd|pass|secret"),
        r"""[^\s"',;\[<{$][^\s"',;]{3,}""",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    DetectionRule(
        "password",
        "secret",
        r"://[^\s:/@]*+:",
        r"[^\s/@\[<{$][^\s/@]*+(?=@)",
        hints=("://",),
    ),
    DetectionRule(
        "key",
        "key",
        "(?<![A-Za-z0-9+/_.-])",
        f"(?={_KEY_CHAR_PATTERN}{{20}})(?={_KEY_CHAR_PATTERN}*[0-9])(?={_KEY_CHAR_PATTERN}*[A-Z])"
        f"(?={_KEY_CHAR_PATTERN}*[a-z]){_KEY_CHAR_PATTERN}+=*",
    ),
    DetectionRule(
        "endpoint",
        "endpoint",
        r"://(?:[^\s/@]++@)?",
        r"[\w.-]*\w(?::\d+)?",
        hints=("://",),
    ),
    DetectionRule(
        "endpoint",
        "endpoint",
        _build_setting_pattern("host(?:name)?|server|endpoint"),
        r"(?!\w++://)[\w.-]*\w(?::\d+)?",
        hints=_ASSIGNMENT_OPERATORS,
    ),
)
# A blank line or a configuration section header starts a new scope.
_SCOPE_RULE = DetectionRule(
    "scope", "scope", "", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]++\][\x20\t\r]*+\n)"
)
_RULES = (*STRONG_RULES, *WEAK_RULES, _SCOPE_RULE)
# The roles each role can pair with. A random token near only an endpoint is too common to report.
_COMPLEMENTARY_ROLES = {
    "identifier": ["secret", "key"],
    "secret": ["identifier", "endpoint"],
    "key": ["identifier"],
    "endpoint": ["secret"],
}


def find_secrets(
    docs: DataFrame, reach: int = 200, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) structs, sorted by start and rule.

    Offsets are in code points, zero-based and end-exclusive. Complementary matches are paired if
    at most ``reach`` characters apart. Texts are scanned in full; null or empty ones have no
    secrets. Each row gets the findings for its own text, including duplicate rows and rows with
    null or duplicate ids. Other columns pass through unless named ``secrets``. Empty input returns
    no rows.

    Spans cover the secret value. With ``whole_matches``, strong rule spans cover the full match,
    so an assignment's span starts at the setting name.
    """
    findings = _select_findings(docs, reach)
    if whole_matches:
        start = F.when(F.col("rule") < len(STRONG_RULES), F.col("match_start"))
        findings = findings.withColumn("start", start.otherwise(F.col("start")))
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rule", "end", "kind"))
    )
    spans = F.transform(
        sorted_findings,
        lambda finding: _select_struct_fields(finding, "kind", "start", "end"),
    )
    enriched = enrich_documents(
        docs, findings.groupBy("key").agg(spans.alias("secrets"))
    )
    return enriched.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    docs: DataFrame, reach: int = 200, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows and columns are preserved. Texts with no findings, including nulls, are unchanged.
    Duplicate ids, duplicate rows and long texts are handled as in ``find_secrets``, and column
    names cannot collide. In redacted texts, invalid UTF-8 bytes become U+FFFD.
    """
    plan_col = temp_column_name()
    bytes_col = temp_column_name()
    span_window = Window.partitionBy("key").orderBy("byte_start", "byte_end")
    prev_max_end = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_gap = F.expr("struct(coalesce(covered, 0) AS start, byte_start AS end)")
    starts_new_span = F.col("byte_start") > F.coalesce("covered", F.lit(-1))
    redaction_plan = F.struct(
        F.sort_array(F.collect_list(F.when(starts_new_span, preceding_gap))).alias(
            "clear"
        ),
        F.max("byte_end").alias("tail"),
    )
    findings_by_key = (
        _select_findings(docs, reach).withColumn("covered", prev_max_end).groupBy("key")
    )
    # Slice by byte offset to avoid scanning the preceding characters.
    text_bytes = sanitized_text().cast("binary")
    enriched = enrich_documents(
        docs, findings_by_key.agg(redaction_plan.alias(plan_col))
    ).withColumn(bytes_col, text_bytes)

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(
            bytes_col, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    unredacted_segments = F.array_append(
        F.transform(
            F.col(plan_col)["clear"], lambda gap: slice_text(gap["start"], gap["end"])
        ),
        slice_text(F.col(plan_col)["tail"], F.length(bytes_col)),
    )
    redacted = F.coalesce(F.array_join(unredacted_segments, mask), "text")
    return enriched.withColumn("text", redacted).drop(plan_col, bytes_col)


def _select_findings(docs: DataFrame, reach: int) -> DataFrame:
    """Return strong matches, plus paired weak matches that do not duplicate a strong match's span."""
    if reach < 1:
        raise ValueError("reach must be positive")
    matches = stored(_extract_matches(docs), "credential-parts")
    is_strong = F.col("rule") < len(STRONG_RULES)
    weak_matches = matches.where(~is_strong & (F.col("rule") == F.col("first_rule")))
    return matches.where(is_strong).unionByName(
        _filter_by_proximity(weak_matches, matches, reach)
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match, with its scope and its character and byte offsets."""
    *rule_matches, scope_matches = (
        _match_rule(rule_index, rule) for rule_index, rule in enumerate(_RULES)
    )
    matches_with_scopes = F.when(F.size("found") > 0, F.concat("found", scope_matches))
    # Calling inline on a plain column would make Spark infer a filter that re-runs every regex.
    matches = (
        docs.select(row_key().alias("key"), sanitized_text())
        .withColumn("found", F.concat(*rule_matches))
        .select("key", F.inline(matches_with_scopes))
        .distinct()
        .repartition("key")
    )
    rule_window = Window.partitionBy("key", "rule").orderBy("match_no")
    doc_window = Window.partitionBy("key").orderBy("start")
    end_offsets = {
        "end": F.sum("step").over(rule_window),
        "byte_end": F.sum("byte_step").over(rule_window),
    }
    return (
        matches.withColumns(end_offsets)
        .selectExpr("*", "end - n_chars AS start", "byte_end - n_bytes AS byte_start")
        .selectExpr("* EXCEPT (n_matched)", "end - n_matched AS match_start")
        .withColumn(
            "scope", F.count_if(F.col("role") == _SCOPE_RULE.role).over(doc_window)
        )
        .where((F.col("role") != _SCOPE_RULE.role) & F.col("is_long_enough"))
        .withColumn(
            "first_rule", F.min("rule").over(Window.partitionBy("key", "start", "end"))
        )
        .drop("match_no", "step", "byte_step", "n_chars", "n_bytes", "is_long_enough")
    )


def _match_rule(rule_index: int, rule: DetectionRule) -> Column:
    """Return a rule's matches in ``text``, with their lengths and the deltas between their ends.

    Spark does not expose match offsets, so they are derived by summing match and gap lengths.
    """
    text = F.col("text")
    pattern = F.lit(f"{rule.lead}({rule.value})")
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        consumed_text = F.concat(segment["gap"], segment["whole"])
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            index.alias("match_no"),
            F.length(consumed_text).alias("step"),
            F.octet_length(consumed_text).alias("byte_step"),
            F.length(segment["whole"]).alias("n_matched"),
            F.length(segment["value"]).alias("n_chars"),
            F.octet_length(segment["value"]).alias("n_bytes"),
            (F.length(segment["value"]) >= rule.min_chars).alias("is_long_enough"),
        )

    passes_prefilter = reduce(
        or_, map(text.contains, rule.hints), F.lit(not rule.hints)
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        build_match_struct,
    )
    return F.when(passes_prefilter & F.regexp_like(text, pattern), matches).otherwise(
        F.array()
    )


def _filter_by_proximity(
    weak_matches: DataFrame, matches: DataFrame, reach: int
) -> DataFrame:
    """Keep weak matches that have a complementary match within ``reach`` characters.

    Texts are split into bins of width ``reach``, and matches are aggregated into one bounding
    interval per bin and role. This is exact, because a match's search range is too wide to fit
    between two matches in a bin, and it keeps the join linear regardless of match density.
    """
    bin_intervals = (
        matches.withColumn(
            "bin", F.expr(f"explode(sequence(start div {reach}, end div {reach}))")
        )
        .groupBy("key", "scope", F.col("role").alias("wanted"), "bin")
        .agg(F.min("start").alias("low"), F.max("end").alias("high"))
    )
    complements = F.create_map(
        *(F.lit(item) for pair in _COMPLEMENTARY_ROLES.items() for item in pair)
    )
    probes = weak_matches.withColumn(
        "wanted", F.explode(complements[F.col("role")])
    ).withColumn(
        "bin", F.expr(f"explode(sequence(start div {reach} - 1, end div {reach} + 1))")
    )
    joined = probes.join(bin_intervals, ["key", "scope", "wanted", "bin"])
    in_range = joined.where(f"low <= end + {reach} AND high >= start - {reach}")
    return in_range.select(weak_matches.columns).distinct()


def _select_struct_fields(struct: Column, *names: str) -> Column:
    return F.struct(*(struct[name].alias(name) for name in names))
