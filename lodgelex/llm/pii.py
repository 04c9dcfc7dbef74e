"""Detect PII with regex rules and with context patterns learned from their matches.

Rules match emails, IP addresses, card numbers and phone numbers. These matches seed a bootstrap
(Riloff and Jones, 1999; Agichtein and Gravano, 2000): adjacent words become context patterns,
patterns and candidate identifiers score each other iteratively, and trusted patterns then flag
identifiers that no rule covers, such as a phone number without a country code.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from lodgelex.errors import InvalidSettingError
from lodgelex.functions.sql import array_of, literal, to_aliased_columns, struct_of
from lodgelex.llm.corpus import (
    select_id_and_text,
    stage,
    stage_and_measure,
    join_findings,
)
from lodgelex.llm.text_sql import let, locate_matches, replace_spans
from lodgelex.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    lookup_join,
    salted_join,
    table_bytes_expr,
)

DISCOVERED_KIND = "identifier"

_DIGITS_EXPR = "regexp_replace({0}, '[^0-9]', '')"
_LUHN_SUM_EXPR = (
    "aggregate(transform(split(reverse(_digits), ''), (_digit, _place) -> "
    "IF(_place % 2 = 0, int(_digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(_digit)])), "
    "0, (_total, _term) -> _total + _term)"
)


@dataclass(frozen=True)
class PiiRule:
    """A rule for one PII type: a cheap prefilter (``hint``), a regex and a validator (``check``)."""

    kind: str
    hint: str
    regex: str
    check: str


# The regexes use possessive quantifiers and never retry inside a run that failed to match. This
# does not change the matches, but avoids stack overflows and catastrophic backtracking on
# megabyte-long runs of digits or letters.
PII_RULES = (
    PiiRule(
        "email",
        "contains({0}, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    PiiRule(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split({0}, '[.]'), _part -> coalesce(try_cast(_part AS int) <= 255, false))",
    ),
    PiiRule(
        "card",
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        let(
            "_digits",
            _DIGITS_EXPR,
            f"length(_digits) IN (16, 17, 18, 19) AND {_LUHN_SUM_EXPR} % 10 = 0",
        ),
    ),
    PiiRule(
        "phone",
        "contains({0}, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        let(
            "_n_digits", f"length({_DIGITS_EXPR})", "_n_digits >= 8 AND _n_digits <= 15"
        ),
    ),
)

# Candidate identifiers: a token containing a digit, @ or _, or groups of digits.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\w.@%+/-])[+(]?(?=[\w.%+/-]*?[0-9@_])@?\w++"
    r"(?:(?:[.@%+/-]|(?<=[0-9])[ ()]{1,2}(?=[0-9]))\w++)*+"
)
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_WORD_PATTERN = literal(r"\p{L}+")
_CONTEXT_CHARS = 60


@dataclass(frozen=True)
class BootstrapSettings:
    """Configuration for bootstrapping context patterns.

    A pattern is the one or two words before a candidate, or the two words after it. It is trusted
    once it co-occurs with ``min_support`` distinct trusted values that account for at least
    ``min_confidence`` of its occurrences in the corpus. ``rounds`` limits the number of iterations.
    ``seed_regexes`` match additional seed values (access keys by default), which are used to learn
    patterns but are only reported next to a trusted pattern.
    """

    rounds: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    seed_regexes: Sequence[str] = (
        r"[0-9a-f]{40}",
        r"AKIA[0-9A-Z]{16}",
        r"gh[opsu]_\w{36}",
    )

    def __post_init__(self) -> None:
        if min(self.rounds, self.min_support) < 1 or not 0 < self.min_confidence < 1:
            raise InvalidSettingError(f"these settings make no sense: {self}")


@dataclass(frozen=True)
class PiiScanResult:
    """Detected PII spans and the learned context patterns.

    ``findings`` has ``doc_id``, ``text_sha256`` and ``spans`` for every row. Each span has a
    ``kind`` and ``start`` and ``stop`` offsets in code points. Spans are sorted by kind in
    ``PII_RULES`` order, then by start, with pattern-discovered spans last. ``patterns`` lists the
    trusted patterns with their ``confidence``.
    """

    findings: DataFrame
    patterns: DataFrame

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in the scanned documents with a placeholder such as ``<email>``.

        Overlapping spans are merged and take the kind of the first. Other texts and columns are
        unchanged. Cost is linear in text length plus span count, so PII-dense texts stay cheap.
        """
        spans_by_hash = (
            self.findings.filter("size(spans) > 0")
            .select("text_sha256", "spans")
            .distinct()
        )
        keyed_docs = docs.selectExpr(
            "struct(*) AS document", "sha2(text, 256) AS text_sha256"
        )
        replacement = struct_of(
            {"start": "s.start", "stop": "s.stop", "mark": "'<' || s.kind || '>'"}
        )
        redacted = replace_spans(
            "document.text", f"array_sort(transform(spans, s -> {replacement}))"
        )
        text = expr(f"IF(spans IS NULL, document.text, {redacted})")
        document = col("document").withField("text", text)
        joined = join_findings(keyed_docs, spans_by_hash, "text_sha256")
        return joined.select(document.alias("redacted")).select("redacted.*")


def detect_pii(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> PiiScanResult:
    """Detect PII spans in each full text, learning context patterns from the same corpus.

    Each rule's matches are leftmost and non-overlapping; a match that fails validation is dropped
    without a retry. Null text is treated as empty and has no spans. Null and duplicate IDs are
    passed through. Duplicate values add no support to a pattern. Empty input produces no findings
    and no patterns. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    scanned = stage(
        texts.selectExpr("*", "text RLIKE '[0-9]' AS has_digit").selectExpr(
            "monotonically_increasing_id() AS row_no",
            "doc_id",
            "sha2(text, 256) AS text_sha256",
            f"concat({', '.join(map(_find_rule_spans, PII_RULES))}) AS spans",
            f"{_extract_candidates()} AS candidates",
        )
    )
    mentions = scanned.selectExpr("row_no", "inline(candidates)").selectExpr(
        "* EXCEPT (patterns)", "explode(patterns) AS pattern"
    )
    patterns, n_bytes = _bootstrap_patterns(
        _build_pattern_graph(mentions, texts, settings), settings
    )
    span = struct_of(
        {"kind": literal(DISCOVERED_KIND), "start": "start", "stop": "stop"}
    )
    discovered = (
        lookup_join(
            mentions.filter(f"NOT ({_matches_any_rule('value')})"),
            patterns,
            ["pattern"],
            n_bytes,
        )
        .groupBy("row_no")
        .agg(expr(f"array_sort(collect_set({span})) AS discovered"))
    )
    findings = scanned.join(discovered, "row_no", "left").selectExpr(
        "doc_id", "text_sha256", "concat(spans, coalesce(discovered, array())) AS spans"
    )
    return PiiScanResult(findings, patterns)


def _find_rule_spans(form: PiiRule) -> str:
    span = struct_of(
        {"kind": literal(form.kind), "start": "hit.start", "stop": "hit.stop"}
    )
    validated_span = f"IF({form.check.format('hit.value')}, {span}, NULL)"
    return _find_matches_if(form.hint.format("text"), form.regex, validated_span)


def _find_matches_if(prefilter: str, regex: str, result_expr: str) -> str:
    matches = locate_matches("text", literal(regex), result_expr)
    return (
        f"IF({prefilter}, filter({matches}, _result -> _result IS NOT NULL), array())"
    )


def _matches_any_rule(value: str) -> str:
    return " OR ".join(
        f"exists(regexp_extract_all({value}, {literal(rule.regex)}, 0), "
        f"_match -> {rule.check.format('_match')})"
        for rule in PII_RULES
    )


def _extract_context_words(text: str) -> str:
    return f"regexp_extract_all(lower({text}), {_CONTEXT_WORD_PATTERN}, 0)"


def _extract_candidates() -> str:
    """Return SQL extracting candidates and their context patterns (``_`` marks the candidate)."""
    patterns = array_of(
        [
            "get(_left, size(_left) - 1) || ' _'",
            "get(_left, size(_left) - 2) || ' ' || get(_left, size(_left) - 1) || ' _'",
            "'_ ' || get(_right, 0) || ' ' || get(_right, 1)",
        ]
    )
    patterns = f"filter({patterns}, _pattern -> _pattern IS NOT NULL)"
    patterns = let(
        "_left",
        _extract_context_words(f"right(hit.before, {_CONTEXT_CHARS})"),
        patterns,
    )
    patterns = let(
        "_right", _extract_context_words(f"left(hit.after, {_CONTEXT_CHARS})"), patterns
    )
    fields = {
        "value": "hit.value",
        "start": "hit.start",
        "stop": "hit.stop",
        "patterns": patterns,
    }
    candidate_expr = (
        f"IF(length(hit.value) >= {_MIN_CANDIDATE_LENGTH}, {struct_of(fields)}, NULL)"
    )
    prefilter = "has_digit OR contains(text, '@') OR contains(text, '_')"
    return _find_matches_if(prefilter, _CANDIDATE_PATTERN, candidate_expr)


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build pattern-value edges, each weighted by its ``share`` of the pattern's occurrences.

    Patterns with too few values to reach ``min_support`` are pruned to avoid counting them.
    """
    seed_conditions = [
        f"value RLIKE {literal(f'^(?:{regex})$')}" for regex in settings.seed_regexes
    ]
    edges = stage(
        mentions.groupBy("pattern", "value")
        .agg(count("*").alias("n"))
        .selectExpr(
            "*",
            "trim(BOTH '_ ' FROM pattern) AS phrase",
            f"{' OR '.join([_matches_any_rule('value'), *seed_conditions])} AS is_seed",
        )
    )
    phrases, totals = stage_and_measure(
        edges.groupBy("phrase")
        .count()
        .filter(f"count >= {settings.min_support}")
        .select("phrase"),
        n_bytes=table_bytes_expr("phrase", numbers=1),
    )
    ngrams = (
        texts.selectExpr(f"{_extract_context_words('text')} AS words")
        .selectExpr(
            "inline_outer(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
        )
        .selectExpr("explode(array(word, word || ' ' || next)) AS phrase")
    )
    if can_broadcast(totals["n_bytes"]):
        ngrams = ngrams.join(broadcast(phrases), "phrase", "left_semi")
    occurrences = (
        ngrams.groupBy("phrase")
        .agg(count("*").alias("occurrences"))
        .join(broadcast_if_small(phrases, totals["n_bytes"]), "phrase")
    )
    return stage(
        lookup_join(edges, occurrences, ["phrase"], totals["n_bytes"]).selectExpr(
            "pattern", "value", "is_seed", "n / (occurrences + 1) AS share"
        )
    )


def _bootstrap_patterns(
    graph: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, int]:
    """Return the trusted patterns and their estimated size in bytes.

    Seeds have a trust score of 1; other values take the highest confidence among their patterns.
    A pattern's confidence is the share-weighted sum of its values' trust scores, so trust decays
    with each hop from the seeds.
    """
    trusted_edges = graph.filter("is_seed").withColumn("trust", lit(1.0))
    prev_confidence = 0.0
    for _ in range(settings.rounds):
        patterns, totals = stage_and_measure(
            trusted_edges.groupBy("pattern")
            .agg(
                *to_aliased_columns(
                    {
                        "confidence": "least(sum(share * trust), 1)",
                        "support": "count(*)",
                    }
                )
            )
            .filter(col("confidence") >= settings.min_confidence)
            .filter(col("support") >= settings.min_support),
            n_bytes=table_bytes_expr("pattern", numbers=2),
            confidence="coalesce(sum(confidence), 0)",
        )
        if totals["confidence"] - prev_confidence < 1e-3:
            break
        prev_confidence = totals["confidence"]
        value_scores = (
            lookup_join(
                graph.filter("NOT is_seed"), patterns, ["pattern"], totals["n_bytes"]
            )
            .groupBy("value")
            .agg(F.max("confidence").alias("trust"))
        )
        trusted_edges = (
            salted_join(graph, value_scores, ["value"], "left")
            .withColumn("trust", expr("IF(is_seed, 1D, trust)"))
            .filter("trust IS NOT NULL")
        )
    return patterns, totals["n_bytes"]
