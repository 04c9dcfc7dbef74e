"""Scan texts for license notices using prioritized signature rules.

Words are runs of digits, a-z and non-ASCII characters, after lowercasing A-Z. A rule's regex runs
on the space-joined words, and only for texts that contain its keyword. No text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from lodgelex.errors import InvalidSettingError
from lodgelex.functions.sql import (
    array_of,
    literal,
    literals,
    to_aliased_columns,
    struct_of,
)
from lodgelex.llm.corpus import select_id_and_text
from lodgelex.llm.license_rules import CONFIDENCE, RULES, Priority, Rule
from lodgelex.llm.text_sql import ascii_lower, let, locate_matches

_WORD_PATTERN = literal(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_DOCUMENT_COLUMNS = ("doc_id", "text_key", "n_words")


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each document.

    A detection has ``start`` and ``stop`` (word offsets, end-exclusive), ``rule`` (an index into
    ``rules``), ``label``, ``priority`` and ``suppressed``. It is suppressed if it overlaps a
    higher-priority detection or is contained in one of equal priority; for identical spans, the
    earlier rule takes precedence. ``labels`` holds the sorted, distinct labels of unsuppressed
    detections and of all key phrases. ``score`` is the confidence of the highest priority found,
    or 0 if there are no detections.

    Null text has no words. Rows are deduplicated by id and text, and ids may be null. Empty input
    produces empty output. Other columns are ignored.
    """
    if not rules:
        raise InvalidSettingError("a scan needs at least one rule")
    detection = "struct(start, stop, rule, label, priority, suppressed)"
    include_label = f"NOT suppressed OR priority = {Priority.KEY_PHRASE}"
    confidences = f"array({literals(CONFIDENCE[priority] for priority in Priority)})"
    return (
        _match_rules(select_id_and_text(docs), rules)
        .distinct()
        .withColumn("suppressed", _is_contained() | _overlaps_higher_priority())
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            *to_aliased_columns(
                {
                    "detections": f"array_sort(collect_list(nvl2(rule, {detection}, NULL)))",
                    "labels": f"array_sort(collect_set(IF({include_label}, label, NULL)))",
                    "score": f"coalesce(get({confidences}, max(priority)), 0D)",
                }
            )
        )
        .drop("text_key")
    )


def _match_rules(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule match, or one row with null match fields for an unmatched text."""

    def lookup_field(field: str, rule_index: str) -> str:
        return f"get(array({literals(getattr(rule, field) for rule in rules)}), {rule_index})"

    keywords = sorted({rule.keyword for rule in rules})
    indices = (
        array_of(str(i) for i, r in enumerate(rules) if r.keyword == k)
        for k in keywords
    )
    rules_by_keyword = (
        f"map_from_arrays(array({literals(keywords)}), {array_of(indices)})"
    )
    keyword_hits = f"array_intersect(words, array({literals(keywords)}))"
    matches = locate_matches(
        "_line",
        "_regex",
        struct_of({"rule": "_rule", "start": "hit.start", "stop": "hit.stop"}),
        length="octet_length(piece) - octet_length(replace(piece, ' '))",
    )
    matches = let(
        "_regex",
        f"concat('(?<![^ ])(?:', {lookup_field('regex', '_rule')}, ') ')",
        matches,
    )
    matches = let(
        "_line",
        "array_join(words, ' ') || ' '",
        f"flatten(transform(gated, _rule -> {matches}))",
    )
    return (
        texts.selectExpr(
            "*",
            f"regexp_extract_all({ascii_lower('text')}, {_WORD_PATTERN}, 0) AS words",
        )
        .withColumn(
            "gated",
            expr(f"flatten(transform({keyword_hits}, _w -> {rules_by_keyword}[_w]))"),
        )
        .selectExpr(
            "doc_id",
            "xxhash64(text) AS text_key",
            "bigint(size(words)) AS n_words",
            f"IF(size(gated) > 0, {matches}, NULL) AS matches",
        )
        .selectExpr(*_DOCUMENT_COLUMNS, "explode_outer(matches) AS found")
        .select(*_DOCUMENT_COLUMNS, "found.*")
        .selectExpr(
            "*",
            f"{lookup_field('label', 'rule')} AS label",
            f"int({lookup_field('priority', 'rule')}) AS priority",
        )
    )


def _is_contained() -> Column:
    """Check whether a detection's span is contained in another of the same priority."""
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "priority")
        .orderBy("start", desc("stop"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.max("stop").over(preceding_window) >= col("stop"), lit(False))


def _overlaps_higher_priority() -> Column:
    """Check for an overlapping higher-priority detection, using one window pass per direction."""
    asc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("start")
    desc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy(desc("start"))
    has_overlap = lit(False)
    for priority in list(Priority)[:-1]:
        is_higher = col("priority") > priority.value
        covers_start = F.max(when(is_higher, col("stop"))).over(asc_window) > col(
            "start"
        )
        starts_inside = F.min(when(is_higher, col("start"))).over(desc_window) < col(
            "stop"
        )
        has_overlap |= (col("priority") == priority.value) & (
            covers_start | starts_inside
        )
    return coalesce(has_overlap, lit(False))
