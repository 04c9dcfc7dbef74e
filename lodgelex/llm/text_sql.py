"""SQL expression builders for JVM-only text operators: lowercasing, matching and span handling."""

from string import ascii_lowercase, ascii_uppercase


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases A-Z in ``text`` and leaves other characters unchanged.

    ``lower`` is several times faster than ``translate`` and is equivalent for pure ASCII input.
    """
    return (
        f"IF(octet_length({text}) = char_length({text}), lower({text}), "
        f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}'))"
    )


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running_totals(array_expr: str, combine: str = "{} + {}") -> str:
    """Build SQL for the prefix scan of a non-empty array, in log n passes with a doubling stride.

    ``combine`` may be any associative operation with 0 as its identity.
    """
    strides = (
        f"transform(sequence(0, int(log2(size({array_expr})))), _k -> shiftleft(1, _k))"
    )
    combined = combine.format("_sum", "IF(_i >= _reach, _sums[_i - _reach], 0)")
    scan_step = f"transform(_sums, (_sum, _i) -> {combined})"
    return f"aggregate({strides}, {array_expr}, (_sums, _reach) -> {scan_step})"


def locate_matches(
    text: str, regex: str, result: str, length: str = "char_length(piece)"
) -> str:
    """Build a SQL array of ``result`` per leftmost, non-overlapping ``regex`` match in ``text``.

    ``result`` may reference ``hit.value``, ``hit.start``, ``hit.stop`` (exclusive), and the text up
    to the adjacent matches, ``hit.before`` and ``hit.after``. Offsets are measured by ``length``,
    a SQL expression over a substring named ``piece``.
    """
    match_struct = (
        "named_struct('value', _value, 'start', _ends[2 * _n], 'stop', _ends[2 * _n + 1], "
        "'before', _gaps[_n], 'after', _gaps[_n + 1])"
    )
    segments = "flatten(transform(_found, (_value, _n) -> array(_gaps[_n], _value)))"
    body = f"transform(_found, (_value, _n) -> {let('hit', match_struct, result)})"
    for name, value in (
        ("_ends", running_totals("_lengths")),
        ("_lengths", f"transform({segments}, piece -> {length})"),
        ("_gaps", f"split({text}, {regex})"),
    ):
        body = let(name, value, body)
    matches = f"regexp_extract_all({text}, {regex}, 0)"
    return let("_found", matches, f"IF(size(_found) > 0, {body}, array())")


def replace_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each span's code points ``start`` to ``stop`` with its ``mark``.

    ``spans`` must be a non-empty array sorted by start. Overlapping spans are merged and use the
    first span's mark. ``text`` is sliced as UTF-32, so seeking to an offset needs no linear scan.
    """

    def decode_slice(substr_args: str) -> str:
        # The decoder strips one byte-order mark, so prepend one to preserve any in the text.
        return f"decode(X'0000FEFF' || substr(_wide, {substr_args}), 'UTF-32')"

    gap = decode_slice("4 * _done + 1, 4 * (_span.start - _done)")
    segment = f"IF(_span.start < _done, '', {gap} || _span.mark)"
    segment = let("_done", "coalesce(get(_reached, _n - 1), 0)", segment)
    tail = decode_slice("4 * element_at(_reached, -1) + 1")
    body = f"array_join(transform(_spans, (_span, _n) -> {segment}), '') || {tail}"
    for name, value in (
        ("_reached", running_totals("_spans.stop", "greatest({}, {})")),
        ("_wide", f"encode({text}, 'UTF-32')"),
        ("_spans", spans),
    ):
        body = let(name, value, body)
    return body
