"""Content hashes for rows and groups of rows."""

from collections.abc import Iterable, Sequence

from lodgelex.functions.sql import quoted


def fingerprint(expressions: Sequence[str]) -> str:
    """Build an aggregate that fingerprints a group of rows regardless of order or partitioning.

    The result is the row count and two sums of 64-bit row hashes, formatted as ``count:sum:sum``.
    Sums support map-side aggregation and, unlike XOR, do not cancel out duplicate rows. Each value
    is hashed with a null flag, so shifting a null or a character to the next column changes the
    hash. This detects accidental changes but is not cryptographically secure.
    """
    hash_inputs = ", ".join(f"{expr}, isnull({expr})" for expr in expressions)
    hash_sums = (
        f"coalesce(sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(28, 0))), 0)"
        for seed in (1, 2)
    )
    return f"concat_ws(':', string(count(*)), {', '.join(f'string({total})' for total in hash_sums)})"


def table_fingerprint(columns: Iterable[str]) -> str:
    """Build the fingerprint aggregate over the named columns, ignoring column order."""
    return fingerprint([quoted(column) for column in sorted(columns)])


def combine_fingerprints(fingerprints: Iterable[str]) -> str:
    """Merge per-group fingerprints into the fingerprint of all their rows."""
    parsed = (map(int, text.split(":")) for text in ("0:0:0", *fingerprints))
    return ":".join(str(sum(component)) for component in zip(*parsed, strict=True))


def row_digest(columns: Iterable[tuple[str, str]]) -> str:
    """Return the first 128 bits of a row's SHA-256 in hex, given its ``(name, type)`` pairs.

    Equal rows have equal digests: null equals only null, NaN equals NaN and -0.0 equals 0.0.
    """

    def canonicalize(column: str, data_type: str) -> str:
        if data_type in ("float", "double"):
            return f"{column} + 0D"
        return f"unix_micros({column})" if data_type == "timestamp" else column

    fields = ", ".join(
        f"{canonicalize(quoted(name), data_type)} AS {quoted(name)}"
        for name, data_type in sorted(columns)
    )
    return f"left(sha2(to_json(struct({fields}), map('ignoreNullFields', 'true')), 256), 32)"
