"""Expressions for parsing and validating raw CSV fields and records."""

from lodgelex.functions.sql import literal, literals

# Missing-value markers written by spreadsheets and data tools, matched against the whole field.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\d+"
_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INFINITY_PATTERN = r"(?i:inf|infinity)"

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_AND_COMMA_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,\r]*+'


def _matches_numeric_pattern(field: str, unsigned_pattern: str) -> str:
    pattern = rf"\A *[+-]?(?:{unsigned_pattern}) *\z"
    return f"({field} RLIKE {literal(pattern)})"


def is_missing(field: str) -> str:
    """Check whether the field is null, empty or a null marker."""
    return f"({field} IS NULL OR {field} IN ('', {literals(NULL_MARKERS)}))"


def is_integer(field: str) -> str:
    """Check whether the field is digits with an optional sign. Surrounding spaces are allowed."""
    return _matches_numeric_pattern(field, _INTEGER_PATTERN)


def is_decimal(field: str) -> str:
    """Check whether the field is digits with an optional sign, decimal point and exponent."""
    return _matches_numeric_pattern(field, _DECIMAL_PATTERN)


def is_infinity(field: str) -> str:
    """Check whether the field is an infinity literal, which is a valid double but not a decimal."""
    return _matches_numeric_pattern(field, _INFINITY_PATTERN)


def overflows(field: str, data_type: str = "bigint") -> str:
    """Check whether the field is an integer of 19 or more digits that overflows ``data_type``."""
    cast_fails = f"try_cast({field} AS {data_type}) IS NULL"
    return f"(octet_length({field}) > 18 AND {is_integer(field)} AND {cast_fails})"


def typed(field: str, data_type: str) -> str:
    """Cast the field to ``data_type``, returning null if it is missing or malformed.

    A plain cast is too permissive: it accepts ``8d`` and ``0x1p3`` as numbers.
    """
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        is_parseable = is_integer(field)
    elif data_type in ("float", "double"):
        is_parseable = _matches_numeric_pattern(
            field, f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}"
        )
    else:
        is_parseable = f"NOT {is_missing(field)}"
    return f"if({is_parseable}, try_cast({field} AS {data_type}), NULL)"


def field_count(record: str) -> str:
    """Count the fields in a raw CSV record, including empty ones."""
    return f"regexp_count(concat({record}, ','), {literal(_FIELD_AND_COMMA_PATTERN)})"


def has_unclosed_quote(line: str) -> str:
    """Check whether a line that starts a record ends inside a quoted field."""
    return f"({line} RLIKE {literal(rf'\A(?:{_FIELD_PATTERN}[,\r])*+{_OPEN_QUOTE_PATTERN}\z')})"


def is_plain_line(line: str) -> str:
    """Check whether an LF-delimited line is empty or a single record safe for a line-based reader.

    Spark's reader skips whitespace-only lines and treats U+0000 and U+0001 as special markers. Each
    regex runs only on lines that a cheap character search cannot rule out.
    """
    irregular_pattern = literal(r"\r(?!\z)|[\x00\x01]|\A(?!\r)[\x00-\x20]++\z")
    has_quote, *control_char_checks = (
        f"contains({line}, chr({ord(char)}))" for char in '"\r\x00\x01'
    )
    is_irregular = f"({' OR '.join(control_char_checks)} OR ascii({line}) <= 32) AND {line} RLIKE {irregular_pattern}"
    return (
        f"(NOT ({is_irregular}) AND NOT ({has_quote} AND {has_unclosed_quote(line)}))"
    )


def records(text: str) -> str:
    """Split text into non-empty records on unquoted CRs. All line feeds must be inside quotes."""
    field_pattern = rf'(?:{_OPEN_QUOTE_PATTERN}"?)?+[^,\r]*+'
    record_pattern = literal(rf"(?=[^\r]){field_pattern}(?:,{field_pattern})*+")
    single_record = f"array_remove(array({text}), '')"
    return rf"if(contains({text}, '\r'), regexp_extract_all({text}, {record_pattern}, 0), {single_record})"
