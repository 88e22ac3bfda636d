"""Strict JSON parsing on top of Spark's variant type.

These functions take and return SQL expression strings, so they can be nested in each other and in
the lambdas of array functions.

Spark's parsers round numbers with an exponent or many digits to a double. To preserve precision,
``mark_long_numbers`` encodes them as marker-prefixed strings, which the other functions here treat
as numbers.
"""

_NUMBER = r"r'^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z'"
_INTEGER = r"r'^-?(0|[1-9]\d*)\z'"
_ZERO = r"r'^-?0(\.0+)?([eE][+-]?\d+)?\z'"

# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_MARKER = "﷐"
_STRING_OR_NON_NUMERIC = r'"(?:[^"\\]++|\\.)*+"|[^"\d-]++'
_SHORT_NUMBER = r"-?[\d.]{1,15}+(?![\d.eE])"
_ANY_NUMBER = r"[-+.\deE]++"

_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                         'maxStringLen', '{2**31 - 1}')"""


def parse(text: str, data_type: str = "VARIANT") -> str:
    """Parse the leading standard JSON value in ``text``, allowing strings of any length."""
    return f"from_json({text}, '{data_type}', {_STRICT_JSON_OPTIONS})"


def mark_long_numbers(text: str) -> str:
    """In valid JSON, encode numbers that could lose precision as doubles into marked strings."""
    pattern = rf"\G((?:{_STRING_OR_NON_NUMERIC}|{_SHORT_NUMBER})*+)({_ANY_NUMBER})"
    return f"""regexp_replace({text}, r'{pattern}', '$1"{_NUMBER_MARKER}$2"')"""


def unmark_numbers(text: str) -> str:
    """Restore marked numbers to their original literals, in JSON text or a string value."""
    pattern = rf'"{_NUMBER_MARKER}({_ANY_NUMBER})"|^{_NUMBER_MARKER}(?={_ANY_NUMBER}\z)'
    return f"IF(contains({text}, '{_NUMBER_MARKER}'), regexp_replace({text}, r'{pattern}', '$1'), {text})"


def _strip_marker(number: str) -> str:
    return f"trim(LEADING '{_NUMBER_MARKER}' FROM {number})"


def parse_strict(text: str) -> str:
    """Parse ``text`` as a variant if it is exactly one standard JSON value, else return null.

    Spark's parsers ignore anything after the first value. The text is therefore parsed twice,
    wrapped in square brackets and in braces, since no trailing content is valid in both.
    """
    parsed_object = parse(f"""concat('{{"value":', {text}, '}}')""")
    return f"""CASE WHEN json_array_length(concat('[', {text}, ']')) = 1
        THEN variant_get({parsed_object}, '$.value') END"""


def trim_whitespace(text: str) -> str:
    """Strip the whitespace that JSON allows around a value."""
    return rf"btrim({text}, ' \t\r\n')"


def type_name(value: str) -> str:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    return f"""CASE
        WHEN try_cast({value} AS STRUCT<any_field: VARIANT>) IS NOT NULL THEN 'object'
        WHEN try_cast({value} AS ARRAY<VARIANT>) IS NOT NULL THEN 'array'
        ELSE CASE schema_of_variant({value})
            WHEN 'STRING' THEN IF(startswith(STRING({value}), '{_NUMBER_MARKER}'), 'number', 'string')
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END
        END"""


def is_empty(value: str) -> str:
    """Check whether a variant is missing or holds null, false, 0, "", [] or {}."""
    text = f"coalesce(to_json({value}), 'null')"
    is_zero = f"{unmark_numbers(text)} RLIKE {_ZERO}"
    return f"""({text} IN ('null', 'false', '""', '[]', '{{}}') OR {is_zero})"""


def to_text(value: str) -> str:
    """Convert a variant to text: strings are unquoted, null stays null, other values become JSON.

    Spark would render 2.0 as 2, so the variant's decimal type is used to restore the fraction.
    """
    text = f"CAST({value} AS STRING)"
    is_whole_decimal = f"""schema_of_variant({value}) LIKE 'DECIMAL%,0)'
                        AND try_cast({value} AS BIGINT) IS NOT NULL"""
    return f"IF({is_whole_decimal}, concat({text}, '.0'), {unmark_numbers(text)})"


def _text_to_double(text: str) -> str:
    return f"IF({text} RLIKE {_NUMBER}, CAST({text} AS DOUBLE), NULL)"


def to_double(value: str) -> str:
    """Cast a variant holding a JSON number, quoted or not, to a double; otherwise return null."""
    return _text_to_double(_strip_marker(f"CAST({value} AS STRING)"))


def to_integer(text: str, integer_type: str) -> str:
    """Parse a whole JSON number, such as 2 or 2.0, as an integer; null if invalid or too large."""
    text = _strip_marker(text)
    decimal_value = f"try_cast({text} AS DECIMAL(38,19))"
    significant_digits = (
        f"length(btrim(regexp_replace({text}, '[-.]|[eE].*', ''), '0'))"
    )
    return f"""CASE
        WHEN {text} RLIKE {_INTEGER} THEN try_cast({text} AS {integer_type})
        WHEN {text} RLIKE {_ZERO} THEN 0
        WHEN abs({_text_to_double(text)}) BETWEEN 1 AND 1e19 AND {significant_digits} <= 19
            THEN IF({decimal_value} % 1 = 0, try_cast({decimal_value} AS {integer_type}), NULL)
        END"""


def to_decimal(text: str, decimal_type: str) -> str:
    """Parse a JSON number as a decimal, rounding half away from zero; null on overflow.

    The magnitude is checked as a double first, so that an extreme exponent, as in 1e-999999999,
    never reaches the arbitrary-precision cast.
    """
    text = _strip_marker(text)
    magnitude = f"abs({_text_to_double(text)})"
    return f"""CASE WHEN {magnitude} < 1e-39 THEN CAST(0 AS {decimal_type})
                    WHEN {magnitude} < 1e39 THEN try_cast({text} AS {decimal_type}) END"""
