"""Reference SQL statements for validating job output with DuckDB.

Each statement is a file in the ``sql`` folder next to its job. Statements can use macros: ``@amount(column)``
expands to a parsing expression and ``@spend_lines`` to a shared subquery. Both are expanded here, independently of
the Spark code.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

# SQL templates for parsing values. ``$`` is the column placeholder.
_VALUE_MACROS = {
    "clean": rf"""list_transform([regexp_replace($, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z', '', 'g')],
        lambda t: CASE WHEN upper(t) NOT IN ('', 'NULL', 'NONE', 'NA', 'N/A', '-') THEN t END)[1]""",
    "upper": "upper(replace(@clean($), 'ß', 'SS'))",
    "flag": """CASE WHEN @upper($) IN ('1', 'TRUE', 'SI', 'SÍ') THEN true
        WHEN @upper($) IN ('0', 'FALSE', 'NO') THEN false END""",
    "product": r"CASE WHEN regexp_full_match(@clean($), '\d{8}') THEN @clean($) END",
    "region": """coalesce(
        (SELECT map(list(nombre_original), list(nombre_estandarizado)) FROM mapeo_regiones)[@upper($)], @upper($))""",
    "body": r"""list_transform([regexp_replace(upper($), '[^0-9K]', '', 'g')],
        lambda r: CASE WHEN regexp_full_match(r, '\d+.') THEN try_cast(r[:-2] AS BIGINT) END)[1]""",
    "digit": r"""list_transform([regexp_replace(upper($), '[^0-9K]', '', 'g')],
        lambda r: CASE WHEN regexp_full_match(r, '\d*.') THEN r[-1] END)[1]""",
    "plain_body": r"CASE WHEN regexp_full_match(@clean($), '\d+') THEN try_cast(@clean($) AS BIGINT) END",
    "digit_for": """list_transform(
        [11 - list_sum(list_transform(string_split($, ''), lambda d, i: d::INT * (2 + (i - 1) % 6))) % 11],
        lambda n: CASE n WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE n::VARCHAR END)[1]""",
    "valid": "coalesce(list_transform([reverse(@body($)::VARCHAR)], lambda b: @digit_for(b))[1] = @digit($), false)",
    "date": r"""list_transform([@clean($)], lambda d: CASE
        WHEN regexp_matches(d, '^0000|[-/]0000') THEN NULL
        WHEN regexp_full_match(d, '\d{4}-\d\d?-\d\d?') THEN try_strptime(d, '%Y-%m-%d')
        WHEN regexp_full_match(d, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(\.\d{1,6})?')
            THEN try_strptime(split_part(d, '.', 1), '%Y-%m-%dT%H:%M:%S')
                + to_microseconds(try_cast(rpad(split_part(d, '.', 2), 6, '0') AS BIGINT))
        WHEN regexp_full_match(d, '\d\d?-\d\d?-\d{4}') THEN try_strptime(d, '%d-%m-%Y')
        WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{4}') THEN try_strptime(d, '%d/%m/%Y')
        WHEN regexp_full_match(d, '\d{4}/\d\d?/\d\d?') THEN try_strptime(d, '%Y/%m/%d') END)[1]""",
    "number_text": rf"""regexp_replace(
        regexp_replace(regexp_replace($, '{_WHITESPACE_PATTERN}', '', 'g'), '^[^0-9+.,-]+', ''), '\D+\z', '')""",
    "amount": r"""list_filter(list_transform([@number_text($)], lambda a: try_cast(CASE
        WHEN regexp_full_match(a, '[+-]?(\d{1,3}(\.\d{3})+,\d+|\d{1,3}(\.\d{3}){2,})')
            THEN replace(replace(a, '.', ''), ',', '.')
        WHEN regexp_full_match(a, '[+-]?(\d{1,3}(,\d{3})+\.\d+|\d{1,3}(,\d{3}){2,})') THEN replace(a, ',', '')
        WHEN regexp_full_match(a, '[+-]?\d*,\d+') THEN replace(a, ',', '.')
        WHEN regexp_full_match(a, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN a
        END AS DOUBLE)), lambda x: isfinite(x))[1]""",
    "legacy_amount": r"""list_filter(list_transform([regexp_replace($, '[^0-9.-]', '', 'g')],
        lambda a: CASE WHEN regexp_full_match(a, '-?\d*\.?\d*') THEN try_cast(a AS DOUBLE) END),
        lambda x: isfinite(x))[1]""",
    "legacy_count": r"try_cast(regexp_replace($, '\D', '', 'g') AS BIGINT)",
    "count": "try_cast(trunc(@amount($)) AS BIGINT)",
}

_MACRO_PATTERN = re.compile(r"@(\w+)(?:\(([\w.]+)\))?")


def load_statements() -> dict[str, str]:
    """Load the available reference statements, keyed by job name. They query views named after the staged tables."""
    return {
        file.stem: expand_macros(file.read_text(encoding="utf-8"))
        for file in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }


def expand_macros(sql: str) -> str:
    """Recursively expand the ``@`` macros in a SQL statement."""

    def expand_match(match: re.Match) -> str:
        name, column = match.groups()
        if column:
            return f"({expand_macros(_VALUE_MACROS[name].replace('$', column))})"
        return f"(\n{expand_macros((_PACKAGE / 'sql' / f'{name}.sql').read_text(encoding='utf-8'))})"

    return _MACRO_PATTERN.sub(expand_match, sql)
