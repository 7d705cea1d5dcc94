"""HTML entity decoding as a Spark SQL expression.

Spark has no built-in for this, and a Python UDF cannot run inside the higher-order functions that
clean custom fields and tags. The lookup tables come from the standard library, and the results
match `html.unescape`.
"""

import html
import json
from html.entities import html5
from itertools import groupby

from funnelhouse.functions.binding import let_sql


def _map_literal_sql(mapping: dict) -> str:
    literal = json.dumps(mapping, ensure_ascii=False).replace("'", r"\u0027")
    return f"from_json(r'{literal}', 'map<string, string>')"


# A large map is slow to search and to send to tasks, so entities are grouped by first letter and
# concatenated as ' name=text'. Space is a safe delimiter because no entity's text contains one.
_NAMED_ENTITIES_SQL = _map_literal_sql(
    {
        letter: "".join(f" {name}={html5[name]}" for name in names)
        for letter, names in groupby(sorted(html5), key=lambda name: name[0])
    }
)
_LEGACY_ENTITY_PATTERN = "|".join(
    sorted((n for n in html5 if n[-1] != ";"), key=len, reverse=True)
)

# Control codes and noncharacters, whose numeric entities may be remapped or dropped when decoded.
_RESERVED_CODE_POINTS = [
    *range(0x20),
    *range(0x7F, 0xA0),
    *range(0xFDD0, 0xFDF0),
    *(plane * 0x10000 + offset for plane in range(17) for offset in (0xFFFE, 0xFFFF)),
]
_RESERVED_REPLACEMENTS_SQL = _map_literal_sql(
    {code: html.unescape(f"&#{code};") for code in _RESERVED_CODE_POINTS}
)
_NUMERIC_ENTITY_PATTERN = "^&#(?:[0-9]+|[xX][0-9a-fA-F]+);?"

# Eight decimal or seven hexadecimal digits already exceed the Unicode range; more would overflow.
_CODE_POINT_SQL = """int(coalesce(
    conv(regexp_extract(piece, '^&#[xX]0*([0-9a-fA-F]{1,7})'), 16, 10),
    regexp_extract(piece, '^&#0*([0-9]{1,8})')
))"""
# The UTF-32 decoder strips a leading byte order mark, so prepend one to preserve a literal U+FEFF.
_CHARACTER_SQL = f"""coalesce(
    if(code > {0x10FFFF} OR (code >= {0xD800} AND code <= {0xDFFF}), '\\uFFFD', NULL),
    try_element_at({_RESERVED_REPLACEMENTS_SQL}, string(code)),
    decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32')
)"""
_DECODE_NUMERIC_SQL = f"concat({let_sql('code', _CODE_POINT_SQL, _CHARACTER_SQL)}, regexp_replace(piece, '{_NUMERIC_ENTITY_PATTERN}', ''))"
# Try the full name with its semicolon first, then the longest legacy prefix, which needs none.
_DECODE_NAMED_SQL = f"""aggregate(
    concat(
        regexp_extract_all(piece, '^&([A-Za-z0-9]+;)'),
        regexp_extract_all(piece, '^&({_LEGACY_ENTITY_PATTERN})')
    ),
    string(NULL),
    (decoded, name) -> coalesce(decoded, concat(
        get(regexp_extract_all({_NAMED_ENTITIES_SQL}[substr(name, 1, 1)], concat(' ', name, '=([^ ]+)')), 0),
        substr(piece, length(name) + 2)
    )),
    decoded -> coalesce(decoded, piece)
)"""


def decode_entities_sql(var_name: str) -> str:
    """Build SQL that decodes a variable's HTML5 entities once, leaving unknown names unchanged."""
    decode_sql = f"if(piece RLIKE '{_NUMERIC_ENTITY_PATTERN}', {_DECODE_NUMERIC_SQL}, {_DECODE_NAMED_SQL})"
    segments_sql = f"transform(split({var_name}, '(?=&)'), piece -> {decode_sql})"
    return f"if(contains({var_name}, '&'), array_join({segments_sql}, ''), {var_name})"
