"""SQL expressions for parsing the landing folders' CSV dialect from a string column.

Fields are separated by commas and records by line feeds. A double-quoted field may contain
commas, line feeds and doubled quotes; backslash is not an escape character. Spark's CSV reader
reports neither the field count of a malformed record nor which value failed to parse, so records
are split with regexes. Possessive quantifiers ensure linear time and constant stack on any field.

All functions take and return SQL strings, which keeps plan construction fast for wide tables.
"""

from pyspark.sql.types import DataType

from chalkline.functions.text import sql_literal
from chalkline.schemas import BOOLEAN, DOUBLE, LABELS

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}")?+[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_FIELD_AND_COMMA = rf'"?((?<="){_QUOTED_BODY}(?=",)|(?<!")[^,]*+)"?,'
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_LABEL = r"""(?:'(?:[^']++|'')*+'|"[^"]*+")"""
_LABEL_LIST = rf"\A\[ *+(?:{_LABEL}(?: *+, *+{_LABEL})*+)? *+\]\z"
_CLOSED_FIELD = rf'(?:"{_QUOTED_BODY}"|(?!"))[^,\n]*+'

# Matches a newline-terminated record with no unclosed quotes. Also used with Python's ``re``.
WHOLE_RECORD = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\n"


def parse_header(content: str) -> str:
    """Parse a file's first record into trimmed, lowercase column names. An empty file yields an empty array."""
    header = fields(f"regexp_extract({content}, {sql_literal(_RECORD)}, 0)")
    column_names = f"transform({header}, name -> lower(trim(coalesce({unescape_field('name')}, ''))))"
    return f"if({content} = '', array(), {column_names})"


def extract_data_records(content: str) -> str:
    """Split file content into an array of records, excluding the header."""
    records = _regexp_extract_all_sql(content, rf"(?:\A|(?=[^\n])){_RECORD}")
    return f"slice({records}, 2, {2**30})"


def fields(record: str) -> str:
    """Split a record into fields and strip their enclosing quotes. Apply ``unescape_field`` to each element."""
    return _regexp_extract_all_sql(f"{record} || ','", _FIELD_AND_COMMA, group=1)


def unescape_field(field: str) -> str:
    """Unescape doubled quotes in an element of ``fields``. An empty field becomes null."""
    return f"""replace(nullif({field}, ''), '""', '"')"""


def parse_field(text: str, data_type: DataType) -> str:
    """Parse a field as the declared type. Invalid values become null."""
    parser = {DOUBLE: parse_double, BOOLEAN: parse_boolean, LABELS: parse_labels}.get(
        data_type
    )
    return parser(text) if parser else text


def parse_double(text: str) -> str:
    """Parse a finite decimal number. Unlike a cast, this rejects ``NaN``, ``1d``, hex digits and padding."""
    number = f"try_cast({text} AS double)"
    return f"if(abs({number}) < double('infinity') AND {text} RLIKE {sql_literal(_DECIMAL)}, {number}, NULL)"


def parse_boolean(text: str) -> str:
    """Parse ``true`` or ``false`` case-insensitively. Unlike a cast, this rejects values such as ``yes`` and ``0``."""
    return f"if({text} RLIKE {sql_literal(r'(?i)\A(?:true|false)\z')}, try_cast({text} AS boolean), NULL)"


def parse_labels(text: str) -> str:
    """A list such as ``['Private', "Children's center"]``; the inverse of ``format_labels``."""
    inner = "substr(label, 2, length(label) - 2)"
    unquoted = f"""if(startswith(label, '"'), {inner}, replace({inner}, {sql_literal("''")}, {sql_literal("'")}))"""
    labels = f"transform({_regexp_extract_all_sql(text, _LABEL)}, label -> {unquoted})"
    return f"if({text} RLIKE {sql_literal(_LABEL_LIST)}, {labels}, NULL)"


def format_labels(labels: str) -> str:
    """Serialize an array of labels. Single quotes are escaped by doubling only if a label has both quote types."""
    single = sql_literal("'")
    double = sql_literal('"')
    single_quoted = (
        f"{single} || replace(label, {single}, {single} || {single}) || {single}"
    )
    double_quoted = f"{double} || label || {double}"
    quoted = f"if(contains(label, {single}) AND NOT contains(label, {double}), {double_quoted}, {single_quoted})"
    return f"'[' || array_join(transform({labels}, label -> {quoted}), ', ') || ']'"


def _regexp_extract_all_sql(text: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract_all({text}, {sql_literal(pattern)}, {group})"
