"""Translation of Perl- and Python-style regular expressions to the Java syntax that Spark uses."""

import re

# POSIX character classes mapped to their Java equivalents.
_POSIX_CLASSES = {
    "alnum": r"\p{Alnum}",
    "alpha": r"\p{Alpha}",
    "ascii": r"\p{ASCII}",
    "blank": r"\p{Blank}",
    "cntrl": r"\p{Cntrl}",
    "digit": r"\p{Digit}",
    "graph": r"\p{Graph}",
    "lower": r"\p{Lower}",
    "print": r"\p{Print}",
    "punct": r"\p{Punct}$+<=>^`|~",
    "space": r"\p{Space}",
    "upper": r"\p{Upper}",
    "word": r"\w",
    "xdigit": r"\p{XDigit}",
}

_CONSTRUCT = re.compile(
    r"""
      \\g(?:\{(?P<braced_number>\d+)\}|(?P<number>\d+))
    | (?:\(\?P=|\\k[<{']|\\g\{)(?P<reference>\w+)[)>}']
    | (?P<same>\\Q.*?(?:\\E|\Z)|\\[pPxN]\{[^}]*\}|\\.|\{\d+,?\d*\})
    | \(\?(?:P?<|')(?P<group>[^\W\d]\w*)[>']
    | (?P<comment>\(\?\#[^)]*\))
    | \[(?P<members>\^?+\]?+(?:\[:\^?\w+:\]|\\.|[^\]\\])*+)\]
    | \{,(?P<at_most>\d+)\}
    | (?P<brace>\{)
    """,
    re.VERBOSE | re.DOTALL,
)
_CHAR_CLASS_MEMBER = re.compile(
    r"\[:(?P<negated>\^?)(?P<name>\w+):\]|\\.|[\[\]&]", re.DOTALL
)


def to_java_regex(pattern: str) -> str:
    """Translate a regex to Java syntax. Invalid patterns remain invalid."""
    return _CONSTRUCT.sub(_translate_construct, pattern)


def _translate_construct(construct: re.Match) -> str:
    text = construct[construct.lastgroup]
    match construct.lastgroup:
        case "braced_number" | "number":
            return rf"(?:\{text})"
        case "reference":
            return rf"\k<{_sanitize_group_name(text)}>"
        case "group":
            return f"(?<{_sanitize_group_name(text)}>"
        case "comment":
            return ""
        case "members":
            return f"[{_CHAR_CLASS_MEMBER.sub(_translate_class_member, text)}]"
        case "at_most":
            return f"{{0,{text}}}"
        case "brace":
            return r"\{"
    return text


def _translate_class_member(member: re.Match) -> str:
    """Translate POSIX classes and escape brackets and ``&``; Java reads ``[`` as nesting and ``&&`` as intersection."""
    if member["name"]:
        return f"[{member['negated']}{_POSIX_CLASSES.get(member['name'], r'\p{}')}]"
    return member[0] if member[0].startswith("\\") else "\\" + member[0]


def _sanitize_group_name(name: str) -> str:
    """Hex-encode a group name, since Java allows only ASCII letters and digits."""
    return "g" + name.encode().hex()
