"""Language-agnostic lexer that extracts assignments from source code and configuration files.

Supports ``name = value``, ``:=``, ``=>`` and ``+=``, typed declarations, ``name: value``, quoted
and subscripted keys, ``--flag=value``, ``<name>value</name>``, entries with a ``name`` and a
``value`` field, calls like ``set("name", value)``, directives like ``#define name value`` and
passwords in connection URLs. A value is a concatenation of string literals, indented blocks, bare
words and previously assigned names, which may also be interpolated. Fallbacks after ``or``, ``||``,
``??`` and ``?:`` are also part of the value, even when they follow a function call.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

_ASSIGNMENT_TARGET = re.compile(
    r"""
    <(?P<tag>[^\W\d][\w.-]*+)>(?=[^\s<])
    | \b (?:name|key) ["']? [ \t]*+ [:=] [ \t]*+ ["']? (?P<entry>[^\W\d][\w.-]*+) ["']? ,? \s*+
      ["']? value ["']? [ \t]*+ [:=] [ \t]*+ (?=\S)
    | \b (?:define|get|put|set) \w*+ \( \s*+ ["'] (?P<argument>[^\W\d][\w.-]*+) ["'] , \s*+
    | (?:\#define|\bENV|\bsetenv) [ \t]++ (?P<directive>[^\W\d]\w*+) [ \t]++ (?=[^\s=])
    | (?<![\w.-]) -{0,2} (?P<name>[^\W\d][\w.-]*+) ["']? \]? [ \t]*+
      (?: : [ \t]*+ (?:&?str|[sS]tring|bytes) [ \t]*+ (?==) )?
      (?P<operator> \+= | := | => | =(?!=) | :(?![:/]) ) [ \t]*+ (?=\S)
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
    [bfruBFRU]{0,2} (?:
        \"\"\" (?P<long_double>(?:[^"]|"(?!""))*+) \"\"\"
        | ''' (?P<long_single>(?:[^']|'(?!''))*+) '''
        | " (?P<double>(?:[^"\\\n]|\\.)*+) " | ' (?P<single>(?:[^'\\\n]|\\.)*+) '
        | ` (?P<backtick>[^`]*+) `
    )
    # A block ends before any line that could hold an assignment of its own.
    | [|>] [-+]? \r?\n (?P<indent>[ ]++)
      (?P<block>(?: (?:\r?\n(?P=indent))? [\w +/-]++ =*+ (?![^\r\n]) )++)
    | (?P<bare>(?: \$\{[\w.]++\} | [^\s"'`,;<>()\[\]{}] )++)
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+\s*+|\.\.?[ \t]++|\\\n\s*+|(?=[bfru]?["']))"""
)
_CONCAT_OPERATOR_IN_BRACKETS = re.compile(r"""\s*+(?:\+\s*+|(?=[bfru]?["']))""")
_FALLBACK_PREFIX = re.compile(
    r"""(?:[\w.$]++|\([^()\n]*+\)|\[[^\[\]\n]*+\]|""|'')++[ \t]*+(?:or\b|\|\||\?[?:])\s*+"""
)
_OPEN_PAREN = re.compile(r"\(\s*+")
_INTERPOLATION = re.compile(r"[$#]?\{([^\W\d][\w.]*+)\}|\$([^\W\d]\w*+)")
_URL_PASSWORD = re.compile(r"""://[^\s:/@"'`]*+:(?!\$)([^\s/@"'`{}]++)@""")
_WORD_CHARACTERS = string.ascii_letters + string.digits + "_"


class Assignment(NamedTuple):
    """An assigned name, its literal spans, and the indices of earlier assignments it references."""

    name: str
    literals: list[tuple[int, int]]
    uses: list[int]
    quoted: bool


def lex_assignments(text: str) -> list[Assignment]:
    """Return assignments in source order, then URL passwords. Names resolve to their latest value."""
    assignments, index_by_name, pos = [], {}, 0
    while target := _ASSIGNMENT_TARGET.search(text, pos):
        name = next(
            filter(None, target.group("name", "tag", "entry", "argument", "directive"))
        )
        terms, pos = _parse_value_terms(text, target.end())
        if fallbacks := _parse_fallback_terms(text, target.end()):
            # In a fallback expression, a bare word is a variable reference rather than a literal.
            terms = [
                t
                for t in terms + fallbacks
                if t["bare"] is None or t["bare"] in index_by_name
            ]
        literals = []
        references = (
            [index_by_name[name]]
            if target["operator"] == "+=" and name in index_by_name
            else []
        )
        for term in terms:
            if term["bare"] in index_by_name:
                references.append(index_by_name[term["bare"]])
                continue
            start, end = term.span(term.lastgroup)
            for placeholder in _INTERPOLATION.finditer(text, start, end):
                var_name = placeholder[1] or placeholder[2]
                # A dollar sign inside a password is a literal character, not an interpolation.
                if (
                    placeholder[1]
                    or var_name in index_by_name
                    or placeholder[0] == term[term.lastgroup]
                ):
                    references += (
                        [index_by_name[var_name]] if var_name in index_by_name else []
                    )
                    literals.append((start, placeholder.start()))
                    start = placeholder.end()
            literals.append((start, end))
        index_by_name[name] = len(assignments)
        is_quoted = any(term["bare"] is None for term in terms)
        nonempty_literals = [(start, end) for start, end in literals if start < end]
        assignments.append(Assignment(name, nonempty_literals, references, is_quoted))
    url_password_spans = (match.span(1) for match in _URL_PASSWORD.finditer(text))
    return [
        *assignments,
        *(Assignment("password", [span], [], True) for span in url_password_spans),
    ]


def _parse_fallback_terms(text: str, pos: int) -> list[re.Match]:
    """Parse the value at ``pos`` and return the terms of every alternative after the first."""
    terms = []
    while prefix := _FALLBACK_PREFIX.match(text, pos):
        terms += _parse_value_terms(text, pos := prefix.end())[0]
    return terms


def _parse_value_terms(text: str, pos: int) -> tuple[list[re.Match], int]:
    """Parse the value at ``pos`` and return its constant terms and the offset to resume lexing at."""
    open_paren = _OPEN_PAREN.match(text, pos)
    concat_pattern, pos = (
        (_CONCAT_OPERATOR_IN_BRACKETS, open_paren.end())
        if open_paren
        else (_CONCAT_OPERATOR, pos)
    )
    terms = []
    while not _ASSIGNMENT_TARGET.match(text, pos) and (term := _TERM.match(text, pos)):
        # Calls and subscripts are not constants, but a call's last identifier may start an assignment.
        if term["bare"] and text.startswith(("(", "["), term.end()):
            return terms, pos + len(term["bare"].rstrip(_WORD_CHARACTERS))
        # A string followed by a colon is the next key.
        if not term["bare"] and text.startswith(":", term.end()):
            return terms, pos
        terms.append(term)
        if not (concat_match := concat_pattern.match(text, term.end())):
            return terms, term.end()
        pos = concat_match.end()
    return terms, pos
