"""Regex and glob helpers that turn user patterns into Spark (Java) regexes."""

from __future__ import annotations

import re


def java_regex(pattern: str) -> tuple[str, dict[str, int]]:
    """Rewrite a Python regex with ``(?P<name>...)`` groups for Spark.

    Java regexes spell named groups ``(?<name>...)`` and Spark's ``regexp_extract``
    takes group numbers, so the group numbers are returned alongside.
    """
    groups = dict(re.compile(pattern).groupindex)
    return pattern.replace("(?P<", "(?<"), groups


def anchored_whole(pattern: str) -> str:
    """Anchor a regex so that it must match the whole text (``\\z`` ignores a final newline)."""
    return f"^(?:{pattern})\\z"


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob into an anchored Java regex.

    ``*`` is any run of characters, ``?`` one character, ``[...]`` one character of a
    set (``[!...]`` negates it); every other character stands for itself.
    """
    out = []
    i, n = 0, len(glob)
    while i < n:
        c = glob[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = i + 1
            if j < n and glob[j] == "!":
                j += 1
            if j < n and glob[j] == "]":
                j += 1
            while j < n and glob[j] != "]":
                j += 1
            if j >= n:
                out.append(re.escape(c))
            else:
                body = glob[i + 1 : j]
                negate = body.startswith("!")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[").replace("^", "\\^")
                out.append("[" + ("^" if negate else "") + body + "]")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "\\z"
