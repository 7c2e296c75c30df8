"""Python-regex character classes expressed for Java's regex engine.

The matching rules are written in Python's ``re`` dialect, where ``\\w``,
``\\d``, ``\\s`` and ``\\b`` follow Unicode.  Spark evaluates patterns with
``java.util.regex``, whose shorthands are ASCII-only by default and whose
Unicode mode treats combining marks as word characters.  ``to_java`` rewrites
the four shorthands as explicit Unicode classes so both engines agree:

* ``\\w`` is a letter, a number or underscore: ``[\\p{L}\\p{N}_]``
* ``\\d`` is a decimal digit: ``\\p{Nd}``
* ``\\s`` is any character Python's ``str.isspace`` accepts (listed below)
* ``\\b`` is the boundary between a word character and anything else,
  written with lookarounds on the word class.

All other syntax the rules use (groups, alternation, quantifiers, classes,
lookahead) means the same in both engines.
"""

from __future__ import annotations

# ASCII ranges first: they decide most characters before the property tests run.
WORD_CHARS = r"A-Za-z0-9_\p{L}\p{N}"
# Java's own \w is ASCII only and decides most characters by one look-up, not one per range.
WORD = r"[\w\p{L}\p{N}]"
NOT_WORD = f"[^{WORD_CHARS}]"
DIGIT = r"\p{Nd}"

# Every code point Python's str.isspace() accepts: tab to carriage return,
# the four information separators U+001C-U+001F, space, next line, no-break
# space, ogham space, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
SPACE_CHARS = (r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
               r"\u2028\u2029\u202F\u205F\u3000")
SPACE = f"[{SPACE_CHARS}]"
# The same characters as a plain string, for character-set trimming.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")
# Visible ASCII first, so that most characters aren't compared with every range of spaces.
NOT_SPACE = f"[!-~[^{SPACE_CHARS}]]"

BOUNDARY = f"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"
# A boundary next to an element that always matches a word character only
# needs to look at the other side.
START_OF_WORD = f"(?<!{WORD})"
END_OF_WORD = f"(?!{WORD})"

_WORDY = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")


def _atom_end(pattern: str, i: int) -> tuple[int, bool]:
    """End of the atom starting at ``i`` and whether it always matches one word character."""
    ch = pattern[i]
    if ch == "\\":
        return i + 2, pattern[i + 1] in "wd"
    if ch == "[":
        j = i + 1
        wordy = pattern[j:j + 1] != "^"
        if pattern[j:j + 1] in ("^", "]"):
            j += 1
        while pattern[j] != "]":
            if pattern[j] == "\\":
                wordy = wordy and pattern[j + 1] in "wd"
                j += 2
            else:
                wordy = wordy and (pattern[j] in _WORDY or (pattern[j] == "-" and pattern[j - 1] != "["))
                j += 1
        return j + 1, wordy
    return i + 1, ch in _WORDY


def _quantifier_end(pattern: str, i: int) -> tuple[int, bool]:
    """End of a quantifier at ``i`` (if any) and whether it requires at least one match."""
    if i < len(pattern) and pattern[i] in "?*+{":
        if pattern[i] == "{":
            close = pattern.index("}", i)
            required = not pattern[i + 1:close].startswith("0")
            i = close + 1
        else:
            required = pattern[i] == "+"
            i += 1
        if i < len(pattern) and pattern[i] in "?+":
            i += 1
        return i, required
    return i, True


def _group_span(pattern: str, i: int) -> tuple[int, list[str] | None]:
    """End of the group opening at ``i`` and its top-level alternatives
    (None for lookaround groups, which consume nothing)."""
    depth, j, in_class, cut = 0, i, False, [i + 1]
    while True:
        ch = pattern[j]
        if ch == "\\":
            j += 2
            continue
        if in_class:
            in_class = ch != "]"
        elif ch == "[":
            in_class = True
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth == 0:
                break
        elif ch == "|" and depth == 1:
            cut.append(j + 1)
        j += 1
    body_start = i + 1
    if pattern.startswith("?", body_start):
        if not pattern.startswith("?:", body_start):
            return j + 1, None
        cut[0] = body_start + 2
    alts = [pattern[a:b - 1] for a, b in zip(cut, cut[1:] + [j + 1])]
    return j + 1, alts


def _starts_wordy(alt: str) -> bool:
    if not alt or alt[0] in "()|^$.":
        return False
    end, wordy = _atom_end(alt, 0)
    return wordy and _quantifier_end(alt, end)[1]


def _ends_wordy(alt: str) -> bool:
    i, last = 0, False
    while i < len(alt):
        if alt[i] == "(":
            i, _ = _group_span(alt, i)
            i, _ = _quantifier_end(alt, i)
            last = False
            continue
        if alt[i] in "|^$.":
            return False
        end, wordy = _atom_end(alt, i)
        i, required = _quantifier_end(alt, end)
        last = wordy and required
    return last


def _boundaries(pattern: str) -> dict[int, str]:
    """For each ``\\b`` outside groups and classes, the cheapest equivalent assertion.

    Next to an atom that always consumes a word character (a word-character
    literal, ``\\w``, ``\\d`` or a class of those, not optional, or a group
    whose every alternative starts or ends that way) a boundary only has to
    check the other side.  Anything else keeps the full test.
    """
    out: dict[int, str] = {}
    i, prev_wordy = 0, False
    while i < len(pattern):
        ch = pattern[i]
        if pattern.startswith("\\b", i):
            next_wordy = False
            j = i + 2
            if j < len(pattern) and pattern[j] == "(":
                end, alts = _group_span(pattern, j)
                next_wordy = (alts is not None and all(_starts_wordy(a) for a in alts)
                              and _quantifier_end(pattern, end)[1])
            elif j < len(pattern) and pattern[j] not in ")|^$.":
                end, wordy = _atom_end(pattern, j)
                next_wordy = wordy and _quantifier_end(pattern, end)[1]
            out[i] = START_OF_WORD if next_wordy else END_OF_WORD if prev_wordy else BOUNDARY
            prev_wordy = False
            i += 2
        elif ch == "(":
            end, alts = _group_span(pattern, i)
            end, required = _quantifier_end(pattern, end)
            prev_wordy = alts is not None and required and all(_ends_wordy(a) for a in alts)
            i = end
        elif ch in "|^$.)":
            prev_wordy = False
            i += 1
        else:
            end, wordy = _atom_end(pattern, i)
            end, required = _quantifier_end(pattern, end)
            prev_wordy = wordy and required
            i = end
    return out


def to_java(pattern: str, ignore_case: bool = False) -> str:
    """Rewrite a Python ``re`` pattern for ``java.util.regex`` with the same meaning."""
    out: list[str] = []
    in_class = False
    bounds = _boundaries(pattern)
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "w":
                out.append(WORD_CHARS if in_class else WORD)
            elif nxt == "d":
                out.append(DIGIT)
            elif nxt == "s":
                out.append(SPACE_CHARS if in_class else SPACE)
            elif nxt == "b" and not in_class:
                out.append(bounds.get(i, BOUNDARY))
            else:
                out.append(pattern[i:i + 2])
            i += 2
            continue
        if pattern.startswith(r"[\w]", i) and not in_class:
            out.append(WORD)
            i += 4
            continue
        if ch == "[" and not in_class:
            in_class = True
            out.append(ch)
            # A ']' right after '[' or '[^' is a literal member.
            if pattern[i + 1:i + 2] == "^":
                out.append("^")
                i += 1
            if pattern[i + 1:i + 2] == "]":
                out.append(r"\]")
                i += 1
        elif ch == "]" and in_class:
            in_class = False
            out.append(ch)
        else:
            out.append(ch)
        i += 1
    body = "".join(out)
    return ("(?iu)" + body) if ignore_case else body


def literal_text_pattern(text: str) -> str:
    """Java pattern matching ``text`` literally: ASCII punctuation and spaces are escaped."""
    return "".join("\\" + c if not (c.isalnum() or c == "_" or ord(c) > 127) else c
                   for c in text)


def literal_word_pattern(text: str) -> str:
    """Java pattern matching ``text`` literally between Python word boundaries."""
    escaped = literal_text_pattern(text)

    def is_word(c: str) -> bool:
        return c.isalnum() or c == "_"

    head = START_OF_WORD if is_word(text[0]) else BOUNDARY
    tail = END_OF_WORD if is_word(text[-1]) else BOUNDARY
    return head + escaped + tail
