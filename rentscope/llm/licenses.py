"""Find licence notices in texts and read SPDX licence expressions.

An Aho-Corasick automaton finds every notice phrase in one pass over a text's
words. Where it meets an identifier tag, the expression that follows is
turned into postfix order with the shunting-yard method and evaluated:
``or`` leaves the choice to the reader, so its least restrictive side counts;
``and`` binds to both sides; ``with`` adds an exception to a licence.

Scale: texts are handled on their own in Arrow batches, without a shuffle; a
task holds one batch.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import Column

#: Phrases that name a licence wherever their words stand together.
NAMED = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Further notices.
NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "creative commons": "cc",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: Families of SPDX identifiers and how much each restricts reuse, from 0 to 3.
FAMILIES = {
    "cc0": 0, "unlicense": 0, "0bsd": 0,
    "mit": 1, "apache": 1, "bsd": 1, "isc": 1, "cc-by": 1,
    "mpl": 2, "epl": 2, "lgpl": 2, "cc-by-sa": 2,
    "gpl": 3, "agpl": 3, "cc-by-nc": 3, "cc-by-nd": 3, "reserved": 3,
}
#: How strongly one finding of a kind shows that a text states its licence.
EVIDENCE = {"tag": 0.95, "named": 0.7, "notice": 0.5}

_TAG_LINE = re.compile(r"(?i)spdx[^a-z0-9\n]+license[^a-z0-9\n]+identifier[^a-z0-9(\n]*([^\n]*)")
_TOKEN = re.compile(r"[A-Za-z0-9.+:-]+|[()]")
_PRIORITY = {"or": 1, "and": 2, "with": 3}
#: Everything but digits, lower-case letters and non-ASCII bytes becomes a space.
_WORDS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def to_postfix(expression: str) -> list[str] | None:
    """Shunting-yard: the identifiers and operators of a licence expression in
    postfix order, or None if it isn't one. Text after a complete expression,
    such as the end of a comment, is left out."""
    out: list[str] = []
    waiting: list[str] = []
    operand = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand:
            if word == "(":
                waiting.append(word)
            elif word in _PRIORITY or word == ")":
                return None
            else:
                out.append(token)
                operand = False
        elif word == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif word in _PRIORITY:
            while waiting and waiting[-1] != "(" and _PRIORITY[waiting[-1]] >= _PRIORITY[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand = True
        else:
            break
    if operand or "(" in waiting:
        return None
    return out + waiting[::-1]


def family(identifier: str) -> str:
    """``GPL-2.0-only`` is ``gpl``; an unknown identifier is itself."""
    name = identifier.lower().rstrip("+")
    return max((f for f in FAMILIES if name == f or name.startswith(f + "-")), key=len, default=name)


def evaluate(expression: str) -> tuple[set[str], int] | None:
    """(licences that bind a user, the strictest one's level) of a licence
    expression; None if it isn't one. Unknown licences count as strict. An
    exception lowers its licence by one level."""
    stack: list[tuple[set[str], int]] = []
    for token in to_postfix(expression) or ():
        word = token.lower()
        if word not in _PRIORITY:
            stack.append(({family(token)}, FAMILIES.get(family(token), 3)))
            continue
        right, left = stack.pop(), stack.pop()
        if word == "or":
            stack.append(min(left, right, key=lambda x: x[1]))
        elif word == "and":
            stack.append((left[0] | right[0], max(left[1], right[1])))
        else:
            stack.append((left[0], max(0, left[1] - 1)))
    return stack[0] if stack else None


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, phrases in (("named", NAMED), ("notice", NOTICES), ("tag", {TAG: ""})):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, len(phrase) + 1))
    found.make_automaton()
    return found


def scan_text(text: str | None) -> dict:
    """What one text says about its licence; NULL reads as empty."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
    # One character per byte, and one space around every word.
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    named: list[str] = []
    notices: dict[int, str] = {}
    starts: list[int] = []
    at = spaces = 0
    for end, (kind, label, length) in _automaton().iter(line):
        if kind == "named":
            start = end - length
            # Matches arrive by their end, so a long phrase may start earlier.
            spaces += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            starts.append(spaces)
            named.append(label)
        elif kind == "notice":
            notices[end - length] = label  # of notices that start together, the longest comes last
    labels = {*named, *notices.values()}
    seen = {(kind, x): EVIDENCE[kind] for kind, found in (("named", named), ("notice", notices.values())) for x in found}
    if f" {TAG} " in line:
        for expression in _TAG_LINE.findall(text):
            if result := evaluate(expression):
                labels |= result[0]
                seen["tag", expression] = EVIDENCE["tag"]
    doubt = 1.0
    for weight in seen.values():
        doubt *= 1 - weight
    return {
        "n_words": len(words),
        "n_base": len(named),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(set(named))),
        "labels": ",".join(sorted(labels)),
        "score": 1 - doubt,
    }


FIELDS = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def scan(text: Column) -> Column:
    """A struct per text: its words (n_words), the places of ``NAMED`` phrases
    (n_base, first_word, last_word, base_labels), all licence labels (labels)
    and how surely the text states a licence (score, 0 to 1). Words are runs of
    ASCII letters, digits and other alphabets' characters, counted from 0.
    NULL and empty texts have no words, no labels and score 0."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
               "score double")
    def run(column: pa.Array) -> pa.Array:
        return pa.array((scan_text(t.as_py()) for t in column), FIELDS)

    return run(text)
