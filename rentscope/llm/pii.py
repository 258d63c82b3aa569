"""Find personal data in texts by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these always count. Looser ones propose further spans, and secrets such
as access tokens. On every
span, several labelers vote yes, no or nothing: the span's shape, a checksum
or range, a gazetteer of known endings and prefixes, and the words before it.
Expectation maximisation estimates from the votes alone how reliable each
labeler is per kind, and a logistic classifier trained on the resulting
probabilities decides about the looser spans. Only DataFrame functions touch
the texts.

Scale: spans are found and judged within their row, without a shuffle. The
model is fitted on counts per combination of votes, at most ``len(KINDS) * 3
** len(LABELERS)`` rows whatever the corpus size. Patterns use possessive
loops, which neither recurse nor backtrack on long texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.columns import unused

STRICT = ("email", "ip", "card", "phone")  # kinds with a strict pattern
KINDS = (*STRICT, "secret")
LABELERS = ("shape", "validity", "gazetteer", "context")
YES, NO, SILENT = 1, 0, -1

# A match may start where the last one ended, or where no such character precedes.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_EMAIL = _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_DIGITS = r"[0-9](?:[\x20-]?[0-9]){12,}+"  # fewer are no card
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_HIDDEN_EMAIL = _LOCAL + r"\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++"
_SECRET = r"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z0-9+/_-]{20,}+={0,2}+)(?!@)"
_LOCAL_PHONE = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_VALID_IP = rf"\A{_PART}(?:\.{_PART}){{3}}\z"

#: How well-formed spans of a kind look.
SHAPES = {
    "email": r"(?i)\A[a-z0-9].*[.)\]]\x20?[a-z]{2,}\z",
    "ip": r"\A[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}\z",
    "card": r"\A(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})\z",
    "phone": r"\A(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?(?:[\x20.-][0-9]{2,4}){2,4}\z",
    "secret": r"\A(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])[^/]*)\z",
}
#: Common top-level domains, public address ranges, card issuers, and country codes or area codes, prefixes and lengths of keys.
GAZETTEER = {
    "email": r"(?i)[.)\]]\x20?(?:com|net|org|edu|gov|info|io|eu|at|be|ch|de|es|fr|it|nl|pl|uk|us)\z",
    "ip": r"\A(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"\A(?:4|5[1-5]|2[2-7]|3[47]|30[0-5]|36|38|6011|65)",
    "phone": r"\A(?:\+(?:1|3[0-469]|4[0134-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(?[2-9][0-9]{2}\)?)",
    "secret": r"\A(?:AKIA|ASIA|AIza|gh[oprsu]_|sk[_-]|xox[abp]-|eyJ|(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})\z)",
}
#: Words before a span that speak for its kind, and for none.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write to|address)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|client|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp)\b",
    "secret": r"(?i)(?:token|secret|password|passwd|credential|bearer|api.?key|access.?key|private.?key)",
}
_OTHER_NUMBER = r"(?i)\b(?:isbn|issn|invoice|order|version|article|serial|token|sku|doi)\b"
_BEFORE = 40  # characters of context
_BLOCK = 64

_SPAN = "struct<start:int,end:int,text:string,before:string>"
_PIECE = "struct<low:int,high:int,kind:int>"


def _scan(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through ``items`` from the left: ``step`` takes the place reached (0 at
    first) and an item, and gives the new place and an array of results. Returns the
    results in blocks.

    Each step of an aggregation copies what it carries. So the items are cut into
    blocks, a first pass finds the places at which these start, and a second one
    gathers results for each block alone."""
    last = lambda x: F.greatest(F.ceil(F.size(x) / _BLOCK) - 1, F.lit(0)).cast("int")
    # A lambda's argument is computed once, however often it is used.
    blocks = F.transform(F.array(items), lambda x: F.transform(
        F.sequence(F.lit(0), last(x)), lambda k: F.slice(x, k * _BLOCK + 1, F.lit(_BLOCK))))[0]

    def pass_by(done: Column, block: Column) -> Column:
        end = F.aggregate(block, done["at"], lambda at, item: step(at, item)[0])
        return F.struct(end.alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts"))

    def gather(block: Column, start: Column) -> Column:
        def merge(done: Column, item: Column) -> Column:
            at, found = step(done["at"], item)
            return F.struct(at.alias("at"), F.concat(done["found"], found).alias("found"))

        none = F.array().cast(f"array<{kind}>")
        return F.aggregate(block, F.struct(start.alias("at"), none.alias("found")), merge, lambda done: done["found"])

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.transform(F.array(blocks), lambda x: F.zip_with(
        x, F.aggregate(x, first, pass_by, lambda done: done["starts"]), gather))[0]


def _matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its place in code points and the text
    before it. The split gives the pieces between matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda piece, match: F.struct(piece.alias("piece"), match.alias("match")))

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("text"),
                                     F.right(pair["piece"], F.lit(_BEFORE)).alias("before")))

    return F.when(text.rlike(pattern), F.flatten(_scan(pairs, _SPAN, place))).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _without(spans: Column, phones: Column) -> Column:
    """``spans`` that begin outside of ``phones``. Spans hold no plus sign, with which
    a phone begins, so one that overlaps a phone begins inside it."""
    both = F.array_sort(F.concat(
        F.transform(phones, lambda s: F.struct(s["start"], s["end"], F.lit(False).alias("loose"), s.alias("span"))),
        F.transform(spans, lambda s: F.struct(s["start"], s["end"], F.lit(True).alias("loose"), s.alias("span")))))

    def keep(at: Column, s: Column) -> tuple[Column, Column]:
        free = s["loose"] & (s["start"] >= at)
        return (F.when(s["loose"], at).otherwise(s["end"]),
                F.when(free, F.array(s["span"])).otherwise(F.array().cast(f"array<{_SPAN}>")))

    return F.when((F.size(spans) > 0) & (F.size(phones) > 0), F.flatten(_scan(both, _SPAN, keep))).otherwise(spans)


def _digits(text: Column) -> Column:
    return F.translate(text, " ().+-", "")


def _is_base(kind: str, text: Column) -> Column:
    digits = _digits(text)
    return {
        "email": F.lit(True),
        "ip": text.rlike(_VALID_IP),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _votes(kind: str, span: Column) -> list[Column]:
    text, digits = span["text"], _digits(span["text"])
    vote = lambda yes: F.when(yes, YES).otherwise(NO)
    valid = {"email": ~text.contains(".."), "ip": text.rlike(_VALID_IP), "card": F.call_function("luhn_check", digits),
             "phone": F.length(digits).between(9, 13),
             "secret": text.rlike("[0-9].*[0-9].*[0-9]") & text.rlike("[A-Za-z]")}[kind]
    context = F.when(span["before"].rlike(CONTEXT[kind]), YES).when(span["before"].rlike(_OTHER_NUMBER), NO)
    return [vote(text.rlike(SHAPES[kind])), vote(valid), vote(text.rlike(GAZETTEER[kind])), context.otherwise(SILENT)]


def _judged(spans: Column, kind: str, base: bool) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.lit(base).alias("base"), F.array(*_votes(kind, s)).alias("votes")))


def candidates(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: an array of spans (kind, start, end, base,
    votes). Base spans are the matches of the strict patterns that pass their
    check. Looser ones are sought in what the base spans leave. NULL counts as
    empty, without spans."""
    temporary = {x: unused(rows, f"_{x}") for x in ("text", *STRICT, "hidden", "local", "secret")}
    column = {x: F.col(c) for x, c in temporary.items()}
    whole = column["text"]
    out = rows.withColumn(temporary["text"], F.coalesce(F.col(text), F.lit("")))
    patterns = dict(zip(STRICT, (_EMAIL, _IP, _DIGITS, _PHONE), strict=True))
    out = out.withColumns({temporary[k]: _matches(whole, p) for k, p in patterns.items()})
    base = {k: F.filter(column[k], lambda s: _is_base(k, s["text"])) for k in STRICT}
    # Digit runs that are no valid card, but have a card's length.
    cards = F.filter(column["card"], lambda s: (F.length(_digits(s["text"])) <= 19) & ~_is_base("card", s["text"]))
    out = out.withColumns({
        temporary["hidden"]: F.when(whole.contains("at]") | whole.contains("at)"), _matches(whole, _HIDDEN_EMAIL)),
        temporary["local"]: _matches(whole, _LOCAL_PHONE),
        temporary["secret"]: F.filter(_matches(whole, _SECRET), lambda s: s["text"].rlike("[0-9]") & s["text"].rlike("[A-Za-z]")),
    })
    loose = {"email": F.coalesce(column["hidden"], F.array().cast(f"array<{_SPAN}>")),
             "card": _without(cards, column["phone"]), "phone": _without(column["local"], column["phone"]),
             "secret": column["secret"]}
    return out.withColumn(name, F.concat(
        *[_judged(base[k], k, True) for k in STRICT], *[_judged(v, k, False) for k, v in loose.items()]
    )).drop(*temporary.values())


@dataclass(frozen=True)
class Model:
    """Log-odds that a span is personal data: a start per kind, and what a yes
    adds per kind and labeler (a no takes the same away)."""

    start: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]

    def accepts(self, span: Column) -> Column:
        odds = F.lit(0.0)
        for kind, (start, weights) in enumerate(zip(self.start, self.weights, strict=True)):
            total = F.lit(start)
            for k, w in enumerate(weights):
                vote = span["votes"][k]
                total = total + F.when(vote == YES, w).when(vote == NO, -w).otherwise(0.0)
            odds = F.when(span["kind"] == kind, total).otherwise(odds)
        return odds > 0


Pattern = tuple[tuple[int, ...], int]  # votes, and how many spans have them


def estimate(patterns: Sequence[Pattern], rounds: int = 50) -> list[float]:
    """The probability that the spans of each pattern are real, by expectation
    maximisation over how often each labeler is right about real and other
    spans. Starts from the share of yes votes; each labeler is assumed to have
    been right four times in five before."""
    belief = [sum(v == YES for v in votes) / max(1, sum(v != SILENT for v in votes)) for votes, _ in patterns]
    for _ in range(rounds):
        real = sum(b * n for b, (_, n) in zip(belief, patterns, strict=True))
        total = sum(n for _, n in patterns)
        prior = (real + 1) / (total + 2)
        says_yes = []
        for k in range(len(LABELERS)):
            yes, seen = [1.0, 4.0], [5.0, 5.0]  # for other and for real spans
            for b, (votes, n) in zip(belief, patterns, strict=True):
                if votes[k] != SILENT:
                    for z, share in enumerate((1 - b, b)):
                        seen[z] += share * n
                        yes[z] += share * n * (votes[k] == YES)
            says_yes.append([y / s for y, s in zip(yes, seen, strict=True)])
        belief = []
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for k, v in enumerate(votes):
                if v != SILENT:
                    other, own = says_yes[k] if v == YES else (1 - says_yes[k][0], 1 - says_yes[k][1])
                    odds += math.log(own / other)
            belief.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return belief


def train(patterns: Sequence[Pattern], belief: Sequence[float], rounds: int = 300) -> tuple[float, tuple[float, ...]]:
    """A logistic classifier of vote patterns, fitted to their probabilities by
    gradient descent with a little shrinkage."""
    start, weights = 0.0, [0.0] * len(LABELERS)
    total = sum(n for _, n in patterns)
    inputs = [[{YES: 1.0, NO: -1.0, SILENT: 0.0}[v] for v in votes] for votes, _ in patterns]
    for _ in range(rounds if total else 0):
        slope, slopes = 0.0, [0.01 * w for w in weights]
        for x, b, (_, n) in zip(inputs, belief, patterns, strict=True):
            odds = start + sum(w * v for w, v in zip(weights, x, strict=True))
            error = (1 / (1 + math.exp(-odds)) - b) * n / total
            slope += error
            slopes = [s + error * v for s, v in zip(slopes, x, strict=True)]
        start -= slope
        weights = [w - s for w, s in zip(weights, slopes, strict=True)]
    return start, tuple(weights)


def fit(rows: DataFrame, spans: str) -> Model:
    """Learn the model from the ``candidates`` of all rows, through the number of
    spans per kind and combination of votes."""
    counts = (
        rows.select(F.explode(spans).alias("s")).groupBy("s.kind", "s.votes").count().orderBy("kind", "votes").collect()
    )
    parts = []
    for kind in range(len(KINDS)):
        patterns = [(tuple(r.votes), r["count"]) for r in counts if r.kind == kind]
        parts.append(train(patterns, estimate(patterns)))
    return Model(tuple(p[0] for p in parts), tuple(p[1] for p in parts))


def accepted(spans: Column, model: Model) -> Column:
    """The base spans and those that the model accepts."""
    return F.filter(spans, lambda s: s["base"] | model.accepts(s))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined with commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets, such as
    ``[EMAIL]``. Spans that overlap give one mark, that of the first."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS], F.lit(""))
    end = F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit(len(KINDS)).alias("kind"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        """The text between the last span and this one, and this one's mark."""
        piece = F.array(F.struct(at.alias("low"), s["start"].alias("high"), s["kind"].alias("kind")))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, piece).otherwise(F.array().cast(f"array<{_PIECE}>"))

    # A place in a text is found by counting from its start, so each block of pieces
    # is cut from the text first, and the pieces from the block.
    blocks = F.transform(
        F.filter(_scan(F.concat(ordered, F.array(end)), _PIECE, step), lambda b: F.size(b) > 0),
        lambda b: F.struct(b.alias("pieces"), b[0]["low"].alias("low"), text.substr(
            b[0]["low"] + 1, F.element_at(b, -1)["high"] - b[0]["low"]).alias("text")))
    written = F.transform(blocks, lambda b: F.array_join(F.transform(b["pieces"], lambda p: F.concat(
        b["text"].substr(p["low"] - b["low"] + 1, p["high"] - p["low"]), names[p["kind"]])), ""))
    return F.when(F.size(spans) > 0, F.array_join(written, "")).otherwise(text)
