"""Keep or reject texts by statistics, with rules learned from labelled texts.

``text_statistics`` measures whole texts. ``learn_rules`` turns labelled
statistics into a decision list by sequential covering: it grows one
conjunction of thresholds at a time towards the rejected rows, prunes it on
rows set aside, removes what it covers and goes on. The list is a plain
Spark ``CASE WHEN`` over the statistics, which a person can read and edit.

Scale: statistics are taken in Arrow batches where the text is read, without
a shuffle. Learning reads the statistics of at most ``sample`` labelled rows;
its cost doesn't depend on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm import words
from rentscope.llm.sampling import labelled_sample

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks",
)
SYMBOLS = "#*$%&|<>"
MARKS = "!?"
MEASURED_BYTES = 1 << 19
#: What rules may test, as (name, numerator, denominator, factor).
RATIOS = (
    ("word_length", "word_chars", "n_words", 1),
    ("symbols_per_100_words", "n_symbols", "n_words", 100),
    ("duplicate_lines_percent", "n_dup_lines", "n_lines", 100),
    ("repeated_words_percent", "n_repeat_words", "n_words", 100),
    ("upper_case_percent", "n_upper", "word_chars", 100),
    ("marks_per_100_words", "n_marks", "n_words", 100),
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries of ``keys`` occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = np.unique(twice)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _repeat_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the words inside 3-word windows that the row has twice."""
    total = len(hashes)
    if total < 3:
        return np.zeros(len(first) - 1, np.int64)
    row = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    again = row[2:] == row[:-2]  # windows that cross rows belong to none
    keys = words.mix(words.windows(hashes, 3) + row[: total - 2] * np.uint64(0x9E3779B97F4A7C15))
    again[again] = _repeated(keys[again])
    covered = np.zeros(total, bool)
    for k in range(3):
        covered[k : total - 2 + k] |= again
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[first])


def measure(column: pa.Array) -> pa.Array:
    """The statistics of each text, as structs; NULL counts as empty. Measures texts
    of about ``MEASURED_BYTES`` at a time, as the word arrays are many times as large."""
    _, offsets = words.buffers(column)
    found, low = [], 0
    while low < len(column) or not found:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + MEASURED_BYTES, "right")) - 1)
        found.append(_measure(column.slice(low, high - low)))
        low = high
    return pa.concat_arrays(found)


def _measure(column: pa.Array) -> pa.Array:
    data, offsets = words.buffers(column)
    hashes, first = words.split(data, offsets)
    counts = np.diff(first)
    letters = np.ones(256, np.uint8)
    letters[list(words.WHITESPACE)] = 0
    letters[0x80:0xC0] = 0  # continuation bytes belong to the character before
    lines = np.zeros((2, len(counts)), np.int64)
    for i, text in enumerate(column):
        if counts[i]:
            full = [x for x in text.as_py().split("\n") if x.strip(" \t\x0b\x0c\r")]
            lines[:, i] = len(full), len(full) - len(set(full))
    return pa.StructArray.from_arrays(
        [
            pa.array(counts, pa.int64()),
            pa.array(words.per_row(letters, data, offsets)),
            pa.array(words.per_row(words.byte_set(SYMBOLS), data, offsets)),
            pa.array(lines[1]),
            pa.array(_repeat_words(hashes, first)),
            pa.array(lines[0]),
            pa.array(words.per_row(words.byte_set(bytes(range(65, 91))), data, offsets)),
            pa.array(words.per_row(words.byte_set(MARKS), data, offsets)),
        ],
        names=list(STATISTICS),
    )


def text_statistics(text: Column) -> Column:
    """A struct of counts per text: words (runs without ASCII white space), the
    characters in them, ``SYMBOLS``, lines that repeat an earlier line, words
    inside repeated 3-word windows, lines with a word, capitals A-Z and
    ``MARKS``. NULL and empty texts count zero throughout."""
    from pyspark.sql.functions import arrow_udf

    return arrow_udf(measure, ", ".join(f"{c} long" for c in STATISTICS)).asNondeterministic()(text)


def base_failed(stats: Column) -> Column:
    """Texts under 50 words, or with more than half of their words repeated."""
    return (stats.n_words < 50) | (100 * stats.n_repeat_words > 50 * stats.n_words)


def ratio(stats: Column, name: str) -> Column:
    _, over, under, factor = next(r for r in RATIOS if r[0] == name)
    return factor * stats[over] / F.greatest(stats[under], F.lit(1))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (ratio, is_above, threshold) conditions for rejection."""

    conditions: tuple[tuple[str, bool, float], ...]

    def __str__(self) -> str:
        return " and ".join(f"{n} {'>' if above else '<='} {t:g}" for n, above, t in self.conditions)

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(values.values()))), bool)
        for name, above, threshold in self.conditions:
            out &= (values[name] > threshold) == above
        return out

    def column(self, stats: Column) -> Column:
        out = F.lit(True)
        for name, above, threshold in self.conditions:
            value = ratio(stats, name)
            out = out & (value > threshold if above else value <= threshold)
        return out


def _worth(rejects: int, keeps: int) -> float:
    return (rejects - keeps) / max(1, rejects + keeps)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the highest information gain while one helps."""
    conditions: list[tuple[str, bool, float]] = []
    inside = np.ones(len(bad), bool)
    while len(conditions) < most and (~bad[inside]).any():
        p, n = int(bad[inside].sum()), int((~bad[inside]).sum())
        best = (1e-9, None)
        for name, all_values in values.items():
            x = all_values[inside]
            for threshold in np.unique(np.quantile(x, np.linspace(0.01, 0.99, 50)).round(2)):
                above = x > threshold
                for side in (True, False):
                    hit = above == side
                    p1, n1 = int((bad[inside] & hit).sum()), int((~bad[inside] & hit).sum())
                    if p1 and (gain := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > best[0]:
                        best = (gain, (name, side, float(threshold)))
        if best[1] is None:
            break
        conditions.append(best[1])
        inside &= Rule((best[1],)).holds(values)
    return Rule(tuple(conditions))


def cover(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, conditions: int = 4) -> list[Rule]:
    """Learn rules for the ``bad`` rows. Two thirds of the rows grow a rule, the
    rest prune it. A rule stays if ``precision`` of what it rejects among the
    rows set aside is bad. Ends when no rule reaches that."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    aside = np.arange(len(bad)) % 3 == 0
    some = lambda rows: {k: v[rows] for k, v in values.items()}
    while bad[left & ~aside].any() and bad[left & aside].any():
        rule = _grow(some(left & ~aside), bad[left & ~aside], conditions)
        if not rule.conditions:
            break
        held, truth = some(left & aside), bad[left & aside]

        def score(r: Rule) -> float:
            hit = r.holds(held)
            return _worth(int((truth & hit).sum()), int((~truth & hit).sum()))

        shorter = [Rule(rule.conditions[:k]) for k in range(len(rule.conditions), 0, -1)]
        rule = max(shorter, key=score)
        hit = rule.holds(held)
        if not hit.any() or truth[hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~rule.holds(values)
    return rules


def learn_rules(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[Rule]:
    """Rules for ``documents`` (doc_id, text) from ``labels`` (doc_id, quality),
    where quality 0 marks texts to reject. Measures the texts of at most
    ``sample`` labelled ids, chosen by a hash of the id. Without both kinds of
    texts there is nothing to learn and no rule."""
    names = [r[0] for r in RATIOS]
    chosen = labelled_sample(labels, "quality", sample)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows
        .select("doc_id", "quality", text_statistics(F.col("text")).alias("stats"))
        .select("doc_id", "quality", *[ratio(F.col("stats"), n).alias(n) for n in names])
        .toPandas()
        .sort_values(["doc_id", *names])
    )
    return cover({n: rows[n].to_numpy(float) for n in names}, rows["quality"].to_numpy() == 0)


def verdict(stats: Column, rules: Sequence[Rule]) -> Column:
    """The number of the first rule, from 1, that rejects a text, else NULL."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(rule.column(stats), F.lit(k)).otherwise(out)
    return out
