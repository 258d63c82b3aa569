"""Count the tokens of whole texts under a unigram vocabulary.

For each word, an Aho-Corasick automaton lists every vocabulary piece in it,
and the Viterbi recursion keeps the best score up to each character together
with the number of pieces on that path, so no token list is ever built. Ties
go to the path whose last piece starts first, as in the Unigram model of the
``tokenizers`` library with a Metaspace pre-tokenizer, whose counts these are.

Scale: texts are handled on their own in Arrow batches, without a shuffle.
Words recur, so each Python worker remembers the counts of up to
``REMEMBERED`` words of at most ``SHORT`` characters; the automaton is built once
per worker.
"""

from __future__ import annotations

import math
from functools import cache

import pyarrow as pa
from pyspark.sql import Column

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # stands for a space in vocabularies
REMEMBERED, SHORT = 1_000_000, 32

Vocabulary = tuple[tuple[str, float], ...]


def read_vocabulary(path: str) -> Vocabulary:
    """The text pieces of a SentencePiece model file with their log-probabilities.
    A file of merges ranks its pieces instead of giving probabilities; then a
    piece of rank r gets -ln(r), by Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    ids = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if min(scores, default=0) < -1000:  # ranks, not log-probabilities
        scores = [-math.log(i + 1) for i in ids]
    return tuple((model.id_to_piece(i), s) for i, s in zip(ids, scores, strict=True))


class Counter:
    """Counts tokens; a character outside the vocabulary counts one token for
    each of its UTF-8 bytes."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.characters = {p for p, _ in vocabulary if len(p) == 1}
        self.unknown = min((s for _, s in vocabulary), default=0.0) - 10
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """The number of pieces on the best path through ``word``."""
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        # Matches come by their end and, at one end, by their start.
        if self.characters.issuperset(word):
            for end, (length, score) in self.pieces.iter(word):
                total = best[end + 1 - length] + score
                if total > best[end + 1]:
                    best[end + 1] = total
                    count[end + 1] = count[end + 1 - length] + 1
            return count[-1]
        matches: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.pieces.iter(word):
            matches[end].append(match)
        for end, character in enumerate(word):
            for length, score in matches[end]:
                total = best[end + 1 - length] + score
                if total > best[end + 1]:
                    best[end + 1] = total
                    count[end + 1] = count[end + 1 - length] + 1
            if character not in self.characters and best[end] + self.unknown > best[end + 1]:
                best[end + 1] = best[end] + self.unknown
                count[end + 1] = count[end] + len(character.encode("utf-8", "surrogatepass"))
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text; NULL and empty texts have none."""
        if not text:
            return 0
        known, total = self.words, 0
        for word in text.removeprefix(" ").split(" "):
            tokens = known.get(word)
            if tokens is None:
                tokens = self.count_word(SPACE + word)
                if len(word) <= SHORT:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = tokens
            total += tokens
        return total


@cache
def _counter(vocabulary: Vocabulary) -> Counter:
    return Counter(vocabulary)


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """The number of tokens (long) of each text; 0 for NULL and empty texts. The
    vocabulary travels with the tasks; its size is that of a tokenizer's file."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("long")
    def run(column: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array((counter.count(t.as_py()) for t in column), pa.int64())

    return run(text)
