"""Token counts of texts under a unigram model, one pass for all words together.

Distinct words are visited in order, which is a walk through their trie. For
every prefix the walk keeps the best score of a split into vocabulary pieces
and how many pieces that split has; the next word starts from the prefix that
it shares with the last one. A text's count is the sum over its words.

Odd input: a null or empty text has no tokens; a null id is kept; rows that
repeat are counted each; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: Marks a word's start in the vocabulary.
WORD_START = "▁"
#: A worker forgets its words when it holds so many.
KNOWN_WORDS = 1_000_000
#: Texts that are split at a time.
TEXTS = 256


def rank_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary file, by Zipf's law from its rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 2.7) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 2.7) - total for rank, piece in enumerate(pieces)}


class UnigramCounter:
    """Counts the pieces of the best split of words; a character without a piece counts its UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.byte = min(scores.values(), default=0.0) - 1
        self.known: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Find the counts of new words."""
        scores, longest = self.scores, self.longest
        last, best, pieces = "", [0.0], [0]  # score and pieces of each prefix of the last word
        for word in sorted(words):
            marked, shared = WORD_START + word, 0
            while shared < len(last) and shared < len(marked) and last[shared] == marked[shared]:
                shared += 1
            del best[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                top, count = best[end - 1] + size * self.byte, pieces[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(marked[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, pieces[start] + 1
                best.append(top)
                pieces.append(count)
            last = marked
            self.known[word] = pieces[-1]

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [text.split() for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(set().union(*split) - self.known.keys())
        return [(len(words), sum(map(self.known.__getitem__, words))) for words in split]


@cache
def counter(path: str) -> UnigramCounter:
    """The counter of a vocabulary file, made once in each worker."""
    return UnigramCounter(rank_scores(path))


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every row of ``documents`` (doc_id, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                found = counter(vocabulary).count([text or "" for text in part.column(1).to_pylist()])
                yield pa.record_batch([part.column(0), *(pa.array(x, pa.int64()) for x in zip(*found))], ["doc_id", "n_words", "n_tokens"])

    return (documents.select(documents["doc_id"].cast("bigint"), "text")
            .mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint"))
