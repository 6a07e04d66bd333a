"""Toxicity by compression distance.

One zstandard dictionary comes from toxic text and one from ordinary text.
Every text is cut into windows of ``WINDOW`` words, and each window is
compressed with both: toxic wording makes it shorter under the toxic
dictionary.  The largest savings decide, against a threshold calibrated on
labelled texts that the dictionaries have not seen.

Both classes share most of their wording, which would drown the difference, so
a dictionary holds only the beginnings of words that one class uses far more
often than the other.  Its content is chosen here and not by zstandard's own
trainer, which cuts words in the middle.  Matches under ``SHORTEST`` bytes are
switched off; with a gap before every word, a match needs a word's first five
bytes.  Each window starts with an opening that both dictionaries hold, as
the first match in a window costs more than the others.  Windows are short,
so that one toxic word is a clear saving, and the compressor looks for
matches at every byte.

Near copies in the sample would make their subject look like a mark of their
class, so only texts that share no sampled run of words are learnt from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from ledgerflow.llm.documents import labelled_sample, map_texts
from ledgerflow.llm.word_hashing import constants, minimum_hashes, shingle_hashes, word_hashes

WINDOW = 8
GAP = b"\n"
SHORTEST = 6
OPENING = bytes(range(128, 144))
#: A dictionary's largest size.
DICTIONARY_BYTES = 65_536
#: A beginning is distinctive if its share of one class's texts is several times
#: that of the other, taken as if ``UNSEEN`` more texts there had it, and if it
#: occurs in at least ``TEXTS`` texts.  Wording of a language that few texts are in
#: has a small share of either class, so how many times is tried out.
RATIOS, UNSEEN, TEXTS = (8, 6, 5, 4, 3), 6, 5
#: Looser limits flag more ordinary texts, so they must be that much more accurate.
WORTH = 0.01
#: At most so many labelled documents of each class are used.
PER_CLASS = 4_000
LARGEST = 3
_SAMPLED = constants(8, 9)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    threshold: float


def _beginning(word: bytes) -> bytes:
    return (word + GAP)[:SHORTEST - len(GAP)]


def _beginnings(texts: list[bytes]) -> Counter:
    """In how many texts words begin in each way."""
    found: Counter = Counter()
    for text in texts:
        found.update({_beginning(word) for word in set(text.lower().split())})
    return found


def train_dictionary(own: Counter, texts: int, other: Counter, others: int, ratio: float) -> bytes:
    """The distinctive beginnings of one class's words, the most frequent
    ones last, where they cost least to refer to."""
    starts = [start for start, count in sorted(own.items(), key=lambda item: (item[1], item[0]))
              if count >= TEXTS and count * others >= ratio * (other[start] + UNSEEN) * texts]
    return (GAP + GAP.join(starts) + GAP + OPENING)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = zstandard.ZstdCompressionParameters.from_level(
        1, strategy=zstandard.STRATEGY_GREEDY, min_match=SHORTEST, search_log=4,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=options)


def savings(toxic: bytes, ordinary: bytes):
    """The function that gives a text's mean of the ``LARGEST`` savings, in
    bytes, of its windows under the toxic dictionary."""
    short, plain = _compressor(toxic), _compressor(ordinary)

    def of(text: bytes) -> float:
        words = text.lower().split()
        largest = [0] * LARGEST
        for at in range(0, len(words), WINDOW):
            window = OPENING + GAP + GAP.join(words[at:at + WINDOW]) + GAP
            saved = len(plain.compress(window)) - len(short.compress(window))
            if saved > largest[0]:
                largest[0] = saved
                largest.sort()
        return sum(largest) / LARGEST
    return of


def calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The best mean accuracy of both classes, and the threshold that gives it."""
    limits = np.unique(values)
    if not len(limits) or labels.all() or not labels.any():
        return 0.0, float("inf")
    limits = np.append((limits[1:] + limits[:-1]) / 2, limits[-1] + 1)
    right = [((values[labels] >= t).mean() + (values[~labels] < t).mean()) / 2 for t in limits]
    return float(max(right)), float(limits[int(np.argmax(right))])


def distinct_texts(examples: Iterable[tuple[bytes, int]]) -> Iterator[tuple[bytes, int]]:
    """The examples that share no minimum hash of their five-word runs with an
    earlier one."""
    seen: set[tuple[int, int]] = set()
    for text, label in examples:
        lowest = minimum_hashes(shingle_hashes(word_hashes(text)), _SAMPLED)
        own = set(enumerate(lowest.tolist()))
        if not own & seen:
            yield text, label
        seen |= own


def fit(examples: Iterable[tuple[bytes, int]]) -> ToxicityModel:
    """Three of four texts train pairs of dictionaries; the fourth decides which
    pair is best, and its threshold.  Without texts of both classes nothing is toxic."""
    examples = list(distinct_texts(examples))
    learn = [e for k, e in enumerate(examples) if k % 4]
    held = [e for k, e in enumerate(examples) if not k % 4]
    toxic, ordinary = [t for t, y in learn if y], [t for t, y in learn if not y]
    t, o = _beginnings(toxic), _beginnings(ordinary)
    known = np.array([bool(y) for _, y in held])
    best = (-1.0, None)
    for ratio in RATIOS:
        own = train_dictionary(t, len(toxic), o, len(ordinary), ratio)
        other = train_dictionary(o, len(ordinary), t, len(toxic), ratio)
        of = savings(own, other)
        accuracy, threshold = calibrate(np.array([of(text) for text, _ in held]), known)
        if accuracy > best[0] + WORTH:
            best = accuracy, ToxicityModel(own, other, threshold)
    return best[1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column, label: str = "toxic",
                 per_class: int = PER_CLASS) -> ToxicityModel:
    """Trains on a bounded sample of the labelled documents that ``training``,
    a condition on ``doc_id``, allows."""
    sample = labelled_sample(docs, labels, label, training, per_class).collect()
    return fit((row.text.encode("utf-8", "replace"), row.label) for row in sorted(sample, key=lambda r: r.doc_id))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text: 0.5 or more from the
    model's threshold on.  Null and empty texts are not toxic."""
    def make():
        of = savings(model.toxic, model.ordinary)
        return lambda text: (float(1 / (1 + np.exp(-np.clip(of(text) - model.threshold, -30, 30)))),)

    return map_texts(docs, make, "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, all columns, that score under 0.5."""
    at = docs.columns.index("text")

    def ordinary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = savings(model.toxic, model.ordinary)
        for batch in batches:
            stays = [of((text.as_py() or "").encode("utf-8", "replace")) < model.threshold for text in batch.column(at)]
            yield batch.filter(pa.array(stays, pa.bool_()))

    return docs.mapInArrow(ordinary, docs.schema)
