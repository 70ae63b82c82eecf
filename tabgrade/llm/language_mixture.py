"""Languages of a text, as a mixture.

Each language is a model of hashed byte n-grams, counted over texts whose
language is known. A word is as likely in a language as its n-grams are.
Expectation-maximisation finds the share of each language in a text's words.
The text gets its strongest languages, one after the other, for as long as the
likelihood less a penalty for each language rises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .byte_ngrams import ngram_buckets
from .word_hashes import hash_words, slices

NGRAM, BITS = 3, 15
STEPS = 6
UNKNOWN = "und"


def _word_ngrams(texts: pa.Array):
    """Words of the lower-cased texts and the bucket of the n-gram around each
    byte; words end in blanks, so n-grams also tell how words begin and end."""
    words = hash_words(pc.utf8_lower(texts.cast(pa.large_string())))
    padded = np.concatenate([[32], words.data, [32]]).astype(np.uint8)
    return words, ngram_buckets(np.where(padded < 48, 32, padded), NGRAM, BITS)


def language_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in ``lang`` of ``docs`` and the logarithm of each one's n-gram
    shares, one row per language. Only 2**BITS counts per language reach the
    driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            words, buckets = _word_ngrams(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            solid = np.zeros(len(words.data) + 1, np.int8)
            solid[words.starts] += 1
            solid[words.stops] -= 1
            inside = np.cumsum(solid[:-1]) > 0
            starts = np.append(words.starts, len(words.data))[words.bounds]
            lang = np.repeat(langs.indices.to_numpy(), np.diff(np.append(starts[:-1], len(words.data))))
            offset = len(words.data) - len(lang)  # blanks before the first word
            for i, name in enumerate(langs.dictionary.to_pylist()):
                found = np.bincount(buckets[offset:][(lang == i) & inside[offset:]], minlength=1 << BITS)
                totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])],
                                             ["lang", "bucket", "n"])

    counts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
              .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n")).collect())
    names = sorted({row[0] for row in counts})
    table = np.full((len(names), 1 << BITS), 0.1)
    for lang, bucket, n in counts:
        table[names.index(lang), bucket] += n
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixtures(likelihood: np.ndarray, text: np.ndarray, firsts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the texts' log
    likelihood under them. ``text`` and ``firsts`` tell which words are whose."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    sizes = np.diff(np.append(firsts, len(text)))[:, None]
    for step in range(STEPS + 1):
        joint = likelihood * shares[text]
        total = joint.sum(axis=1, keepdims=True)
        if step == STEPS:
            return shares, np.add.reduceat(np.log(total[:, 0]), firsts)
        shares = np.add.reduceat(joint / total, firsts, axis=0) / sizes


def _predict(texts: pa.Array, names: list[str], models: np.ndarray) -> tuple[list[str], np.ndarray, list[list[str]]]:
    labels, scores, sets = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in range(len(texts))]
    words, buckets = _word_ngrams(texts)
    if not len(words.starts) or not names:
        return labels, scores, sets
    sums = np.zeros(len(buckets) + 1)
    logs = np.empty((len(words.starts), len(names)))
    for i, model in enumerate(models):
        np.cumsum(model[buckets], dtype=np.float64, out=sums[1:])
        logs[:, i] = sums[words.stops] - sums[words.starts]
    top = logs.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(logs - top, -30))
    filled = np.flatnonzero(np.diff(words.bounds))
    firsts, sizes = words.bounds[filled], np.diff(words.bounds)[filled]
    text = np.repeat(np.arange(len(filled)), sizes)
    shares, _ = _mixtures(likelihood, text, firsts, np.ones((len(filled), len(names))))
    order = np.argsort(-shares, axis=1, kind="stable")
    best, chosen = np.full(len(filled), -np.inf), np.zeros_like(shares)
    rising = np.arange(len(filled))
    for size in range(1, len(names) + 1):
        allowed = np.zeros((len(rising), len(names)))
        np.put_along_axis(allowed, order[rising, :size], 1, axis=1)
        of_rising = np.isin(text, rising)
        ends = np.cumsum(sizes[rising])
        found, fit = _mixtures(np.maximum(likelihood[of_rising], 1e-13), np.repeat(np.arange(len(rising)), sizes[rising]), ends - sizes[rising], allowed)
        fit = fit - size * np.log(sizes[rising] + 1)
        better = fit > best[rising]
        rising, found, fit = rising[better], found[better], fit[better]
        best[rising], chosen[rising] = fit, found
        if not len(rising):
            break
    for row, share in zip(filled, chosen):
        if any(c.isalpha() for c in texts[int(row)].as_py()):
            labels[row], scores[row] = names[int(share.argmax())], min(1.0, float(share.max()))
            sets[row] = [names[i] for i in np.argsort(-share, kind="stable") if share[i] > 0]
    return labels, scores, sets


def identify_languages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id, lang_pred, score, languages``.

    ``known`` has the texts and languages (``text``, ``lang``) to learn from; rows
    without either teach nothing. ``languages`` are those found in the text, the
    largest share first; ``lang_pred`` is the first and ``score`` its share of the
    words. A text that is null or has no letter is ``und`` with score 0, and so
    is every text if nothing is known."""
    names, models = language_models(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            labels, scores, sets = _predict(batch.column("text"), names, models)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(labels, pa.string()), pa.array(scores),
                                              pa.array(sets, pa.list_(pa.string()))],
                                             ["doc_id", "lang_pred", "score", "languages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, languages array<string>")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))
