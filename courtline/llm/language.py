"""Tell the language of texts word by word with a conditional random field.

Words get labels from their affixes, inner letter n-grams and themselves (the lexicon), and from
learned transitions between neighbours, so a text that switches languages keeps its switches.  A
text's language is the one with the largest expected share of its words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.crf import LinearChain, Sparse, fit
from courtline.llm.text import STEP, Words, add_columns, find_words, mix, space_separated

#: Hashed features: a fixed table, whatever the corpus holds.
WIDTH = 1 << 16
UNKNOWN = "und"


def word_features(words: Words) -> tuple[Sparse, np.ndarray]:
    """Features of the distinct words, and the distinct word at each position."""
    name, first, item = np.unique(words.hash, return_index=True, return_inverse=True)
    start, size = words.start[first], words.end[first] - words.start[first]
    # Each distinct word once, with a blank before and behind it; n-grams with a blank are affixes.
    begin = np.concatenate([[0], np.cumsum(size + 1)])
    letters = np.full(begin[-1] + 1, 0x20, np.uint8)
    owner = np.repeat(np.arange(len(name)), size)
    inner = np.arange(len(owner)) + owner + 1
    letters[inner] = words.data[np.repeat(start - (begin[:-1] - np.arange(len(name))), size) + np.arange(len(owner))]
    blank = letters == 0x20
    rows, columns = [np.arange(len(name))], [name % np.uint64(WIDTH)]
    for n in (2, 3):
        last = len(letters) - n + 1
        if last < 1:
            continue
        hashed = np.full(last, n, np.uint64)
        crosses = np.zeros(last, bool)
        for i in range(n):
            hashed = hashed * np.uint64(STEP) + letters[i : i + last]
            if 0 < i < n - 1:
                crosses |= blank[i : i + last]
        at = np.flatnonzero(~crosses & ~(blank[:last] & blank[n - 1 :]))
        rows.append(np.searchsorted(begin, at, "right") - 1)
        columns.append(mix(hashed[at]) % np.uint64(WIDTH))
    return Sparse(np.concatenate(rows), np.concatenate(columns).astype(np.int64), len(name), WIDTH), item


def line_limits(words: Words) -> np.ndarray:
    """Where the lines of all texts begin, in words; a line is a sequence."""
    line = np.cumsum(words.data == 0x0A)[words.start] + words.text
    return np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1], [True]])) if len(line) else np.zeros(1, np.int64)


def fit_languages(texts: list[str], languages: list[str], segments: int = 8000, seed: int = 0) -> tuple[LinearChain, list[str]]:
    """Learn from whole texts in one language each.

    Training sequences join one to three stretches of random texts, so that switches are seen.
    """
    names = sorted(set(languages))
    words = find_words(pa.array(texts, pa.large_string()), space_separated())
    features, item = word_features(words)
    first = words.offsets()
    usable = np.flatnonzero(np.diff(first))
    draw = np.random.default_rng(seed)
    label = np.array([names.index(x) for x in languages])
    of = [usable[label[usable] == k] for k in range(len(names))]
    at, labels, cuts = [], [], [0]
    for i in range(segments):
        among = of[draw.integers(len(names))]
        if not len(among):
            continue
        text = among[draw.integers(len(among))]
        size = min(int(draw.integers(4, 25)), first[text + 1] - first[text])
        begin = draw.integers(first[text], first[text + 1] - size + 1)
        at.append(np.arange(begin, begin + size))
        labels.append(np.full(size, label[text]))
        if len(cuts) > 1 and draw.random() < 0.4:  # go on in the same sequence
            cuts[-1] += size
        else:
            cuts.append(cuts[-1] + size)
    used, item = np.unique(item[np.concatenate(at)], return_inverse=True)
    return fit(features.only(used), item, np.concatenate(labels), np.array(cuts), len(names)), names


def language_labeller(model: LinearChain, names: list[str]) -> Callable[[pa.Array], list[pa.Array]]:
    def label(column: pa.Array) -> list[pa.Array]:
        words = find_words(column, space_separated())
        features, item = word_features(words)
        letter = np.zeros(256, bool)
        letter[0x61:0x7B] = letter[0x80:] = True
        spelled = np.concatenate([[0], np.cumsum(letter[words.data])])
        counts = (spelled[words.end] > spelled[words.start]).astype(float)
        found, _ = model.marginals(features.dot(model.emission)[item], line_limits(words))
        share = np.stack([np.bincount(words.text, found[:, k] * counts, len(column)) for k in range(len(names))], 1)
        total = share.sum(1)
        known = total > 0
        ascii_letters = np.concatenate([[0], np.cumsum((words.data >= 0x61) & (words.data <= 0x7A))])
        for i in np.flatnonzero(known & (ascii_letters[words.bounds[1:]] == ascii_letters[words.bounds[:-1]])):
            known[i] = any(map(str.isalpha, column[int(i)].as_py()))
        share = share / np.maximum(total, 1e-300)[:, None]
        best = share.argmax(1)
        return [
            pa.array(np.where(known, np.array(names, object)[best], UNKNOWN), pa.string()),
            pa.array(np.where(known, np.clip(share.max(1), 0, 1), 0.0)),
        ]

    return label


def identify_languages(docs: DataFrame, training: Column, text: str = "text", lang: str = "lang", id: str = "doc_id", per_language: int = 250) -> DataFrame:
    """``id, lang_pred, score`` for every row.

    The model is fitted on a bounded sample: about ``per_language`` texts of each language, drawn
    by the hash of their id from the rows where ``training`` holds and the language is known.
    ``score`` is the expected share of the text's words in that language.  Texts that are null or
    without a letter are ``und`` with score 0, as is every text if there is nothing to learn from.
    """
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"), F.coalesce(training, F.lit(False)).alias("train"))
    learn = rows.where("train and lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in learn.groupBy("lang").count().collect()}
    texts, languages = [], []
    if sizes:
        share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 1.2 * per_language / n))))
        chance = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
        sample = learn.where(chance < share[F.col("lang")]).select("text", "lang", "id").orderBy("id").limit(2 * per_language * len(sizes)).collect()
        texts, languages = [r["text"] for r in sample], [r["lang"] for r in sample]
    if any(x.split() for x in texts):
        model, names = fit_languages(texts, languages)
    else:
        model, names = LinearChain(np.zeros((WIDTH, 1)), np.zeros((1, 1))), [UNKNOWN]
    model.emission = model.emission.astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((model, names))
    out = add_columns(rows, "text", lambda column: language_labeller(*shared.value)(column), {"lang_pred": "string", "score": "double"}, keep=["id"])
    return out.select(F.col("id").alias(id), "lang_pred", F.when(F.col("lang_pred") == UNKNOWN, 0.0).otherwise(F.col("score")).alias("score"))
