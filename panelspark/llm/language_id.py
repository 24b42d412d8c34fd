"""The language of a text, by a bidirectional gated recurrent network over its bytes.

The network reads a text forwards and backwards and gives every byte a
probability for each language; their mean over the whole text decides. It is
plain NumPy: trained by backpropagation through time on a bounded sample and
shipped to every task. Texts are cut into windows of near equal length, so
many bytes advance at once, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.session import ship_package
from panelspark.llm.words import text_blocks

WINDOW = 128  #: most bytes that the network reads in one go
TOGETHER = 2048  #: windows that advance side by side
Cell = dict[str, np.ndarray]


def cut_windows(offsets: np.ndarray, longest: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first byte and length of windows that cover all texts, longest first."""
    size = np.diff(offsets)
    count = -(-size // longest)
    doc = np.repeat(np.arange(len(size)), count)
    k = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    begin, end = k * size[doc] // count[doc], (k + 1) * size[doc] // count[doc]
    order = np.argsort(begin - end, kind="stable")
    return doc[order], (offsets[doc] + begin)[order], (end - begin)[order]


def read_windows(data: np.ndarray, start: np.ndarray, length: np.ndarray, backwards: bool) -> np.ndarray:
    """Bytes by step and window, from either end; zeros after a window's last."""
    step = np.arange(length.max(initial=0))[:, None]
    at = np.where(backwards, start + length - 1 - step, start + step)
    return np.where(step < length, data[np.clip(at, 0, len(data) - 1)], 0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def advance(cell: Cell, codes: np.ndarray, length: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The cell's state after every byte; ``length`` falls, so finished windows drop off the end."""
    states = np.zeros((*codes.shape, cell["mix"].shape[0]), np.float32)
    state = np.zeros(states.shape[1:], np.float32)
    active = np.searchsorted(-length, -np.arange(len(codes)), "left")
    for t, n in enumerate(active):
        old, x = state[:n], codes[t, :n]
        keep = old @ cell["keep"]
        keep += cell["keep_in"][x]
        reset = old @ cell["reset"]
        reset += cell["reset_in"][x]
        keep, reset, mixed = sigmoid(keep), sigmoid(reset), old @ cell["mix"]
        new = reset * mixed
        new += cell["mix_in"][x]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((old.copy(), keep, reset, mixed, new))
        state = old - new
        state *= keep
        state += new
        states[t, :n] = state
    return states


def backpropagate(cell: Cell, codes: np.ndarray, trace: list, slope: np.ndarray) -> Cell:
    """The loss's slope by every weight, from its ``slope`` by every state."""
    grown = {name: np.zeros_like(w) for name, w in cell.items()}
    carried = np.zeros(slope.shape[1:], np.float32)
    inputs = {"keep_in": [], "reset_in": [], "mix_in": []}
    for t in range(len(codes) - 1, -1, -1):
        old, keep, reset, mixed, new = trace[t]
        n = len(old)
        g = carried[:n] + slope[t, :n]
        d_new = g * (1 - keep) * (1 - new * new)
        d_keep = g * (old - new) * keep * (1 - keep)
        d_reset, d_mixed = d_new * mixed * reset * (1 - reset), d_new * reset
        carried[:n] = g * keep + d_keep @ cell["keep"].T + d_reset @ cell["reset"].T + d_mixed @ cell["mix"].T
        for name, d in (("keep", d_keep), ("reset", d_reset), ("mix", d_mixed)):
            grown[name] += old.T @ d
        for name, d in (("keep_in", d_keep), ("reset_in", d_reset), ("mix_in", d_new)):
            inputs[name].append(d)
    read = np.concatenate([codes[t, :len(trace[t][0])] for t in range(len(codes) - 1, -1, -1)])
    order = np.argsort(read, kind="stable")
    value, first = np.unique(read[order], return_index=True)
    for name, parts in inputs.items():
        grown[name][value] = np.add.reduceat(np.concatenate(parts)[order], first)
    return grown


@dataclass
class LanguageModel:
    languages: list[str]
    cells: tuple[Cell, Cell]  #: forwards and backwards
    out: tuple[np.ndarray, np.ndarray]  #: of either direction, to one value per language
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], width: int, draw: np.random.Generator) -> LanguageModel:
        make = lambda *shape: (draw.standard_normal(shape) / np.sqrt(width)).astype(np.float32)
        cell = lambda: {name: make(256 if name.endswith("_in") else width, width) for name in ("keep", "reset", "mix", "keep_in", "reset_in", "mix_in")}
        return cls(languages, (cell(), cell()), (make(width, len(languages)), make(width, len(languages))), np.zeros(len(languages), np.float32))

    def probabilities(self, forwards: np.ndarray, backwards: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Languages by step by window; ``backwards`` holds the states of reading from the end."""
        steps, count, _ = forwards.shape
        value = lambda states, out: (out.T @ states.reshape(steps * count, -1).T).reshape(-1, steps, count)
        other = value(backwards, self.out[1])
        found = value(forwards, self.out[0]) + self.bias[:, None, None]
        found += np.take_along_axis(other, np.maximum(length - 1 - np.arange(steps)[:, None], 0)[None], 1)
        found -= found.max(0)
        np.exp(found, out=found)
        found /= found.sum(0)
        return found * (np.arange(steps)[:, None] < length)

    def label(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's mean probability of every language; an empty text has zeros."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        doc, start, length = cut_windows(offsets)
        for i in range(0, len(doc), TOGETHER):
            own = slice(i, i + TOGETHER)
            states = [advance(cell, read_windows(data, start[own], length[own], back), length[own]) for cell, back in zip(self.cells, (False, True))]
            np.add.at(total, doc[own], self.probabilities(*states, length[own]).sum(1).T)
        return total / np.maximum(np.diff(offsets), 1)[:, None]


def fit(texts: list[bytes], labels: list[str], width: int = 12, steps: int = 300, batch: int = 128, window: int = 96, rate: float = 0.01, seed: int = 5) -> LanguageModel | None:
    """Learn to label every byte with its text's language; None without a text."""
    texts, labels = zip(*[(t, y) for t, y in zip(texts, labels) if t]) if any(texts) else ((), ())
    languages = sorted(set(labels))
    if not languages:
        return None
    draw = np.random.default_rng(seed)
    model = LanguageModel.fresh(languages, width, draw)
    data, size = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    first, target = np.cumsum(size) - size, np.array([languages.index(y) for y in labels])
    # every language is drawn equally often
    chance = 1 / np.bincount(target)[target] / len(languages)
    weights = [*model.cells[0].values(), *model.cells[1].values(), *model.out, model.bias]
    speed, scale = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        some = draw.choice(len(size), batch, p=chance)
        length = np.minimum(size[some], window)
        some, length = some[np.argsort(-length, kind="stable")], -np.sort(-length)
        start = first[some] + (draw.random(batch) * (size[some] - length + 1)).astype(np.int64)
        codes, traces = [read_windows(data, start, length, back) for back in (False, True)], ([], [])
        states = [advance(cell, c, length, trace) for cell, c, trace in zip(model.cells, codes, traces)]
        slope = model.probabilities(*states, length)
        inside = np.arange(len(slope[0]))[:, None] < length
        slope[target[some], :, np.arange(batch)] -= inside.T
        slope /= length.sum()
        mirrored = np.take_along_axis(slope, np.maximum(length - 1 - np.arange(len(inside))[:, None], 0)[None], 1) * inside
        grown, flat = [], [s.reshape(len(languages), -1) for s in (slope, mirrored)]
        for cell, c, trace, out, s in zip(model.cells, codes, traces, model.out, flat):
            grown += backpropagate(cell, c, trace, (s.T @ out.T).reshape(*c.shape, -1).astype(np.float32)).values()
        grown += [h.reshape(-1, width).T @ s.T for h, s in zip(states, flat)] + [slope.sum((1, 2))]
        for w, g, v, m in zip(weights, grown, speed, scale):  # Adam
            g = np.clip(g, -1, 1)
            v += 0.1 * (g - v)
            m += 0.01 * (g * g - m)
            w -= rate * min(1, 3 * (1 - step / (steps + 1))) * (v / (1 - 0.9 ** step)) / (np.sqrt(m / (1 - 0.99 ** step)) + 1e-8)
    return model


def equal_share(sizes: list[int], total: int) -> float:
    """The share at which groups of these sizes, each giving that many rows or all it has, give ``total``."""
    left = total
    for k, size in enumerate(sorted(sizes)):
        share = left / (len(sizes) - k)
        if size >= share:
            return share
        left -= size
    return max(sizes, default=0)


def train_language(docs: DataFrame, sample_rows: int = 4000, sample_chars: int = 1000, most_languages: int = 200) -> LanguageModel | None:
    """Fit on a stretch of ``sample_chars`` from each of at most ``sample_rows`` documents (``doc_id, text, lang``).

    Languages get equal shares of the sample as far as they have documents;
    only the ``most_languages`` commonest are learned. Rows with a null text
    or language are left out.
    """
    labelled = docs.where("lang is not null and text <> ''").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("_rows")).orderBy(F.desc("_rows"), "lang").limit(most_languages).collect()
    known = docs.sparkSession.createDataFrame(sizes, "lang string, _rows long")
    # a hash in [0, 1) times the language's rows: about the row's place among those of its language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40) * F.col("_rows")
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    # leaves about sample_rows rows in all tasks together, so few travel
    early = labelled.join(F.broadcast(known), "lang").where(place <= equal_share([r["_rows"] for r in sizes], sample_rows))
    chosen = early.select(place.alias("place"), "lang", F.substring("text", start, F.lit(sample_chars)).alias("text")).orderBy("place", "lang", "text").limit(sample_rows).collect()
    return fit([r["text"].encode() for r in chosen], [r["lang"] for r in chosen])


def predict_language(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row, ``lang_pred`` and its ``score``, the mean probability over the whole text.

    Texts that are null or hold no letter, and all texts without a model, are
    ``und`` with score 0. Input columns of the added names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [name for name in keep if name not in ("lang_pred", "score")]
    kept = docs.select(*keep, F.col("text").alias("_text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(*keep).schema.fields) + ", lang_pred string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, data, offsets in text_blocks(batch["_text"]):
                some = batch.slice(rows.start, rows.stop - rows.start)
                found = model.label(data, offsets) if model else np.zeros((len(some), 1))
                known = some["_letters"].to_numpy(zero_copy_only=False) & (model is not None)
                names = np.array(model.languages if model else ["und"], object)
                yield pa.RecordBatch.from_arrays([*(some[name] for name in keep), pa.array(np.where(known, names[found.argmax(1)], "und"), pa.string()), pa.array(np.where(known, np.clip(found.max(1), 0, 1), 0.0))], [*keep, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)
