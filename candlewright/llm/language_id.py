"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text recognises every substring of it. A
document is parsed greedily into the longest phrases that occur in that text. In its own
language a document needs few, long phrases; phrases times the bits that name a place in the
training text estimate the cross-entropy, and the language with the lowest estimate wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewright.llm.words import LOWER, byte_buffer, row_blocks

SAMPLE_BYTES = 40_000
SAMPLE_DOCS = 60
UNKNOWN = "und"
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
LETTERS = np.where(ASCII_LETTER | (np.arange(256) > 127), LOWER, np.uint8(32))
_ROWS_AT_ONCE = 2000
_SEGMENT = 256
_BLOCK_BYTES = 1 << 21


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; start: 0."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = link[at]
        if at >= 0:
            follower = steps[at][symbol]
            if length[follower] == length[at] + 1:
                link[state] = follower
            else:
                copy = len(steps)
                steps.append(dict(steps[follower]))
                length.append(length[at] + 1)
                link.append(link[follower])
                while at >= 0 and steps[at].get(symbol) == follower:
                    steps[at][symbol] = copy
                    at = link[at]
                link[follower] = link[state] = copy
        last = state
    return steps


class LanguageModel:
    """Suffix automata of several languages as transition tables over the bytes they use."""

    def __init__(self, texts: dict[str, bytes]):
        """``texts``: labelled text by language."""
        texts = {name: self.letters(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0].tobytes()
                 for name, text in texts.items()}
        used = sorted(set(b"".join(texts.values())))
        #: Symbols: one for padding, one for every byte that no language uses, one for each other byte.
        self.symbols = np.ones(256, np.int32)
        self.symbols[used] = np.arange(2, len(used) + 2)
        self.width = len(used) + 2
        self.names = sorted(texts)
        self.bits = np.array([np.log2(len(texts[name]) + 2) for name in self.names])
        self.tables = [self.table(suffix_automaton(texts[name])) for name in self.names]

    @staticmethod
    def letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text in lower case with one space for every run of ASCII bytes that aren't letters."""
        data = LETTERS[data]
        keep = np.append(True, (data[1:] != 32) | (data[:-1] != 32))[:len(data)]
        return data[keep], np.append(0, np.cumsum(keep))[bounds]

    def table(self, steps: list[dict[int, int]]) -> np.ndarray:
        """Next state's row times two, plus one where a phrase ends and the symbol begins another."""
        start = np.zeros(self.width, np.int32)
        for symbol, state in steps[0].items():
            start[self.symbols[symbol]] = state
        out = np.tile(start * self.width * 2 + 1, (len(steps), 1))
        out[:, 0] = np.arange(len(steps)) * self.width * 2
        for state, following in enumerate(steps):
            for symbol, to in following.items():
                out[state, self.symbols[symbol]] = to * self.width * 2
        return out.ravel()

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of phrases of each row in each language; texts are parsed in segments."""
        data, bounds = self.letters(data, bounds)
        sizes = np.diff(bounds)
        parts = -(-sizes // _SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), parts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = bounds[:-1][owner] + within * _SEGMENT
        end = np.minimum(begin + _SEGMENT, bounds[1:][owner])
        at = begin + np.arange(_SEGMENT)[:, None]
        symbols = np.where(at < end, self.symbols[data][np.minimum(at, len(data) - 1)], 0).astype(np.int32)
        out = np.zeros((len(sizes), len(self.names)))
        for k, table in enumerate(self.tables):
            state, ended = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for row in symbols:
                step = table[state + row]
                ended += step & 1
                state = step >> 1
            out[:, k] = np.bincount(owner, ended, len(sizes))
        return out

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of every row; texts without a letter are ``und`` with 0."""
        data, bounds = byte_buffer(column)
        names, scores = [], np.zeros(len(column))
        for first, last in row_blocks(bounds, _BLOCK_BYTES):
            block, edges = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
            if not len(block):
                names += [UNKNOWN] * (last - first)
                continue
            bits = self.phrases(block, edges) * self.bits
            best = bits.argmin(1)
            share = 1 / np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -60, 0)).sum(1)
            letters = np.diff(np.append(0, np.cumsum(ASCII_LETTER[block]))[edges])
            for row in range(last - first):
                known = letters[row] or any(map(str.isalpha, column[first + row].as_py() or ""))
                names.append(self.names[best[row]] if known else UNKNOWN)
                scores[first + row] = share[row] if known else 0
        return names, scores


def fit_languages(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn every non-null ``lang`` of the documents from ``sample_bytes`` of text each.

    The sample takes up to ``sample_docs`` whole documents per language, picked by a hash of
    their id, until it holds enough; it is all that reaches the driver.
    """
    labelled = docs.where("lang is not null and text is not null and length(text) > 0").select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    texts = {}
    for (name,) in labelled.select("lang").distinct().collect():
        own = labelled.where(F.col("lang") == name)
        ids = own.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit("sample"))).limit(sample_docs)
        text = b""
        for row in own.join(F.broadcast(ids), "doc_id").sort(F.xxhash64("doc_id", F.lit("sample")), "text").collect():
            if len(text) < sample_bytes:
                text += row["text"].encode()[:sample_bytes - len(text)] + b" "
        texts[name] = text
    return LanguageModel(texts)


def identify_languages(docs: DataFrame, model: LanguageModel, held_out: Column | None = None,
                       whole_rows: bool = False) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row; with ``whole_rows`` also ``document``, all its columns.

    Null texts and texts without a letter are ``und`` with score 0. Where two languages need
    equally many bits, the first by name wins. With no language learned every text is ``und``.
    Repeated rows are scored alike; extra columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType().add("doc_id", "long").add("held_out", "boolean").add("lang_pred", "string").add(
        "score", "double")
    sent = F.col("text").cast("string")
    if whole_rows:
        # The text travels once, as part of its row.
        schema.add("document", docs.schema)
        sent = F.struct(*docs.columns).alias("document")

    def tag(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(first, _ROWS_AT_ONCE)
                document = [part.column(2)] if whole_rows else []
                text = part.column(2).field("text").cast(pa.string()) if whole_rows else part.column(2)
                names, scores = shared.value.predict(text) if shared.value.names else (
                    [UNKNOWN] * part.num_rows, np.zeros(part.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(names, pa.string()), pa.array(scores), *document],
                    schema.names)

    held = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), held.alias("held_out"), sent).mapInArrow(tag, schema)
