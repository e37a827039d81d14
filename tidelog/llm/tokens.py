"""Token counts of whole texts, and of every prefix, without encoding a text twice.

A byte-level BPE tokenizer never joins a visible character with white space that follows
it. A text thus falls into units that each begin at such a space, and the count of a prefix
that ends between two units is the count up to the unit before plus that unit's own. Each
distinct unit is encoded once; longer prefixes follow by addition.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tidelog.llm.tables import map_batches, read_corpus

LIMIT = 512
#: Units whose counts are remembered in each Python worker, and the longest of them.
REMEMBERED, LONGEST = 400_000, 64
_BLOCK = 1 << 20
_LOOSE = re.compile(r"\s |^ ")
_JOINT = re.compile(r"(?<=\S) ")
_BATCH = 20_000


def units(text: str) -> Iterator[list[str]]:
    """The units of a text, in lists from about a million characters each.

    The space before a unit is left out; only the text's first unit has none.
    """
    start = 0
    while start <= len(text):
        cut = _JOINT.search(text, start + _BLOCK) if start + _BLOCK < len(text) else None
        end = cut.start() if cut else len(text)
        block = text[start:end]
        yield _JOINT.split(block) if _LOOSE.search(block) else block.split(" ")
        start = end + 1


class PrefixCounter:
    """Exact token counts of texts and their prefixes for one ``tokenizers`` file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for i in range(0, len(texts), _BATCH) for e in self.tokenizer.encode_batch_fast(texts[i : i + _BATCH], add_special_tokens=False)]

    def learn(self, texts: Iterable[str | None]) -> None:
        """Encodes the units of ``texts`` that aren't known yet, each once."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for text in texts:
            new: set[str] = set()
            for block in units(text or ""):
                new.update(u for u in block if u not in self.known and len(u) <= LONGEST)
            if new:
                fresh = list(new)
                self.known.update(zip(fresh, self._encode([" " + u for u in fresh])))

    def prefixes(self, text: str) -> np.ndarray:
        """The token count of the text up to the end of each of its units."""
        parts, first = [], True
        for block in units(text):
            counts = [self.known.get(u, -1) for u in block]
            if first:
                counts[0] = self._encode([block[0]])[0]
                first = False
            if missing := [i for i, n in enumerate(counts) if n < 0]:
                for i, n in zip(missing, self._encode([" " + block[i] for i in missing])):
                    counts[i] = n
            parts.append(np.array(counts, dtype=np.int64))
        return np.cumsum(np.concatenate(parts))

    def count(self, text: str, length: int, prefixes: np.ndarray) -> int:
        """The token count of ``text[:length]``, of which only the last unit is encoded."""
        before = 0
        for block in units(text[:length]):
            before, last = before + len(block), block[-1]
        if before == 1:
            return self._encode([last])[0]
        return int(prefixes[before - 2]) + self._encode([" " + last])[0]

    def fitting(self, text: str, limit: int, prefixes: np.ndarray) -> int:
        """The length in characters of the longest run of whole units with at most ``limit`` tokens."""
        left = whole = int(np.searchsorted(prefixes, limit, side="right"))
        length = 0
        for block in units(text):
            taken = block[:left]
            length, left = length + sum(map(len, taken)), left - len(taken)
            if not left:
                break
        return length + max(whole - 1, 0)


@lru_cache(4)
def _counter(path: str) -> PrefixCounter:
    """One counter for each Python worker, so that later tasks know the units of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit, fitting_chars)`` of every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library, there on
    every machine. Counts are those of the library for the whole text without added special
    tokens. ``fitting_chars`` is how many characters can stay, cut between words, for at
    most ``limit`` tokens. Null counts as empty: no bytes, no tokens. Repeated rows are counted
    each; other columns are ignored.
    """

    def run(batches):
        counter = _counter(tokenizer)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                counter.learn([text])
                prefixes = counter.prefixes(text)
                total = int(prefixes[-1])
                rows.append((len(text.encode()), total, total > limit, len(text) if total <= limit else counter.fitting(text, limit, prefixes)))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[id_column, "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    kind = dict(docs.dtypes)[id_column]
    return map_batches(
        docs.select(id_column, text_column), run,
        f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every one of ``documents``, for the byte-level BPE in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_corpus(spark, folder, "documents"), path)
