"""Token counts with a whole-token shortcut.

A word tokenizer that drops white space encodes every word on its own, and within a
word every pre-token. Most pre-tokens of a text are vocabulary entries that the
tokenizer keeps whole, which is proven once by encoding the vocabulary itself. Those
count as one token straight away; only the remaining pre-tokens go through the
merges, each distinct one once while a worker remembers it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grainline.llm.words import table

#: Remembered pre-tokens per Python worker; the memory is emptied when it is full.
REMEMBERED = 400_000

#: Basic and accented Latin text, already composed, that lower-cases letter by letter.
SIMPLE = re.compile("[\x09-\x0d\x20-\x7e\u00a1-\u012f\u0132-\u0148\u014a-\u017e]*")


def _byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others,
    in order, as the characters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


BYTE_SYMBOLS = _byte_symbols()


class TokenCounter:
    """Tokens of a text for one tokenizer, from the text of its JSON file."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        parts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        split = next((p for p in parts if p["type"] == "Split" and p["behavior"] == "Removed" and p["invert"]), None)
        if split is None or len(self._encoded(["a \t\nb"])[0]) != 2:
            raise ValueError("only tokenizers that split words apart and drop white space are supported")
        self.pre_token = regex.compile(split["pattern"]["Regex"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.whole = self._whole_tokens(spec["model"])
        self.merge = self.tokenizer.model.tokenize
        self.known = dict.fromkeys(self.whole, 1)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _whole_tokens(self, model: dict) -> set[str]:
        """Printable ASCII vocabulary entries that the tokenizer encodes as one pre-token and one token."""
        end = model.get("end_of_word_suffix") or ""
        words = [v.removesuffix(end) for v in model["vocab"] if v.endswith(end)]
        words = [w for w in words if w.isascii() and w == w.lower() and self.pre_token.findall(w) == [w]]
        return {w for w, ids in zip(words, self._encoded(words)) if len(ids) == 1}

    def count(self, text: str) -> int:
        """Tokens of one text."""
        if not SIMPLE.fullmatch(text) or any(t in text for t in self.special):
            # Normalisation or an added token may matter: leave the text to the library.
            return len(self._encoded([text])[0])
        pieces = self.pre_token.findall(text.lower())
        new = set(pieces).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict.fromkeys(self.whole, 1)
            new = set(pieces).difference(self.known)
        for piece in new:
            symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            self.known[piece] = len(self.merge(symbols))
        return sum(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of a text without added begin or end tokens; 0 for a missing text.

    The file is read here and travels with the job, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = SparkSession.getActiveSession().sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for batch in batches:
            yield batch.map(counter.count).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit to documents; a missing text counts as empty.
    Input columns of these names are replaced."""
    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "n_tokens": token_count(F.col("text"), tokenizer_file),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return with_token_counts(docs, os.path.join(folder, "word_bpe_49k.json")).drop("text")
