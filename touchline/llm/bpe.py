"""BPE encoding by a table of distinct words, and decoding by a table of pieces.

Each task splits its texts at ASCII white space, keeps a table of the distinct
words it has met, lets the tokenizer encode each of them once, and joins the ids
back by word position.  No token of these vocabularies spans white space, so the
ids are those of the whole text."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from touchline.llm.texts import as_bytes, id_and_text, map_texts


class WordTable:
    """Token ids of distinct words, stored end to end."""

    LIMIT = 150_000
    #: Words handed to the tokenizer at once; its results are large.
    STEP = 2_000

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.sizes = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def add(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self.index]
        if not new:
            return
        if len(self.index) + len(new) > self.LIMIT:
            self.clear()
            new = list(words)
        found = []
        for at in range(0, len(new), self.STEP):
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in new[at : at + self.STEP]], add_special_tokens=False)
            found += [e.ids for e in encoded]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))])

    def encode(self, texts: list[list[bytes]]) -> pa.Array:
        """Ids of each text, given as its words in order."""
        self.add(set().union(*texts))
        at = np.fromiter((self.index[w] for words in texts for w in words), np.int64, sum(map(len, texts)))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(int(sizes.sum()))]
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, texts)])]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row, ids as the tokenizer gives them for the whole
    text without added special tokens.  Special tokens written out in a text are
    recognised as such.  A NULL or empty text gives an empty list; repeated rows
    are encoded each.  `tokenizer_file` must be readable on every executor."""

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        table = WordTable(Tokenizer.from_file(tokenizer_file))
        return lambda part: [part.column("doc_id"), table.encode([text.split() for text in as_bytes(part.column("text"))])]

    return map_texts(id_and_text(docs, id_col, text_col), start, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Replace the ids of each row by the text they stand for: pieces looked up by
    id and joined by one space, as the tokenizer does for a vocabulary without a
    decoder.  NULL or empty ids give the empty text; other columns are kept."""
    kept = [f for f in encoded.schema.fields if f.name != ids_col]
    schema = StructType([*kept, StructField(into, StringType())])

    def run(batches):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        pieces = np.array([tokenizer.id_to_token(i) or "" for i in range(size)], object)
        del tokenizer  # the pieces are all that decoding needs
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                column = part.column(ids_col)
                texts = [" ".join(pieces[row.values.to_numpy()]) if row.is_valid else "" for row in column]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(run, schema)
