"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

The result is exactly what the tokenizer gives for the whole text. Texts are split at ASCII white space, across which
no token reaches, and each distinct piece is encoded once per task as long as it stays in a bounded memory.

Long text without white space has no such points. It is encoded by tree concatenation: halves are encoded in parallel
down to pieces of bounded length, and neighbours are joined level by level. At each join a window around the cut is
encoded again and grows until it holds a token of the left side and one of the right side at the same places. A
token sequence is the encoding of its text if every two neighbouring tokens are, so the tokens up to the first and
from the second stay as they are. Windows that never agree end up as the whole of both sides.

Null and empty texts have no tokens. The split at white space holds for tokenizers that drop it, such as the word
tokenizers with an end-of-word mark; :func:`check_tokenizer` refuses others.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradeloom._shipping import ship_by_value

#: Pieces that each Python process remembers, about 400 bytes each; an executor can have several such processes.
_REMEMBERED = 100_000
#: Letters up to U+024F that lower-case to a single letter; no token spans a run of them and the marks after it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_WORD_AND_MARKS = re.compile(rf"([{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


def check_tokenizer(tokenizer) -> None:
    """Raise unless white space only separates words for this tokenizer."""
    parts = ["naïve", "words,", "it's", "42nd"]
    apart = [i for p in parts for i in tokenizer.encode(p, add_special_tokens=False).ids]
    if tokenizer.encode("  ".join(parts) + "\n", add_special_tokens=False).ids != apart:
        raise ValueError("this tokenizer keeps white space; its texts can't be split there")


class Encoder:
    """Encodes texts with one tokenizer, given as the content of its JSON file."""

    def __init__(self, content: str, piece_chars: int = 16_384):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.piece_chars = piece_chars
        self.known: dict[bytes, tuple[int, ...]] = {}
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.letters = self._letters()

    def _letters(self) -> dict[int, str]:
        """How the tokenizer's model writes lower-case letters; empty unless it takes plain words as they are."""
        from tokenizers import pre_tokenizers

        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(97, 0x250) if chr(c).isalpha()}
        sample = ["naïve", "straße", "encoding", "ǆungla"]
        plain = [[t.id for t in self.tokenizer.model.tokenize(w.translate(letters))] for w in sample]
        return letters if plain == [self.tokenizer.encode(w, add_special_tokens=False).ids for w in sample] else {}

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        known = self.known
        for word in (text or "").encode("utf-8", "replace").split():
            ids += known.get(word) or self._word(word)
        return ids

    def decode(self, ids) -> str:
        """What the tokenizer decodes the ids to, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join([self.names[i] for i in ids])
        return self.tokenizer.decode(list(ids), skip_special_tokens=False)

    def _word(self, raw: bytes) -> tuple[int, ...]:
        word = raw.decode()
        if len(word) > self.piece_chars:
            return tuple(self.encode_unsplit(word))
        split = _WORD_AND_MARKS.fullmatch(word) if self.letters else None
        if split is None:
            ids = tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            lower, marks = split[1].lower(), split[2]
            key = lower.encode()
            ids = self.known.get(key)
            if ids is None:
                ids = tuple([t.id for t in self.tokenizer.model.tokenize(lower.translate(self.letters))])
                self._remember(key, ids)
            if marks:
                ids += self.known.get(marks.encode()) or self._marks(marks)
        self._remember(raw, ids)
        return ids

    def _marks(self, marks: str) -> tuple[int, ...]:
        ids = tuple(self.tokenizer.encode(marks, add_special_tokens=False).ids)
        self._remember(marks.encode(), ids)
        return ids

    def _remember(self, key: bytes, ids: tuple[int, ...]) -> None:
        if len(self.known) >= _REMEMBERED:
            self.known.clear()
        self.known[key] = ids

    def encode_unsplit(self, text: str) -> list[int]:
        """Tokens of a long text without white space, by tree concatenation."""
        n = max(1, -(-len(text) // self.piece_chars))
        cuts = [len(text) * i // n for i in range(n + 1)]
        pieces = self.tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        level = [(a, b, _table(p, a)) for a, b, p in zip(cuts, cuts[1:], pieces)]
        while len(level) > 1:
            joined = [self._join(text, *pair) for pair in zip(level[0::2], level[1::2])]
            level = joined + level[2 * len(joined):]
        return level[0][2][:, 0].tolist()

    def _join(self, text: str, left: tuple, right: tuple) -> tuple:
        (start, cut, a), (_, end, b) = left, right
        reach = 64
        while True:
            low, high = max(start, cut - reach), min(end, cut + reach)
            window = _table(self.tokenizer.encode(text[low:high], add_special_tokens=False), low)
            # Beside a cut a token may differ from that of the whole text, so the outermost ones don't count.
            i = (0, 0) if low == start else _common(a, window, low + 1, cut)
            j = (len(window), len(b)) if high == end else _common(window, b, cut, high - 1)
            if i and j and i[1] <= j[0]:
                return start, end, np.concatenate([a[: i[0]], window[i[1]: j[0]], b[j[1]:]])
            reach *= 2


def _table(encoding, at: int) -> np.ndarray:
    """(id, start, end) of each token, places counted from the start of the whole text."""
    spans = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2) + at
    return np.column_stack([np.array(encoding.ids, dtype=np.int64), spans])


def _common(a: np.ndarray, b: np.ndarray, low: int, high: int) -> tuple[int, int] | None:
    """Places in both tables of the middle one of the tokens between two points that they share."""
    places = []
    for table in (a, b):
        whole = np.ones(len(table), dtype=bool)
        # A character of several bytes can be several tokens with the same span; those don't tell the place.
        whole[1:] &= table[1:, 1] >= table[:-1, 2]
        whole[:-1] &= table[1:, 1] >= table[:-1, 2]
        places.append({tuple(table[k]): k for k in np.flatnonzero(whole & (table[:, 1] >= low) & (table[:, 2] <= high))})
    shared = [k for k in places[0] if k in places[1]]
    return (places[0][shared[len(shared) // 2]], places[1][shared[len(shared) // 2]]) if shared else None


def _share(spark: SparkSession, path: str | None):
    """Broadcast a tokenizer file of a few megabytes, which only the driver needs to reach."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    check_tokenizer(Encoder(content).tokenizer)
    return spark.sparkContext.broadcast({"content": content})


def _with_columns(df: DataFrame, dropped: tuple[str, ...], added: list[T.StructField], make) -> DataFrame:
    """Add columns that ``make`` gives for each batch; a new column replaces one of the same name."""
    kept = [f for f in df.schema.fields if f.name not in dropped and f.name not in {a.name for a in added}]
    names = [f.name for f in kept]

    def run(batches):
        for batch in batches:
            out = batch[names].copy()
            for field, values in zip(added, make(batch)):
                out[field.name] = pd.Series(values, index=out.index, dtype="int64" if isinstance(field.dataType, T.LongType) else object)
            yield out

    return df.mapInPandas(run, T.StructType(kept + added))


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "token_ids", tokenizer_path: str | None = None) -> DataFrame:
    """Replace the text column by the ids of its tokens. ``tokenizer_path`` defaults to the word tokenizer in
    TOKENIZER_DIR; the file is read once, by the driver."""
    shared = _share(docs.sparkSession, tokenizer_path)
    make = lambda batch: [[encoder_for(shared).encode(t) for t in batch[text]]]
    return _with_columns(docs, (text,), [T.StructField(ids, T.ArrayType(T.IntegerType()))], make)


def encoder_for(shared) -> Encoder:
    """This process's encoder, kept beside the broadcast tokenizer file from one task to the next."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["content"])
    return shared.value["encoder"]


def decode_tokens(encoded: DataFrame, ids: str = "token_ids", text: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Replace the column of token ids by the text that the tokenizer decodes them to, special tokens included."""
    shared = _share(encoded.sparkSession, tokenizer_path)
    decode = lambda v: encoder_for(shared).decode([] if v is None else v)
    return _with_columns(encoded, (ids,), [T.StructField(text, T.StringType())], lambda batch: [[decode(v) for v in batch[ids]]])


def token_digests(docs: DataFrame, text: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Replace the text column by the number of its tokens and the SHA-256 digests of their ids and of the decoded text."""
    shared = _share(docs.sparkSession, tokenizer_path)

    def make(batch):
        encoder = encoder_for(shared)
        counts, id_digests, text_digests = [], [], []
        for value in batch[text]:
            ids = encoder.encode(value)
            counts.append(len(ids))
            id_digests.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
            text_digests.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return counts, id_digests, text_digests

    added = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return _with_columns(docs, (text,), added, make)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, to compare tokenised copies of a corpus without storing them."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))


ship_by_value(__name__)
