"""Token ids and token counts of whole texts with a public tokenizer file.

Tokenizers cut a text at white space before they merge characters, so the ids of a
text are those of its words put together. Each task keeps the ids of the words it has met
and hands only new ones to the tokenizers library. Texts are taken in runs of equal
bytes, and a longer text is split where a word ends.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import map_arrow
from engagekit.llm.texthash import RUN_BYTES, byte_view, range_hashes, text_cuts, word_edges

#: Words whose ids a task remembers, about 30 bytes each.
KNOWN_WORDS = 6_000_000

#: White space beyond ASCII. Next to other white space it may join a token across two words,
#: so texts with it go to the library whole.
_WIDE_SPACE = [chr(c).encode() for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
#: How byte-level vocabularies write a space.
_BYTE_SPACE = "\u0120"


class WordIds:
    """The ids of words met so far, by hash, and the tokenizer that gives new ones."""

    def __init__(self, definition: str, limit: int = KNOWN_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers

        self.library, self.limit = Tokenizer.from_str(definition), limit
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(definition)
        self.cut = cut_rule(spec)
        self._special = [t["content"].encode().lower() for t in spec["added_tokens"]]
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._ends = {t: self._whole(t) for t in ("", ".", ",")}
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The ids of the texts data[bounds[i]:bounds[i+1]], no special tokens added."""
        def text(i):
            return data[bounds[i]:bounds[i + 1]].tobytes()

        if self.cut is None:
            return [self._whole(text(i).decode()) for i in range(len(bounds) - 1)]
        begin, end = word_edges(data, bounds)
        first = np.searchsorted(begin, bounds)
        if self.cut == "spaced":
            # A word takes along the white space before it; what ends a text stands alone.
            begin = np.concatenate([[0], end[:-1]])[:len(begin)]
            owner = np.flatnonzero(np.diff(first))
            begin[first[owner]] = bounds[owner]
            last = bounds[:-1].copy()
            last[owner] = end[first[owner + 1] - 1]
            rest = np.flatnonzero(last < bounds[1:])
            begin = np.insert(begin, first[rest + 1], last[rest])
            end = np.insert(end, first[rest + 1], bounds[rest + 1])
            first = first + np.concatenate([[0], np.cumsum(last < bounds[1:])])
        if not len(begin):
            return [np.empty(0, np.uint32)] * (len(bounds) - 1)
        hashes = range_hashes(data, begin, end, fold_case=self.cut == "words")
        if self.cut == "words":
            self._keep_case(hashes, data, begin, end)
        keys, where, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._find(keys, data, begin[where], end[where])[place]
        sizes = self.sizes[at].astype(np.int64)
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1])]
        out = np.split(ids, np.concatenate([[0], ends])[first[1:-1]])
        if self.cut == "spaced":
            raw = data.tobytes()
            if any(c in raw for c in _WIDE_SPACE):
                out = [self._whole(t.decode()) if any(c in t for c in _WIDE_SPACE) else known
                       for t, known in zip(map(text, range(len(out))), out)]
        return out

    def _keep_case(self, hashes: np.ndarray, data: np.ndarray, begin: np.ndarray,
                   end: np.ndarray) -> None:
        """Hash words with a special string anew: it counts as one in its own case only."""
        folded = data.tobytes().lower()
        at = [m.start() for s in self._special if s in folded
              for m in re.finditer(re.escape(s), folded)]
        if at:
            words = np.unique(np.searchsorted(begin, at, "right") - 1)
            hashes[words] = range_hashes(data, begin[words], end[words], fold_case=False)

    def _find(self, keys: np.ndarray, data: np.ndarray, begin: np.ndarray,
              end: np.ndarray) -> np.ndarray:
        """Where the sorted ``keys`` stand among the known words, new ones added."""
        if len(self.keys) > self.limit:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            sizes, ids = self._learn([raw[a:b].decode() for a, b in zip(
                begin[new].tolist(), end[new].tolist())])
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[self.used:self.used + len(ids)] = ids
            starts = self.used + np.cumsum(sizes) - sizes
            self.used += len(ids)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.starts = np.insert(self.starts, at[new], starts)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            at = np.searchsorted(self.keys, keys)
        return at

    def _learn(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """Numbers of ids, and the ids, of new words.

        Letters with at most a full stop or comma after them are one piece each (and one for
        the mark), so the merges apply to them directly; the rest goes through the library.
        """
        bare = [w.lstrip(" ") if w[0] == " " and w[1:2] != " " else w for w in words]
        tails = [b[-1] if b[-1:] in (".", ",") else "" for b in bare]
        bare = [b[:-1] if t else b for b, t in zip(bare, tails)]
        plain = [b.isalpha() for b in bare]
        joined = " ".join([b for b, p in zip(bare, plain) if p])
        if self.library.normalizer:
            joined = self.library.normalizer.normalize_str(joined)
        mapped = self._bytes.pre_tokenize_str(joined)[0][0].split(_BYTE_SPACE) if joined else []
        pieces = iter(zip(joined.split(" "), mapped))
        merge, sizes, ids, rest = self.library.model.tokenize, [], [], []
        for word, tail, letters in zip(words, tails, plain):
            normal, piece = next(pieces) if letters else ("", "")
            if normal.isalpha():
                found = [t.id for t in merge(_BYTE_SPACE + piece if word[0] == " " else piece)]
                if tail:
                    found += self._ends[tail].tolist()
                sizes.append(len(found))
                ids += found
            else:
                rest.append((len(sizes), word))
                sizes.append(0)
        if rest:
            encodings = self.library.encode_batch_fast([w for _, w in rest],
                                                       add_special_tokens=False)
            cuts = np.cumsum([0, *sizes])
            parts, at = [], 0
            for (place, _), e in zip(rest, encodings):
                parts += [ids[at:cuts[place]], e.ids]
                at, sizes[place] = cuts[place], len(e.ids)
            ids = [i for part in (*parts, ids[at:]) for i in part]
        return np.array(sizes, np.int64), ids

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


def cut_rule(spec: dict) -> str | None:
    """How texts can be cut into words that are encoded alike alone.

    "words": white space is dropped. "spaced": it goes with the word after it. None: not at all.
    """
    def byte_level(step):
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    pre = spec["pre_tokenizer"] or {"type": None}
    if any(t["lstrip"] or t["rstrip"] or t["normalized"] or re.search(r"\s", t["content"])
           for t in spec["added_tokens"]) or spec["model"]["type"] != "BPE":
        return None
    if byte_level(pre) and pre["use_regex"] and not spec["normalizer"]:
        return "spaced"
    steps = pre.get("pretokenizers", [])
    lower = any(n["type"] == "Lowercase" for n in (spec["normalizer"] or {}).get("normalizers", []))
    if (lower and len(steps) == 2 and steps[0]["type"] == "Split" and steps[0]["invert"]
            and steps[0]["behavior"] == "Removed" and byte_level(steps[1])
            and steps[0]["pattern"]["Regex"].endswith(r"[^\s\p{L}\p{N}]+")):
        return "words"
    return None


@lru_cache(maxsize=4)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def encoded(definition: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text of a column; null counts as empty."""
    encoder = _word_ids(definition)
    data, bounds = byte_view(texts)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + RUN_BYTES, "right")) - 1)
        part = data[bounds[row]:bounds[to]]
        if len(part) > RUN_BYTES and encoder.cut and not (
                encoder.cut == "spaced" and any(c in part.tobytes() for c in _WIDE_SPACE)):
            cuts = text_cuts(part, RUN_BYTES)
            yield np.concatenate([encoder.encode(part[a:b], np.array([0, b - a]))[0]
                                  for a, b in zip(cuts[:-1], cuts[1:])])
        else:
            yield from encoder.encode(part, bounds[row:to + 1] - bounds[row])
        row = to


def tokenizer_definition(path: str) -> str:
    """The tokenizer file's content, read on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_size(definition: str) -> int:
    """One more than the largest id that the tokenizer can give."""
    spec = json.loads(definition)
    vocab = spec["model"]["vocab"]
    ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
    return 1 + max([*ids, *(t["id"] for t in spec["added_tokens"])], default=-1)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row, whatever its length.

    Null texts are empty: 0 bytes, 0 tokens. Repeated rows give repeated results, other
    columns are ignored, and an empty table gives an empty result.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def lengths(batches):
        for batch in batches:
            ids, texts, size = batch.columns
            counts = [len(x) for x in encoded(definition.value, texts)]
            yield pa.RecordBatch.from_arrays([ids, size, pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    counted = map_arrow(rows, lengths, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
