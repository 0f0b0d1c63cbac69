"""Token counts of whole texts from a byte-level BPE tokenizer compiled to a transducer.

Byte-pair encoding can be followed one byte at a time: the encoding of a prefix always ends
in one certain token, and that token is the one whose pairing with the token before it
survives re-encoding. So the tokenizer is a deterministic transducer over bytes. Its state
holds each started token together with the token before it; each transition carries the
change of the number of tokens. States are made when a text first needs them.

Texts are cut into short chunks that all advance together, one byte a step. A chunk whose
entry state is not known yet starts from a guess; the exit states are then composed along
each run of chunks until every entry state agrees with its predecessor's exit state.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField

from hearth.llm.arrays import segment_sums, with_text_columns

#: Bytes that a chunk holds at most.
CHUNK = 64
#: States kept in a task before the lazily built machine starts afresh.
MOST_STATES = 500_000

OTHER, LETTER, NUMBER, SPACE, BLANK, NONE = 0, 1, 2, 3, 4, 9


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; without a path, `name` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.cache
def character_classes() -> np.ndarray:
    """Letter, number, space, other white space or other, for each code point."""
    table = np.zeros(0x110000, np.uint8)
    points = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, points):
            table[m.start() : m.end()] = kind
    table[0x20] = SPACE
    return table


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte's position and class of each character of UTF-8 bytes."""
    table = character_classes()
    if not len(data) or data.max() < 128:
        return np.arange(len(data)), table[:128][data]
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    kinds = table[:256][lead]
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    for low, high, mask, more in ((0xC0, 0xE0, 0x1F, 1), (0xE0, 0xF0, 0x0F, 2), (0xF0, 0xF8, 0x07, 3)):
        which = np.flatnonzero((lead >= low) & (lead < high))
        point = (lead[which] & mask).astype(np.int64)
        for k in range(1, more + 1):
            point = (point << 6) | (padded[at[which] + k] & 0x3F)
        kinds[which] = table[np.minimum(point, 0x10FFFF)]
    return at, kinds


def split_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of the bytes at which the pieces that BPE treats alone begin.

    The pieces are contractions, and runs of letters, numbers or other signs with one space
    before them; white space keeps its last character apart when text follows it.
    """
    at, kind = characters(data)
    if not len(at):
        return np.zeros(0, np.int64)
    begin = np.searchsorted(at, bounds[:-1][np.diff(bounds) > 0])
    before = np.empty_like(kind)
    before[1:] = kind[:-1]
    before[begin] = NONE
    after = np.empty_like(kind)
    after[:-1] = kind[1:]
    after[-1] = NONE
    after[begin[1:] - 1] = NONE
    white = (kind == SPACE) | (kind == BLANK)
    white_before = (before == SPACE) | (before == BLANK)
    followed = (after <= NUMBER)
    start = np.where(white, ~white_before | followed, (before != kind) & (before != SPACE))
    quotes = np.flatnonzero(data == 0x27)
    if len(quotes):
        i = np.searchsorted(at, quotes)
        i = i[(before[i] != OTHER) & (before[i] != SPACE)]
        end = np.append(begin, len(at))[np.searchsorted(begin, i, "right")]
        text = np.concatenate([data, np.zeros(3, np.uint8)])
        one, two = text[at[i] + 1], text[at[i] + 2]
        short = np.isin(one, list(b"stmd")) & (i + 1 < end)
        long = np.zeros(len(i), bool)
        for a, b in (b"re", b"ve", b"ll"):
            long |= (one == a) & (two == b)
        long &= i + 2 < end
        start[i[short | long] + 1] = False
        rest = np.where(short, i + 2, i + 3)[short | long]
        rest = rest[rest < end[short | long]]
        start[rest] = True
    return at[start]


class Machine:
    """The transducer of one tokenizer file, with the states that texts have needed so far."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        known = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if model["type"] != "BPE" or known.items() - splitter.items() or spec["normalizer"]:
            raise ValueError("only byte-level BPE without a prefix space or normalizer is known")
        signs = self._signs()
        as_bytes = lambda s: bytes(signs[c] for c in s)
        self.tokens = {as_bytes(k): v for k, v in model["vocab"].items()}
        self.text = {v: k for k, v in self.tokens.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {}
        for rank, (a, b) in enumerate(pairs):
            a, b = as_bytes(a), as_bytes(b)
            self.merges.setdefault((self.tokens[a], self.tokens[b]), (rank, self.tokens[a + b]))
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added)).encode()) if added else None
        #: Node of each started token, by its bytes; node 0 is the empty one.
        nodes = {b"": 0}
        for t in self.tokens:
            for i in range(1, len(t)):
                nodes.setdefault(t[:i], len(nodes))
        #: (node * 256 + byte) to the node and the token that the longer string is, or -1.
        self.edges: dict[int, tuple[int, int]] = {}
        for s in {*nodes, *self.tokens} - {b""}:
            self.edges[nodes[s[:-1]] << 8 | s[-1]] = (nodes.get(s, -1), self.tokens.get(s, -1))
        self.fits: dict[int, bool] = {}
        self.clear()

    @staticmethod
    def _signs() -> dict[str, int]:
        """Byte for each printable sign that stands for it in the file."""
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(plain)]
        return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}

    def encode(self, text: bytes) -> list[int]:
        """Tokens of a short byte string by merging pairs in their order of rank."""
        parts = [self.tokens[bytes([b])] for b in text]
        while len(parts) > 1:
            found = [(self.merges[p][0], i) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merges]
            if not found:
                break
            i = min(found)[1]
            parts[i : i + 2] = [self.merges[parts[i], parts[i + 1]][1]]
        return parts

    def _fit(self, last: int, token: int) -> bool:
        """Whether `token` can follow `last` (0: nothing, else its id + 1) in an encoding."""
        key = last << 24 | token
        if (out := self.fits.get(key)) is None:
            before = [last - 1] if last else []
            out = self.encode(b"".join(self.text[t] for t in [*before, token])) == [*before, token]
            self.fits[key] = out
        return out

    def clear(self) -> None:
        """Forget all states but the first."""
        #: A state: for each started token, longest first, its node, the token before it and
        #: how many tokens fewer than now stood there (plus 2048), packed into one number.
        self.states: list[tuple[int, ...]] = [(2048,)]
        self.numbers = {(2048,): 0}
        self.size = 1 << 16
        self.keys = np.full(self.size, -1, np.int64)
        self.next = np.zeros(self.size, np.int32)
        self.change = np.zeros(self.size, np.int16)
        self.used = 0

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and the change of the number of tokens; see the module's docstring."""
        started, made, gain = [], None, 0
        for x in self.states[state]:
            fewer, last, node = x & 0xFFF, x >> 12 & 0xFFFFFF, x >> 36
            longer, token = self.edges.get(node << 8 | byte, (-1, -1))
            if made is None and token >= 0 and self._fit(last, token):
                made, gain = token, 2049 - fewer
            if longer >= 0:
                started.append((longer << 24 | last, fewer))
        new = (*(a << 12 | (f + gain) for a, f in started), (made + 1) << 12 | 2048)
        if (number := self.numbers.get(new)) is None:
            number = self.numbers[new] = len(self.states)
            self.states.append(new)
        return number, gain

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the open-addressed table, or of the free slot that ends its search."""
        slot = ((keys * 0x9E3779B97F4A7C15) >> np.uint64(20)).astype(np.int64) & (self.size - 1)
        found = self.keys[slot]
        wrong = np.flatnonzero((found != keys.view(np.int64)) & (found >= 0))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & (self.size - 1)
            found = self.keys[slot[wrong]]
            wrong = wrong[(found != keys[wrong].view(np.int64)) & (found >= 0)]
        return slot

    def _insert(self, keys: np.ndarray, states: np.ndarray, changes: np.ndarray) -> None:
        """Add transitions whose keys are distinct and not in the table yet."""
        self.used += len(keys)
        if self.used * 2 > self.size:
            old = np.flatnonzero(self.keys >= 0)
            keys = np.concatenate([keys, self.keys[old].view(np.uint64)])
            states = np.concatenate([states, self.next[old]])
            changes = np.concatenate([changes, self.change[old]])
            while self.used * 2 > self.size:
                self.size *= 4
            self.keys = np.full(self.size, -1, np.int64)
            self.next, self.change = np.zeros(self.size, np.int32), np.zeros(self.size, np.int16)
        while len(keys):
            slot = self._slots(keys)
            self.keys[slot] = keys.view(np.int64)
            done = self.keys[slot] == keys.view(np.int64)
            self.next[slot[done]], self.change[slot[done]] = states[done], changes[done]
            keys, states, changes = keys[~done], states[~done], changes[~done]

    def advance(self, states: np.ndarray, bytes_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes of the token count, for many states and a byte each."""
        keys = (states.astype(np.uint64) << np.uint64(8)) | bytes_
        slot = self._slots(keys)
        new = np.flatnonzero(self.keys[slot] < 0)
        if len(new):
            fresh = np.unique(keys[new])
            made = np.array([self._step(key >> 8, key & 255) for key in fresh.tolist()])
            self._insert(fresh, made[:, 0], made[:, 1])
            slot = self._slots(keys)
        return self.next[slot], self.change[slot]

    def run(self, data: np.ndarray, low: np.ndarray, length: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and token change of each chunk, read from its entry state."""
        order = np.argsort(-length.astype(np.int16), kind="stable")
        low, state = low[order], entry[order].copy()
        gained = np.zeros(len(low), np.int32)
        longer = np.searchsorted(-length[order], -np.arange(int(length.max(initial=0))), "left")
        for i, n in enumerate(longer):
            state[:n], change = self.advance(state[:n], data[low[:n] + i])
            gained[:n] += change
        exits, counts = np.empty_like(state), np.empty_like(gained)
        exits[order], counts[order] = state, gained
        return exits, counts

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of tokens of each text."""
        if self.added and (marks := list(self.added.finditer(data.tobytes()))):
            return self._around(data, bounds, marks)
        if len(self.states) > MOST_STATES:
            self.clear()
        starts = split_starts(data, bounds)
        if not len(starts):
            return np.zeros(len(bounds) - 1, np.int64)
        length = np.diff(np.append(starts, len(data)))
        chunks = -(-length // CHUNK)
        first = np.repeat(np.cumsum(chunks) - chunks, chunks)
        place = np.arange(len(first)) - first
        low = np.repeat(starts, chunks) + place * CHUNK
        size = np.minimum(np.repeat(starts + length, chunks) - low, CHUNK)
        entry = np.zeros(len(low), np.int32)
        exits, gained = self.run(data, low, size, entry)
        later = np.flatnonzero(place)
        while len(wrong := later[exits[later - 1] != entry[later]]):
            entry[wrong] = exits[wrong - 1]
            exits[wrong], gained[wrong] = self.run(data, low[wrong], size[wrong], entry[wrong])
        return segment_sums(gained, np.searchsorted(low, bounds), np.int64)

    def _around(self, data: np.ndarray, bounds: np.ndarray, marks: list) -> np.ndarray:
        """Counts of texts that hold added tokens: each is one token and parts its text."""
        ends = bounds[1:]
        spans = np.array([m.span() for m in marks])
        owner = np.searchsorted(ends, spans[:, 0], "right")
        whole = spans[:, 1] <= ends[owner]
        spans, owner = spans[whole], owner[whole]
        keep = np.ones(len(data), bool)
        for a, b in spans:
            keep[a:b] = False
        left = np.concatenate([[0], np.cumsum(keep)])
        cuts = np.concatenate([bounds[:-1], spans[:, 1]])
        texts = np.concatenate([np.arange(len(ends)), owner])
        order = np.lexsort((cuts, texts))
        parts = np.append(left[cuts[order]], left[-1])
        machine_counts = self._plain(data[keep], parts)
        return np.bincount(texts[order], machine_counts, len(ends)).astype(np.int64) + np.bincount(owner, minlength=len(ends))

    def _plain(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        added, self.added = self.added, None
        try:
            return self.counts(data, bounds)
        finally:
            self.added = added


@functools.lru_cache(2)
def machine(file: str) -> Machine:
    """One machine for each tokenizer file and Python process."""
    return Machine(file)


def count_tokens(df: DataFrame, file: str, text: str = "text", keep: list[str] | None = None, limit: int = 512) -> DataFrame:
    """The kept columns with n_bytes, n_tokens and over_limit (more than `limit` tokens).

    file is the tokenizer file's content. Texts are counted whole, without begin or end
    tokens; added tokens inside a text count as one token each. A null or empty text has 0
    bytes and 0 tokens. Repeated rows stay as they are; a kept column named like a new one
    gives way to it.
    """
    shared = df.sparkSession.sparkContext.broadcast(file)

    def compute(rows, data, bounds):
        n = machine(shared.value).counts(data, bounds)
        return pa.array(np.diff(bounds)), pa.array(n), pa.array(n > limit)

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    return with_text_columns(df, text, df.columns if keep is None else keep, fields, compute)
