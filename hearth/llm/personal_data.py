"""Personal data in whole texts: fixed patterns, and a conditional random field for the rest.

E-mail addresses, IP addresses, payment card and phone numbers follow patterns. Names and
secrets (passwords, keys, tokens) show by their words' shapes and the words before them; a
linear-chain conditional random field over those features marks them. It is trained from a
small labelled table that is made here, and decoded by Viterbi for many sentences at once.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from hearth.llm.arrays import with_text_columns
from hearth.llm.words import LOWER, word_hashes, word_places

PATTERNS = ("email", "ip", "card", "phone")
LABELS = ("other", "name", "secret")
#: What follows an address's local part; the part itself is read backwards from the @.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A match of these never starts inside a run of digits, as the run's start would match too.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

TITLES = "mr mrs ms dr".split()
CUES = (
    "name named called dear sincerely regards contact signed i am is my "
    "token password passwd pwd secret key api_key apikey access_token bearer credential passphrase pin"
).split()
_BYTES = np.arange(256)
KINDS = (
    (_BYTES >= 0x30) & (_BYTES <= 0x39),
    (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80),
)
STOP = np.isin(_BYTES, list(b".!?"))
EDGES = "\"'`()[]{}<>,.;:!?*$%&#"
SHAPES = 512


def _passes(digits: str) -> bool:
    """The check digit of payment cards."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all pattern matches, by kind and then by start."""
    found, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        if start < m.start():
            found.append(("email", start, last := m.end()))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _cue_hashes() -> np.ndarray:
    """Sorted hashes of the cue words, also with a sign after them that ends no sentence."""
    cues = [c + sign for c in CUES for sign in ("", ":", "=", ",")] + [t + sign for t in TITLES for sign in ("", ".")] + ["=", ":"]
    data = np.frombuffer(" ".join(cues).encode(), np.uint8)
    ends = np.cumsum([len(c) + 1 for c in cues]) - 1
    return np.sort(word_hashes(data, np.append(0, ends[:-1] + 1), ends))


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end of each word, numbers of its features, and where sentences begin."""
    starts, ends, counts = word_places(data, bounds)
    size = ends - starts
    digits, upper, lower = (np.diff(np.append(0, np.cumsum(k[data]))[np.stack([starts, ends])], axis=0)[0] for k in KINDS)
    length = np.searchsorted([2, 4, 8, 13, 21, 33], size, "right")
    shape = length * 64 + (digits > 0) * 32 + (digits * 2 > size) * 16 + (upper > 0) * 8 + (upper > 1) * 4 + (lower > 0) * 2
    shape += digits + upper + lower + 2 < size
    cues = _cue_hashes()
    hashes = word_hashes(LOWER[data], starts, ends)
    at = np.searchsorted(cues, hashes).clip(max=len(cues) - 1)
    cue = np.where(cues[at] == hashes, at + 1, 0)
    first = counts[:-1][np.diff(counts) > 0]
    begin = np.zeros(len(starts) + 1, bool)
    begin[1:] = STOP[data[ends - 1]] & (cue == 0)
    begin = begin[:-1]
    begin[first] = True

    def before(values: np.ndarray) -> np.ndarray:
        out = np.append(0, values[:-1])[: len(values)]
        out[first] = 0
        return out

    one = before(cue)
    many = len(cues) + 1
    numbers = [shape, SHAPES + before(shape + 0), 2 * SHAPES + cue, 2 * SHAPES + many + one, 2 * SHAPES + 2 * many + before(one)]
    # A word's own shape also counts together with whether a cue stands close before it.
    near = SHAPES * ((one > 0) | (before(one) > 0) | (before(before(one)) > 0))
    numbers.append(2 * SHAPES + 3 * many + near + shape)
    return starts, ends, np.stack(numbers), begin, counts


@dataclass
class Field:
    """Weights of a linear-chain conditional random field."""

    words: np.ndarray  # by feature and label
    steps: np.ndarray  # by label and next label


def labelled_table(rows: int = 1500, seed: int = 7) -> list[tuple[str, str]]:
    """Short texts with a label for each word, n, s or -. All names and secrets are made up."""
    rng = random.Random(seed)
    letters, hexes = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
    word = lambda: "".join(rng.choices(letters, k=rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 14, 20, 36])))
    name = lambda: "".join(rng.choices(letters, k=rng.randint(3, 9))).capitalize()
    secret = lambda: rng.choice(["", '"', "'"]) + "".join(rng.choices(rng.choice([hexes, hexes + letters + letters.upper()]), k=rng.choice([12, 16, 20, 24, 32, 40, 64]))) + rng.choice(["", '"', "'", "."])
    number = lambda: "".join(rng.choices("0123456789", k=rng.choice([1, 2, 4, 6, 10, 16]))) + rng.choice(["", ".", ",", "%"])
    plain = lambda: rng.choices([word(), word().capitalize(), word().upper(), word() + rng.choice(".,;:!?"), number(), word() + rng.choice(["***", "$$$", "!!", "-x"]), word() + "." + number() + "-" + word()], [10, 3, 1, 3, 1, 1, 0.3])[0]
    out = []
    for _ in range(rows):
        parts = [(plain(), "-") for _ in range(rng.randint(0, 6))]
        kind = rng.random()
        if kind < 0.3:
            cue = rng.choice(["token =", "password:", "password =", "secret key =", "api_key =", "key:", "Bearer", "token:", "my password is", "apikey ="])
            parts += [(c, "-") for c in cue.split()] + [(secret(), "s")]
        elif kind < 0.55:
            cue = rng.choice(["Mr.", "Mrs.", "Dr.", "my name is", "My name is", "Dear", "contact", "named", "called", "regards,", "I am"])
            parts += [(c, "-") for c in cue.split()] + [(name(), "n") for _ in range(rng.randint(1, 2))]
        elif kind < 0.75:
            parts += [(c, "-") for c in rng.choice(["the key is", "a token of", "is", "my", "name of the", "the password for", "I am", "called the", "="]).split()]
        parts += [(plain(), "-") if i or kind >= 0.55 else (word(), "-") for i in range(rng.randint(1, 6))]
        out.append((" ".join(p for p, _ in parts), "".join(x for _, x in parts)))
    return out


def train(table: list[tuple[str, str]] | None = None, rounds: int = 120) -> Field:
    """Fit the field to labelled texts by gradient steps on their likelihood."""
    table = labelled_table() if table is None else table
    texts = [t.encode() for t, _ in table]
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    _, _, numbers, _, counts = features(np.frombuffer(b"".join(texts), np.uint8), bounds)
    labels = np.array(["-ns".index(x) for _, row in table for x in row])
    size, n = np.diff(counts), len(LABELS)
    place = np.arange(int(size.max()))
    inside = place < size[:, None]
    at = np.where(inside, counts[:-1, None] + place, 0)
    width = int(numbers.max()) + 2 * SHAPES
    words, steps = np.zeros((width, n)), np.zeros((n, n))
    squares = [np.full_like(words, 1e-8), np.full_like(steps, 1e-8)]
    truth = np.eye(n)[labels]
    both = inside[:, 1:]
    pairs = np.zeros((n, n))
    np.add.at(pairs, (labels[at[:, :-1]][both], labels[at[:, 1:]][both]), 1)
    for _ in range(rounds):
        score = words[numbers].sum(0)[at]
        forward, backward = score.copy(), np.zeros_like(score)
        for t in place[1:]:
            new = score[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1)
            forward[:, t] = np.where(inside[:, t, None], new, forward[:, t - 1])
            k = len(place) - 1 - t
            new = np.logaddexp.reduce(steps + (score[:, k + 1] + backward[:, k + 1])[:, None], axis=2)
            backward[:, k] = np.where(inside[:, k + 1, None], new, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        share = np.exp(forward + backward - total[:, None, None])[inside]
        joint = forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None] - total[:, None, None, None]
        change = [np.zeros_like(words), pairs - np.exp(joint[both]).sum(0) - 0.1 * steps]
        for row in numbers:
            np.add.at(change[0], row, truth - share)
        change[0] -= 0.1 * words
        for weights, square, step in zip((words, steps), squares, change):
            square += step**2
            weights += 0.5 * step / np.sqrt(square)
    return Field(words.astype(np.float32), steps.astype(np.float32))


def decode(field: Field, numbers: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Most likely label of each word; all sentences advance together, a word a step."""
    n = numbers.shape[1]
    first = np.flatnonzero(begin)
    size = np.diff(np.append(first, n))
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    score = field.words[numbers[0]]
    for row in numbers[1:]:
        score += field.words[row]
    back = np.zeros((n, len(LABELS)), np.uint8)
    longer = np.searchsorted(-size, -np.arange(int(size.max(initial=0))), "left")
    for t in range(1, len(longer)):
        at = first[: longer[t]] + t
        ways = score[at - 1][:, :, None] + field.steps
        back[at] = ways.argmax(1)
        score[at] += ways.max(1)
    labels = np.zeros(n, np.uint8)
    last = first + size - 1
    labels[last] = score[last].argmax(1)
    for t in range(len(longer) - 1, 0, -1):
        at = first[: longer[t]] + t
        labels[at - 1] = back[at, labels[at]]
    return labels


def _marked(field: Field, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
    """Text number, kind and byte places of each run of words with a label."""
    starts, ends, numbers, begin, counts = features(data, bounds)
    if not len(starts):
        return
    labels = decode(field, numbers, begin)
    found = np.flatnonzero(labels)
    owner = np.searchsorted(counts, found, "right") - 1
    run: list[int] = []
    for i, text in zip(found.tolist(), owner.tolist()):
        if run and i == run[2] + 1 and text == run[0] and labels[i] == run[3]:
            run[2] = i
            continue
        if run:
            yield run[0], LABELS[run[3]], int(starts[run[1]] - bounds[run[0]]), int(ends[run[2]] - bounds[run[0]])
        run = [text, i, i, int(labels[i])]
    if run:
        yield run[0], LABELS[run[3]], int(starts[run[1]] - bounds[run[0]]), int(ends[run[2]] - bounds[run[0]])


def find_personal_data(df: DataFrame, field: Field, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns with counts of each kind of personal data, base_spans and spans.

    Spans read kind:start:end in code points, the end exclusive, by kind and then by start.
    base_spans has those of the patterns, spans also the names and secrets that the field
    marks outside of them. Null and empty texts have none. A kept column named like a new
    one gives way to it.
    """
    shared = df.sparkSession.sparkContext.broadcast(field)
    kinds = (*PATTERNS, *LABELS[1:])

    def compute(rows, data, bounds):
        marked: dict[int, list[tuple[str, int, int]]] = {}
        for i, *span in _marked(shared.value, data, bounds):
            marked.setdefault(i, []).append(tuple(span))
        numerals = np.append(0, np.cumsum(KINDS[0][data] | (data == 0x40)))
        hints = np.diff(numerals[bounds]) > 0
        counts, base, spans = np.zeros((len(kinds), len(hints)), np.int64), [""] * len(hints), [""] * len(hints)
        for i in sorted({*np.flatnonzero(hints).tolist(), *marked}):
            raw = data[bounds[i] : bounds[i + 1]].tobytes()
            whole = raw.decode("utf-8", "replace")
            found = pattern_spans(whole)
            base[i] = ",".join("%s:%d:%d" % s for s in found)
            more = []
            for kind, low, high in marked.get(i, ()):
                start = len(raw[:low].decode("utf-8", "replace"))
                words = raw[low:high].decode("utf-8", "replace")
                start += len(words) - len(words.lstrip(EDGES))
                end = start + len(words.strip(EDGES))
                if start < end and all(end <= s or e <= start for _, s, e in found):
                    more.append((kind, start, end))
            found += sorted(more, key=lambda s: (kinds.index(s[0]), s[1]))
            spans[i] = ",".join("%s:%d:%d" % s for s in found)
            for kind, _, _ in found:
                counts[kinds.index(kind), i] += 1
        return *map(pa.array, counts), pa.array(base, pa.string()), pa.array(spans, pa.string())

    fields = [StructField(f"n_{k}", LongType()) for k in kinds]
    fields += [StructField("base_spans", StringType()), StructField("spans", StringType())]
    return with_text_columns(df, text, df.columns if keep is None else keep, fields, compute)
