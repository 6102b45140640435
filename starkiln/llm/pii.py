"""Detection of personal data: fixed patterns, and a conditional random field for other spellings.

Four kinds are found: e-mail addresses, IP addresses, payment card numbers and
phone numbers. Patterns catch the usual spellings. Others, such as a phone
number without a country code or "ann (at) example (dot) org", are found by a
linear-chain conditional random field over words. Its features are word shapes
(which characters a word holds, how many digits) of a word and its neighbours.
It is trained on the small labelled table below when a job starts, and decoded
with Viterbi in numpy, many stretches of text at a time.

Only words with a digit or "@", and those next to a spelled-out "(at)" or "dot",
can belong to a found span. Labels of all other words are fixed, so the chain falls apart
into the short stretches between them and whole texts are decoded exactly.

Found spans never overlap a pattern's span. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starkiln.llm.texts import TextRun, text_runs, words

KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive quantifiers keep long runs of digits linear; nothing that follows could use what they give back.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Labelled examples, made up for training. A marked part is {kind|text}; the rest is not personal data.
EXAMPLES = """
call me at {phone|(521) 555-0162} before noon
my number is {phone|521-555-0147} or {phone|521.555.0193}
phone: {phone|555 014 7788} ask for the desk
ring {phone|0151 555 0142} after six
fax {phone|(030) 555-0170}, office hours only
tel. {phone|0044 555 010 9922}
write to {email|ann (at) example (dot) org} for details
mail {email|j.doe [at] example [dot] com} please
contact {email|sam at mail dot example dot net} today
reach {email|kim@localhost} inside the network
send it to {email|lee @ example.org} soon
card {card|4000.0012.3456.7899} was charged
pay with {card|5500/0055/5555/5559} exp soon
number {card|3400_0000_0000_009} declined
host {ip|10,20,30,40} did not answer
address {ip|2001:db8:0:12:0:0:3:1} was blocked
the meeting on 2023-04-07 at 10:30 was moved
we paid 1,234.50 for 12 pieces in 2021
version 2.0 replaces version 1.4.3 of the tool
see page 112 of 300, section 4.2.1
licensed under the license, version 2.0.
copyright 2019 2020 2021 the authors
it was at the station at 12 and at 15
he stood at the door with 3 bags
the years 1914 1918 1939 1945 are listed
order 99120034 shipped in 2 boxes
id 5550123456789012345 in the table
key f33e61083db5dbdf4bd2369d2f80176e
chapter 1 2 3 4 5 6 7 8 9 10
a score of 21-19 and 21-17 at the end
between 10.5 and 12.75 percent at most
room 101 at level 3 at 9 am
route 66 and highway 101 at night
1. first 2. second 3. third
the 3rd of 4 runs took 55 s
isbn 978-0-00-000000-2 is out of print
from 1998-2004 it grew by 300 000 people
lines 100-250 and 300-450 changed
token = a1b2c3d4e5f60718
"""
_MARK = re.compile(r"\{(\w+)\|([^}]*)\}")

# Character classes of a word's shape, one bit each.
_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "@", ".", "-", "()", "+", ":", "[]", ",", "/_")
_SPELLED = ("at", "(at)", "[at]", "dot", "(dot)", "[dot]", ".")
_BRACKETED = ("(at)", "[at]", "(dot)", "[dot]")  # make the words next to them candidates; "dot" the three words before too
_N_FEATURES = 3 * 64 + 1


def _shape_table() -> np.ndarray:
    table = np.full(256, 1 << len(_CLASSES), np.uint16)
    for bit, characters in enumerate(_CLASSES):
        table[list(characters.encode())] = 1 << bit
    return table


_SHAPES = _shape_table()
_SPELLED_HASHES = words(next(text_runs(pa.array([" ".join(_SPELLED)])))).hashes
_BRACKETED_HASHES = words(next(text_runs(pa.array([" ".join(_BRACKETED)])))).hashes
_DOT_HASH = _SPELLED_HASHES[_SPELLED.index("dot")]


def word_features(run: TextRun) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, owners, candidates, active): per word a row of active features.

    A word has its class bits, a bucket of its digit count, and its entry among
    the spelled-out words. `active` is boolean with one column per feature, for
    the candidates only: their own features, then the previous and next word's.
    """
    found = words(run)
    if not len(found.starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, np.zeros((0, _N_FEATURES), bool)
    bounds = np.stack([found.starts, found.ends], axis=1).ravel()
    bounds = bounds[:-1] if bounds[-1] == len(run.data) else bounds
    shape = np.bitwise_or.reduceat(_SHAPES[run.data], bounds)[::2]
    owners = found.owners()
    eligible = (shape & 5) > 0
    bracketed, dots = np.flatnonzero(np.isin(found.hashes, _BRACKETED_HASHES)), np.flatnonzero(found.hashes == _DOT_HASH)
    for opening, step in [*((bracketed, k) for k in (-1, 0, 1)), *((dots, k) for k in (-3, -2, -1, 0, 1))]:
        near = opening + step
        near, centre = near[(near >= 0) & (near < len(owners))], opening[(near >= 0) & (near < len(owners))]
        eligible[near[owners[near] == owners[centre]]] = True
    candidates = np.flatnonzero(eligible)

    def own(at: np.ndarray, same_text: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(at), 64), bool)
        at = np.clip(at, 0, len(shape) - 1)
        for bit in range(len(_CLASSES) + 1):
            rows[:, bit] = (shape[at] >> bit) & 1
        digits = np.array([np.count_nonzero((run.data[s:e] >= 48) & (run.data[s:e] <= 57)) for s, e in zip(found.starts[at], found.ends[at])], int)
        rows[np.arange(len(at)), 16 + np.minimum(digits, 20)] = True
        for k, value in enumerate(_SPELLED_HASHES):
            rows[:, 40 + k] = found.hashes[at] == value
        rows[~same_text] = False
        rows[~same_text, 63] = True
        return rows

    here = owners[candidates]
    before = (candidates > 0) & (owners[candidates - 1] == here)
    after = (candidates + 1 < len(owners)) & (owners[np.minimum(candidates + 1, len(owners) - 1)] == here)
    active = np.concatenate(
        [own(candidates, np.ones(len(candidates), bool)), own(candidates - 1, before), own(candidates + 1, after), np.ones((len(candidates), 1), bool)], axis=1
    )
    return found.starts, found.ends, owners, candidates, active


@dataclass
class ChainModel:
    """Weights (feature, label) and transitions (label, label); label 0 is none."""

    weights: np.ndarray
    transitions: np.ndarray


def _stretches(candidates: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, length) of the runs of neighbouring candidate words inside one text."""
    if not len(candidates):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.flatnonzero((np.diff(candidates) != 1) | (np.diff(owners[candidates]) != 0)) + 1
    first = np.concatenate(([0], breaks))
    return first, np.diff(np.append(first, len(candidates)))


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train_chain(examples: str = EXAMPLES, steps: int = 300, rate: float = 0.3, decay: float = 2e-3) -> ChainModel:
    """Maximise the conditional likelihood of the labelled table by gradient steps.

    Words around a stretch have the label none, which enters as a transition
    from none at its start and to none at its end.
    """
    plain, marks = [], []
    for line in examples.strip().split("\n"):
        text, spans, at = "", [], 0
        for m in _MARK.finditer(line):
            text += line[at : m.start()]
            spans.append((len(text), len(text) + len(m[2]), KINDS.index(m[1]) + 1))
            text, at = text + m[2], m.end()
        plain.append(text + line[at:])
        marks.append(spans)
    run = next(text_runs(pa.array(plain)))
    starts, ends, owners, candidates, active = word_features(run)
    labels = np.zeros(len(candidates), int)
    for k, word in enumerate(candidates):
        offset = starts[word] - run.starts[owners[word]]
        labels[k] = next((kind for a, b, kind in marks[owners[word]] if a <= offset < b), 0)
    x, n = active.astype(float), len(KINDS) + 1
    weights, moves = np.zeros((x.shape[1], n)), np.zeros((n, n))
    first, length = _stretches(candidates, owners)
    speed_w, speed_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(steps):
        scores = x @ weights
        grad_scores, grad_moves = np.zeros_like(scores), np.zeros_like(moves)
        for f, size in zip(first, length):
            s, y = scores[f : f + size], labels[f : f + size]
            forward, backward = np.empty_like(s), np.empty_like(s)
            forward[0], backward[-1] = moves[0] + s[0], moves[:, 0]
            for t in range(1, size):
                forward[t] = s[t] + _log_sum(forward[t - 1][:, None] + moves, 0)
            for t in range(size - 2, -1, -1):
                backward[t] = _log_sum(moves + s[t + 1] + backward[t + 1], 1)
            total = _log_sum(forward[-1] + moves[:, 0], 0)
            chance = np.exp(forward + backward - total)
            grad_scores[f : f + size] -= chance
            grad_scores[f + np.arange(size), y] += 1
            grad_moves[0] -= chance[0]
            grad_moves[:, 0] -= chance[-1]
            grad_moves[0, y[0]] += 1
            grad_moves[y[-1], 0] += 1
            for t in range(1, size):
                grad_moves -= np.exp(forward[t - 1][:, None] + moves + s[t] + backward[t] - total)
                grad_moves[y[t - 1], y[t]] += 1
        grad_w, grad_m = x.T @ grad_scores / len(first) - decay * weights, grad_moves / len(first) - decay * moves
        speed_w, speed_m = speed_w + grad_w**2, speed_m + grad_m**2
        weights, moves = weights + rate * grad_w / np.sqrt(speed_w), moves + rate * grad_m / np.sqrt(speed_m)
    return ChainModel(weights, moves)


def decode(model: ChainModel, active: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The most likely label of every candidate; stretches of similar length go together."""
    labels = np.zeros(len(active), np.int64)
    scores = active @ model.weights
    order = np.argsort(length, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
        size, rows = int(length[group[0]]), first[group]
        best = model.transitions[0] + scores[rows]
        back = np.zeros((size, len(group), best.shape[1]), np.int8)
        for t in range(1, size):
            options = best[:, :, None] + model.transitions
            back[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[rows + t]
        state = (best + model.transitions[:, 0]).argmax(axis=1)
        for t in range(size - 1, -1, -1):
            labels[rows + t] = state
            state = back[t][np.arange(len(group)), state]
    return labels


def _passes_luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 if d > 4 else d * 2 for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern; only the characters around each "@" are looked at."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            yield match.span()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """The spans of each kind's pattern, in code points."""
    found: dict[str, list[tuple[int, int]]] = {"email": list(_emails(text)), "ip": [], "card": [], "phone": []}
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37:
            digits = [int(c) for c in m[0] if c.isdigit()]
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def chain_spans(model: ChainModel, run: TextRun) -> dict[int, list[tuple[str, int, int]]]:
    """Per text of the run: (kind, first byte, last byte) found by the random field."""
    starts, ends, owners, candidates, active = word_features(run)
    first, length = _stretches(candidates, owners)
    labels = decode(model, active, first, length)
    found: dict[int, list[tuple[str, int, int]]] = {}
    for f, size in zip(first.tolist(), length.tolist()):
        part = labels[f : f + size]
        if not part.any():
            continue
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if part[a]:
                text = int(owners[candidates[f]])
                base = run.starts[text]
                span = (KINDS[part[a] - 1], int(starts[candidates[f + a]] - base), int(ends[candidates[f + b - 1]] - base))
                found.setdefault(text, []).append(span)
    return found


# What a span of the random field must hold to count, besides its label: digits from and to.
_DIGITS = {"email": (0, 99), "ip": (4, 32), "card": (13, 19), "phone": (9, 15)}
_ADDRESS = re.compile(r"\S\s*(?:@|[(\[]at[)\]]|\sat\s.*\sdot\s)\s*\S")
_SEPARATED = re.compile(r"(?:[0-9a-fA-F]+[.,:]+){3}[0-9a-fA-F]+")
_TRIM = " \t\r\n.,;:!?\"'$%&*#"


def _span_text(kind: str, text: str, data: bytes, start: int, end: int) -> tuple[int, int] | None:
    """The span in code points without punctuation around it, or None if it can't be of its kind."""
    a = len(data[:start].decode())
    part = data[start:end].decode()
    a += len(part) - len(part.lstrip(_TRIM))
    part = part.strip(_TRIM)
    digits = sum(c in "0123456789" for c in part)
    low, high = _DIGITS[kind]
    if not part or not low <= digits <= high:
        return None
    if kind == "ip" and not _SEPARATED.search(part):
        return None
    if kind == "email" and not _ADDRESS.search(part):
        return None
    return a, a + len(part)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, pattern counts per kind, a digest of the pattern spans, and all spans.

    Spans read kind:start:end in code points, end exclusive, ordered by kind
    (email, ip, card, phone) and start, joined by commas.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_chain())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for part in text_runs(batch.column(1)) for row in _rows(shared.value, part)]
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:4]], *[pa.array(c, pa.string()) for c in columns[4:]]],
                names=[id_col, *[f"n_{k}" for k in KINDS], "base_sha256", "spans"],
            )

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {counts}, base_sha256 string, spans string"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _rows(model: ChainModel, run: TextRun) -> Iterator[tuple]:
    more = chain_spans(model, run)
    for i, (start, end) in enumerate(zip(run.starts.tolist(), run.ends.tolist())):
        data = run.data[start:end].tobytes()
        text = data.decode()
        base = pattern_spans(text)
        taken = [span for spans in base.values() for span in spans]
        every = {kind: list(spans) for kind, spans in base.items()}
        for kind, a, b in more.get(i, []):
            span = _span_text(kind, text, data, a, b)
            if span and not any(span[0] < e and s < span[1] for s, e in taken):
                every[kind].append(span)
        yield (*[len(base[k]) for k in KINDS], hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(every))


def _joined(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))
