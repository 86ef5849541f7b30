"""Finding secrets in texts: fixed patterns, and a character network for what they leave.

Candidates are long runs of key characters. A small convolutional network in numpy reads each with its
surroundings. It is trained on findings of the patterns and on the ordinary long words, numbers, links
and names of the same texts, so it learns where and how secrets are written and can add those that no
pattern covers. Its threshold finds at least a given share of held-out secrets, and whatever is more likely
a secret than not.

All candidates of all texts take part. They are dealt out into parts of some thousands; in each round every
part trains a copy of the network, and the copies are averaged. Scores of held-out candidates are counted
by bins, so the driver gets no more of them however many there are.
"""

from __future__ import annotations

import hashlib
import re
import warnings
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import derive
from quarry.llm.token_files import new_folder

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "learned")
#: At least as short as what ASSIGN accepts; a full stop at either end belongs to the sentence.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-]")

#: Candidates per part, at least, where there are enough, and rounds of training and passes over a part.
PART = 16384
ROUNDS = PASSES = 6
#: Bins per unit of the logit when scores are counted; logits lie between -30 and 30.
FINE, LIMIT = 1000, 30
#: Characters read before a candidate, from its start, up to its end and after it, and in total.
BEFORE, FIRST, LAST, AFTER = 24, 20, 8, 12
WIDTH = BEFORE + FIRST + LAST + AFTER
FILTERS, SPAN, CLASSES = 16, 5, 12
#: Steps of training per part at least, of 64 candidates each.
STEPS = 1500
#: Where filters respond before, inside and after a candidate.
CUTS = 0, BEFORE - SPAN + 1, WIDTH - AFTER - SPAN + 1, WIDTH - SPAN + 1
PARTS = tuple(map(slice, CUTS, CUTS[1:]))
RECALL = 0.98


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by start and then kind."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def overlaps(spans: list[tuple[int, int]], known: list[tuple[str, int, int]]) -> list[bool]:
    """For each span, whether one of ``known`` (by start) overlaps it."""
    starts, ends = [a for _, a, _ in known], [0, *accumulate((b for _, _, b in known), max)]
    return [ends[bisect_left(starts, b)] > a for a, b in spans]


def char_classes() -> np.ndarray:
    """Class of each Latin-1 character: blank, hex letters, other letters and digits by case, signs."""
    table = np.full(256, 11, np.int8)
    groups = (" \t\n\r", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", ":=", "\"'`", "+/_-", ".,;", "@")
    for n, group in enumerate(groups):
        for c in group:
            table[ord(c)] = n
    return table


CHAR_CLASSES = char_classes()


def windows(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Character classes of what stands before each span, of its start and end, and of what follows it."""
    cut = [text[max(0, a - BEFORE) : a].rjust(BEFORE) + text[a : min(b, a + FIRST)].ljust(FIRST) + text[b - LAST : b] + text[b : b + AFTER].ljust(AFTER) for a, b in spans]
    return CHAR_CLASSES[np.frombuffer("".join(cut).encode("latin-1", "replace"), np.uint8)].reshape(-1, WIDTH)


class Network:
    """One convolution over character classes, the greatest response of each filter before, inside and
    after the candidate, and a logistic output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.w = rng.normal(0, 0.2, (SPAN * CLASSES, FILTERS))
        self.b = np.zeros(FILTERS)
        self.v = rng.normal(0, 0.2, len(PARTS) * FILTERS)
        self.c = 0.0
        self.threshold = 1.1

    def responses(self, x: np.ndarray) -> np.ndarray:
        w = self.w.astype(np.float32).reshape(SPAN, CLASSES, FILTERS)
        out = w[0].take(x[:, : WIDTH - SPAN + 1], axis=0)
        for i in range(1, SPAN):
            out += w[i].take(x[:, i : WIDTH - SPAN + 1 + i], axis=0)
        return out + self.b.astype(np.float32)

    def output(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(top.reshape(len(top), -1) @ self.v + self.c, -LIMIT, LIMIT)))

    def scores(self, x: np.ndarray) -> np.ndarray:
        found = [np.zeros(0)]
        for i in range(0, len(x), 256):
            out = self.responses(x[i : i + 256])
            found.append(self.output(np.maximum(np.stack([out[:, p].max(1) for p in PARTS], 1), 0)))
        return np.concatenate(found)

    def parameters(self) -> np.ndarray:
        return np.concatenate([self.w.ravel(), self.b, self.v, [self.c]])

    def take(self, values: np.ndarray) -> None:
        """Set all parameters from one row, as ``parameters`` gives them."""
        self.w, self.b, self.v, c = (v.copy() for v in np.split(values, np.cumsum([self.w.size, self.b.size, self.v.size])))
        self.w, self.c = self.w.reshape(-1, FILTERS), float(c[0])

    def fit(self, x: np.ndarray, y: np.ndarray, share: float | None = None, rounds: int = 1, seed: int = 2, rate: float = 0.1) -> float:
        """Do one of ``rounds`` equal shares of the training, and return how much the candidates weigh.

        Secrets and others weigh the same in total, where ``share`` of all candidates are secrets.
        """
        rng = np.random.default_rng(seed)
        share = y.mean() if share is None else share
        weight = np.where(y, 0.5 / share, 0.5 / (1 - share))
        for _ in range(-(-max(PASSES, STEPS * 64 // len(x)) // rounds)):
            for some in np.array_split(rng.permutation(len(x)), -(-len(x) // 64)):
                seen = x[some]
                out = self.responses(seen)
                at = np.stack([p.start + out[:, p].argmax(1) for p in PARTS], 1)
                top = np.maximum(np.take_along_axis(out, at, 1), 0)
                error = (self.output(top) - y[some]) * np.minimum(weight[some], 20) / len(some)
                back = (error[:, None] * self.v).reshape(top.shape) * (top > 0)
                self.v -= rate * error @ top.reshape(len(some), -1)
                self.c -= rate * error.sum()
                read = seen[np.arange(len(some))[:, None, None, None], at[..., None] + np.arange(SPAN)]
                entry = (np.arange(SPAN) * CLASSES + read) * FILTERS + np.arange(FILTERS)[:, None]
                self.w -= rate * np.bincount(entry.ravel(), np.repeat(back.ravel(), SPAN), self.w.size).reshape(self.w.shape)
                self.b -= rate * back.sum((0, 1))
        return float(weight.sum())

    def calibrate(self, z: np.ndarray, secrets: np.ndarray, others: np.ndarray, recall: float) -> None:
        """Make scores the share of secrets among candidates that look alike (Platt scaling), and set the threshold.

        ``secrets`` and ``others`` count held-out candidates at each logit of ``z``, which ascends. Slope and
        offset are fitted by Newton's method with halved steps; targets just off 0 and 1 keep them finite
        where the classes part. The threshold finds the share ``recall`` of the secrets, and
        all candidates that are more likely secrets than not.
        """
        least = z[np.searchsorted(np.cumsum(secrets), int((1 - recall) * secrets.sum()), side="right")]
        weight = secrets + others
        goal = (secrets * (secrets.sum() + 1) / (secrets.sum() + 2) + others / (others.sum() + 2)) / weight
        weight, z = weight / weight.sum(), np.stack([z, np.ones(len(z))], 1)
        loss = lambda line: weight @ (np.logaddexp(0, z @ line) - goal * (z @ line))
        line = np.array([1.0, 0.0])
        for _ in range(50):
            q = 1 / (1 + np.exp(-(z @ line)))
            step = np.linalg.solve((z * (weight * q * (1 - q))[:, None]).T @ z + 1e-9 * np.eye(2), z.T @ (weight * (q - goal)))
            while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
                step /= 2
            line -= step
        slope = max(line[0], 1e-3)  # the order of scores stays
        self.v, self.c = self.v * slope, self.c * slope + line[1]
        # half a bin lower, so that no candidate counted there is missed by rounding
        self.threshold = min(0.5, float(1 / (1 + np.exp(-np.clip((least - 0.5 / FINE) * slope + line[1], -LIMIT, LIMIT)))))


def read_candidates(seen: bytes, secret: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(seen, np.int8).reshape(-1, WIDTH), np.frombuffer(secret, np.uint8) > 0


def all_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of ``text``, stored with one row per document that has any: their windows (``seen``),
    whether a pattern's match overlaps them (``secret``, a byte each), how many are secrets and how many
    are not, and a hash of the text."""

    def make():
        def one(text):
            spans = candidates(text or "")
            secret = overlaps(spans, known_secrets(text or ""))
            return windows(text or "", spans).tobytes(), bytes(secret), sum(secret), len(secret) - sum(secret)

        return lambda texts: list(zip(*map(one, texts.to_pylist()))) or [[]] * 4

    found = derive(docs.select("text", F.xxhash64("text").alias("hash")), make, "seen binary, secret binary, secrets int, others int", drop=("text",))
    return stored(found.where("secrets + others > 0"))


def stored(df: DataFrame) -> DataFrame:
    path = new_folder(df.sparkSession, "secret-candidates")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with all held-out candidates of a task, and one with the others."""
    found = {True: ([], []), False: ([], [])}
    for batch in batches:
        for held, seen, secret in zip(*(c.to_pylist() for c in batch.columns)):
            found[held][0].append(seen)
            found[held][1].append(secret)
    rows = [(held, b"".join(seen), b"".join(secret)) for held, (seen, secret) in found.items() if seen]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["held", "seen", "secret"])


def train_round(network: Network, share: float, seed: int):
    """Train a copy of the network on each part; a row per task with their weighted sum and their weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, total, weight = network.parameters(), 0, 0.0
        for batch in batches:
            for seen, secret in zip(*(c.to_pylist() for c in batch.columns)):
                network.take(start)
                mass = network.fit(*read_candidates(seen, secret), share, ROUNDS, seed)
                total, weight = total + mass * network.parameters(), weight + mass
        if weight:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([weight])], names=["total", "weight"])

    return run


def count_scores(network: Network):
    """Secrets and other candidates per bin of the logit, a row per bin and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * LIMIT * FINE + 1), np.int64)
        for batch in batches:
            for seen, secret in zip(*(c.to_pylist() for c in batch.columns)):
                x, y = read_candidates(seen, secret)
                p = network.scores(x)
                at = np.rint((np.log(p / (1 - p)) + LIMIT) * FINE).astype(np.int64).clip(0, counts.shape[1] - 1)
                for row, some in zip(counts, (at[y], at[~y])):
                    row += np.bincount(some, minlength=len(row))
        used = np.flatnonzero(counts.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (used, *counts[:, used])], names=["bin", "secrets", "others"])

    return run


def train_detector(docs: DataFrame, recall: float = RECALL, text_col: str = "text") -> Network | None:
    """Fit a network on all candidates in ``docs``.

    A candidate is a secret if a pattern's match overlaps it. A third of the texts is held out to
    calibrate the scores and to set the threshold, which finds the share ``recall`` of their secrets; equal
    texts are held out together. Where fewer than two different texts hold secrets, or fewer than two
    harmless candidates, there is nothing to learn from: a warning says so, and the result is None.
    """
    found = all_candidates(docs.select(F.col(text_col).alias("text")))
    h, kinds = F.col("hash"), ("secrets", "others")
    ends = found.agg(*(f(F.when(F.col(k) > 0, h)) for f in (F.min, F.max) for k in kinds)).first()
    # of few texts of a kind, the first is held out and the last is not
    first, last = ([v for v in some if v is not None] for some in (ends[:2], ends[2:]))
    found = found.withColumn("held", ((F.pmod(h, F.lit(3)) == 1) | h.isin(first)) & ~h.isin(last))
    sums = {r.held: (r.secrets, r.others) for r in found.groupBy("held").agg(*(F.sum(k).alias(k) for k in kinds)).collect()}
    secrets, others = (sum(n) for n in zip(*sums.values())) if sums else (0, 0)
    if len(sums) < 2 or not all(n for pair in sums.values() for n in pair):
        warnings.warn(f"no network for secrets: {secrets} known secrets and {others} harmless candidates are too few to train and test one", stacklevel=2)
        return None
    n_parts = max(1, sum(sums[False]) // PART)
    parts = stored(found.select("held", "seen", "secret").repartition(n_parts).mapInArrow(pack_parts, "held boolean, seen binary, secret binary"))
    held, learn = (parts.where(c).select("seen", "secret") for c in ("held", "not held"))
    network, share = Network(), sums[False][0] / sum(sums[False])
    for n in range(ROUNDS):
        made = learn.mapInArrow(train_round(network, share, n), "total binary, weight double").collect()  # a row per task
        network.take(sum(np.frombuffer(r.total) for r in made) / sum(r.weight for r in made))
    bins = held.mapInArrow(count_scores(network), "bin long, secrets long, others long")
    bins = bins.groupBy("bin").agg(*(F.sum(k).alias(k) for k in kinds)).orderBy("bin").toPandas()
    network.calibrate(bins.bin.to_numpy() / FINE - LIMIT, bins.secrets.to_numpy(), bins.others.to_numpy(), recall)
    return network


def find_secrets(docs: DataFrame, network: Network | None, text_col: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the secrets found in whole texts.

    New columns: ``n_assign``, ``n_access``, ``n_hex`` (pattern matches per kind), ``base_sha256``
    (digest of these as ``spans`` writes them), ``spans`` (``kind:start:end`` in characters, end
    exclusive, by start and then kind, comma-joined; those the network adds are ``learned``) and
    ``masked_text``, in which each stretch of secrets is replaced by ``[secret]``. Null texts count as
    empty; their masked text is null.
    """

    def make():
        def one(text, known, more):
            spans = sorted(known + more, key=lambda s: (s[1], KINDS.index(s[0]))) if more else known
            counts = [sum(k == kind for k, _, _ in known) for kind in KINDS[:3]]
            told = lambda some: ",".join(f"{k}:{a}:{b}" for k, a, b in some)
            return *counts, hashlib.sha256(told(known).encode()).hexdigest(), told(spans), mask(text, spans)

        def work(texts):
            texts = texts.to_pylist()
            known = [known_secrets(t or "") for t in texts]
            more = [[] for _ in texts]
            if network:
                for n, text in enumerate(texts):
                    spans = candidates(text or "")
                    more[n] = [s for s, x in zip(spans, overlaps(spans, known[n])) if not x]
                scores = iter(network.scores(np.concatenate([windows(t or "", m) for t, m in zip(texts, more)])).tolist() if texts else ())
                more = [[("learned", a, b) for a, b in m if next(scores) >= network.threshold] for m in more]
            return list(zip(*map(one, texts, known, more))) or [[]] * 6

        return work

    return derive(docs, make, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, masked_text string", (text_col,), drop)


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for _, a, b in spans:
        if a >= at:
            out += [text[at:a], "[secret]"]
        at = max(at, b)
    return "".join([*out, text[at:]])
