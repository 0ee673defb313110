"""Find secrets in texts by fixed patterns and a character network.

The patterns find assignments to names like ``password``, access keys and long hexadecimal
strings.  Every long run of key characters is a candidate: a small convolutional network
slides over the whole run and the characters on both sides, and the best place counts.  It
adds the candidates that look like secrets and are not found by a pattern.  The network is
trained on labelled findings, and its threshold is the highest that keeps the wanted recall
on findings held back from training.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.text import slices
from forumlens.sources.sinks import fresh_dir, write_new

KINDS = ("assign", "access", "hex", "model")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
AROUND, WIDTH = 20, 64  # characters read on each side of a candidate, and by the network at once
STEP = WIDTH - 2 * AROUND  # any 40 characters in a row lie in one window
INSIDE = bytes(c | 128 for c in range(256))
SAMPLE = 3_000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the fixed patterns find, in order."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def in_context(text: str, start: int, end: int) -> bytes:
    """A candidate, its characters marked by the high bit, with those around it, padded to full windows."""
    line = (text[max(0, start - AROUND):start].rjust(AROUND).encode("ascii", "replace")
            + text[start:end].encode("ascii", "replace").translate(INSIDE) + text[end:end + AROUND].encode("ascii", "replace"))
    return line.ljust(WIDTH + max(0, -(-(end - start + 2 * AROUND - WIDTH) // STEP)) * STEP)


def _codes(windows: np.ndarray) -> np.ndarray:
    """Printable characters by code, white space as one; those of the candidate apart from those around it."""
    return np.maximum((windows & 127).astype(np.int64) - 31, 0) + 97 * (windows >> 7)


class Network:
    """Embedding, one convolution over five characters, the maximum over all places, and a logistic output."""

    SPAN, WIDE, FILTERS = 5, 8, 24

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.w = [rng.normal(0, 0.3, (194, self.WIDE)), rng.normal(0, 0.2, (self.SPAN * self.WIDE, self.FILTERS)),
                  np.zeros(self.FILTERS), rng.normal(0, 0.2, self.FILTERS), np.zeros(1)]
        self.w = [w.astype(np.float32) for w in self.w]
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, codes: np.ndarray) -> tuple:
        places = np.lib.stride_tricks.sliding_window_view(codes, self.SPAN, axis=1)
        rows = self.w[0][places].reshape(len(codes), places.shape[1], -1)
        active = rows @ self.w[1] + self.w[2]
        top = active.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(active, top[:, None], 1)[:, 0], 0)
        return places, rows, top, pooled, pooled @ self.w[3] + self.w[4][0]

    def fit(self, windows: list[bytes], labels: list[int], epochs: int = 12, rate: float = 0.01, min_recall: float = 0.97) -> "Network":
        """Train on four fifths; calibrate and set the threshold on the rest."""
        codes, y = _codes(np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH)), np.array(labels, np.float32)
        order = np.random.default_rng(2).permutation(len(y))
        held, order = order[::5], np.setdiff1d(order, order[::5])
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.w]
        rng, step = np.random.default_rng(3), 0
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(order), max(1, len(order) // 128)):
                step += 1
                places, rows, top, pooled, z = self._forward(codes[part])
                error = (1 / (1 + np.exp(-z)) - y[part]) / len(part)
                back = error[:, None] * self.w[3] * (pooled > 0)
                chosen = np.take_along_axis(rows, top[:, :, None], 1)  # the winning place of each filter
                grads = [np.zeros_like(self.w[0]), np.einsum("nfc,nf->cf", chosen, back), back.sum(0), pooled.T @ error, np.array([error.sum()])]
                to_rows = (back[:, :, None] * self.w[1].T).reshape(-1, self.SPAN, self.WIDE)
                np.add.at(grads[0], np.take_along_axis(places, top[:, :, None], 1).reshape(-1, self.SPAN), to_rows)
                for w, g, (m, v) in zip(self.w, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        z, true = self._forward(codes[held])[-1].astype(float), y[held]
        for _ in range(200):  # logistic calibration of the outputs
            error = 1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -30, 30))) - true
            self.scale -= 0.1 * float((error * z).mean()) / (1 + float(z.var()))
            self.shift -= 0.1 * float(error.mean())
        positive = np.sort(self.probability_of(z[true == 1]))
        if len(positive):
            self.threshold = float(positive[int((1 - min_recall) * len(positive))])
        return self

    def probability_of(self, z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -30, 30)))

    def probability(self, lines: list[bytes]) -> np.ndarray:
        """The highest probability of all windows of each candidate in its context."""
        if not lines:
            return np.zeros(0)
        sizes = np.array([len(line) for line in lines])
        counts = (sizes - WIDTH) // STEP + 1
        firsts = np.cumsum(counts) - counts
        starts = np.repeat(np.cumsum(sizes) - sizes - firsts * STEP, counts) + np.arange(counts.sum()) * STEP
        symbols, places = np.frombuffer(b"".join(lines), np.uint8), np.arange(WIDTH)
        found = [self.probability_of(self._forward(_codes(symbols[starts[i:i + 512, None] + places]))[-1]) for i in range(0, len(starts), 512)]
        return np.maximum.reduceat(np.concatenate(found), firsts)


def made_up_findings(windows: list[bytes], seed: int = 4) -> list[bytes]:
    """Invented keys of common shapes in the places of the given candidates: alone, after a telling name, or at the end of a path."""
    rng, found = random.Random(seed), []
    shapes = [string.hexdigits[:16], string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_", string.ascii_uppercase + string.digits]
    for w in windows:
        key = "".join(rng.choices(rng.choice(shapes), k=rng.randint(18, 40)))
        before, path = bytes(c & 127 for c in w[:AROUND]).decode()[:-1] + " ", ""
        place = rng.randrange(3)
        if place == 1:
            before += rng.choice(NAMES) + rng.choice([": ", ' = "', "='"])
        if place == 2:
            path = bytes(c & 127 for c in w if c > 127).decode()[:rng.randint(8, WIDTH)] + rng.choice("/=.")
        line = in_context(before + path + key + " " + bytes(c & 127 for c in w[-8:]).decode(), len(before), len(before + path + key))
        at = (AROUND + len(path)) // STEP * STEP  # the window that the key begins in
        found.append(line[min(at, len(line) - WIDTH):][:WIDTH])
    return found


def made_up_plain(n: int = 500, seed: int = 5) -> list[bytes]:
    """Invented long words, paths, file names and rules, which are no secrets."""
    rng, found = random.Random(seed), []
    for _ in range(n):
        words = ["".join(rng.choice("bcdfglmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(12)]
        run = rng.choice("/-._").join(words[:8])[:rng.randint(16, 44)] if rng.random() < 0.9 else rng.choice("-=._") * rng.randint(16, 44)
        run = rng.choice([str.lower, str.lower, str.title, str.upper])(run)
        before = " ".join(words[8:10]) + " "
        found.append(in_context(f"{before}{run} {' '.join(words[10:])}", len(before), len(before) + len(run))[:WIDTH])
    return found


def train(windows: list[tuple[bytes, int]]) -> Network:
    """Fit the network to labelled windows, made-up plain ones, and as many made-up findings as there are plain ones."""
    plain = [w for w, label in windows if not label] + made_up_plain()
    true = [w for w, label in windows if label] + made_up_findings(plain)
    return Network().fit(plain + true, [0] * len(plain) + [1] * len(true))


def _training_windows(scanned: DataFrame, sample: int) -> list[tuple[bytes, int]]:
    """Up to ``sample`` distinct windows with a finding of the patterns, and as many without any."""
    seen = scanned.select("base", F.explode("candidates").alias("c")).select(
        "base", "c", F.explode(F.sequence(F.lit(0), F.length("c.line") - WIDTH, F.lit(STEP))).alias("at"))
    first = F.col("c.start") - AROUND + F.col("at")
    holds = F.exists("base", lambda s: F.least(s["end"], first + WIDTH) - F.greatest(s["start"], first) >= 12)
    labelled = seen.select(F.substring("c.line", F.col("at") + 1, F.lit(WIDTH)).alias("window"),
                           F.when(~F.col("c.known"), 0).when(holds, 1).alias("label")).where("label is not null").distinct()
    return [(bytes(r["window"]), label) for label in (0, 1)
            for r in labelled.where(F.col("label") == label).orderBy(F.xxhash64("window"), "window").limit(sample).collect()]


def find_secrets(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_model, n_confirmed`` for every row of ``docs``.

    Spans are ``kind:start:end`` in code points, the end exclusive, in order of start, then kind;
    ``base_sha256`` digests those of the fixed patterns.  A null text counts as empty.  At most
    ``sample`` distinct windows of either label, chosen by hash, train the network together with
    made-up ones, so that it works for any number of documents.  It judges every candidate:
    ``n_model`` counts those that it adds, ``n_confirmed`` those that a pattern had found.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            base, candidates = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = base_spans(text)
                base.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
                candidates.append([{"start": m.start(), "end": m.end(), "line": in_context(text, m.start(), m.end()),
                                    "known": any(s < m.end() and m.start() < e for s, _, e in spans)} for m in CANDIDATE.finditer(text)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(base, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
                 pa.array(candidates, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("line", pa.binary()), ("known", pa.bool_())])))],
                ["doc_id", "base", "candidates"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = write_new(docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, base array<struct<start:int,kind:int,end:int>>, candidates array<struct<start:int,end:int,line:binary,known:boolean>>"),
        fresh_dir(docs.sparkSession, "secrets"))
    network = train(_training_windows(scanned, sample))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, base = batch.column("candidates").to_pylist(), batch.column("base").to_pylist()
            every = [(i, c) for i, row in enumerate(rows) for c in row]
            added: list[list] = [[] for _ in rows]
            confirmed = [0] * len(rows)
            for (i, c), chance in zip(every, network.probability([c["line"] for _, c in every])):
                if chance >= network.threshold:
                    if c["known"]:
                        confirmed[i] += 1
                    else:
                        added[i].append((c["start"], 3, c["end"]))
            out = []
            for spans, more, sure in zip(base, added, confirmed):
                spans = [(s["start"], s["kind"], s["end"]) for s in spans]
                text, whole = (",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in x) for x in (spans, sorted(spans + more)))
                out.append([sum(k == n for _, k, _ in spans) for n in range(3)] + [hashlib.sha256(text.encode()).hexdigest(), whole, len(more), sure])
            columns = list(zip(*out))
            kinds = [pa.int64()] * 3 + [pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_model", "n_confirmed"])

    return scanned.mapInArrow(judge, f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_model bigint, n_confirmed bigint")
