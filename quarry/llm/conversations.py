"""Auditing stored conversations and repairing their structure at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Repairing one is a shortest path through a lattice: a node is a row still to be read and what the
turns kept so far allow next; arcs keep, rerole, delete or insert a turn. The auction algorithm finds the
prices of the nodes (the cost still to come): a path grows along arcs that its prices pay for exactly, and
where none does, the price of its last node rises and the path shrinks. Arcs that the final prices pay for
exactly lie on cheapest repairs; following the first of them in the alphabet gives the least of these.

Long conversations are cut into pieces that many tasks work on. A piece needs only the prices at its end,
which a small table of costs from its start to its end brings from the pieces behind it. Rows are dealt
out by conversation and turn, so no task holds a whole conversation; the digest alone has to pass over the
pieces of a conversation in order, one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from quarry.llm.texts import derive, slices
from quarry.session import materialize, ship_package

#: Rows and characters of text in a piece, at most; a longer row is a piece by itself.
PIECE_ROWS, PIECE_CHARS = 512, 1 << 20
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: What may follow: at the start, after the system turn, after a user turn, after an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FILL = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
PAIRS = ("su", "ua", "au")
COUNTS = ("illegal", "blank", "duplicate", "truncated", "turns")
#: Turns still to insert, and their cost, when nothing is left to read.
TAILS = ("", "II", "I", "")
ENDS = tuple(INSERT * len(t) for t in TAILS)
#: Stands for no way at all. Prices at one row differ by far less where there is one.
FAR = 100
NEVER = 1 << 40
SPACE = " \t\n\v\f\r"

PIECES = (
    "piece long, codes string, roles array<string>, texts array<string>, costs array<long>, first string, last string, illegal long, "
    "blank long, duplicate long, truncated long, turns long, low long, high long"
)
AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def arcs(code: str, state: int) -> list[tuple[str, int, int, bool]]:
    """Edits possible at a row, in alphabetical order: initial, cost, next state, whether the row is done.

    ``code`` is the initial of the row's role (o: any other), in upper case if its text is truncated, or x
    for a row that has to go.
    """
    fill = NEXT[state][FILL[state]]
    found = [("D", DELETE, state, True), ("I", INSERT, fill, False)]
    if code != "x":
        extra = TRUNCATED if code.isupper() else 0
        if code.lower() in NEXT[state]:
            found.append(("K", KEEP + extra, NEXT[state][code.lower()], True))
        found.append(("R", REROLE + extra, fill, True))
    return found


@lru_cache(maxsize=1 << 16)
def auction(code: str, behind: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Prices of the four nodes at a row, given those behind it, and the edits that lead past the row."""
    prices, settled = [0] * 4, set()

    def offers(state):
        return [(cost + (behind if done else prices)[to], edit, to, done) for edit, cost, to, done in arcs(code, state)]

    for origin in range(4):
        path = [origin]
        while True:
            best, _, to, done = min(offers(path[-1]))
            if prices[path[-1]] < best:
                prices[path[-1]] = best
                if len(path) > 1:
                    path.pop()
            elif done or to in settled:
                settled.update(path)
                break
            else:
                path.append(to)
    moves = []
    for state in range(4):
        edits, done = "", False
        while not done:
            edit, state, done = next((e, to, d) for price, e, to, d in offers(state) if price == prices[state])
            edits += edit
        moves.append((edits, state))
    return tuple(prices), tuple(moves)


def solve(codes: str, ends: tuple[int, ...]) -> tuple[list[int], list]:
    """Prices at the start of the rows ``codes``, given those at their end, and every row's moves."""
    paid = min(ends)
    prices, moves = [min(p - paid, FAR) for p in ends], []
    for code in reversed(codes):
        prices, row = auction(code, tuple(prices))
        least = min(prices)
        paid += least
        prices = [FAR if p >= FAR else p - least for p in prices]
        moves.append(row)
    return [NEVER if p == FAR else p + paid for p in prices], moves[::-1]


def cut_pieces(id_type: pa.DataType, piece_rows: int):
    """Turn ordered rows into pieces with their counts, codes and costs from each state to each other."""
    names = ["conv_id", *StructType.fromDDL(PIECES).names]
    kinds = [id_type, *(to_arrow_type(f.dataType) for f in StructType.fromDDL(PIECES))]

    def piece(number, conv, rows):
        codes, roles, texts, initials = [], [], [], []
        blank = duplicate = truncated = turns = 0
        for turn, role, text, copies, seen, new_turn in rows:
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            body = text.rstrip(SPACE)
            sound = bool(body) and not seen
            cut = sound and body[-1] not in ".!?"
            blank += 0 if body else copies
            duplicate += copies - sound if body else 0
            truncated += cut
            turns += new_turn
            codes.append((initial.upper() if cut else initial) + "x" * (copies - 1) if sound else "x" * copies)
            initials.append(initial * copies)
            if sound:
                roles.append(role)
                texts.append(text)
        codes, initials = "".join(codes), "".join(initials)
        costs = [c for end in range(4) for c in solve(codes, tuple(0 if s == end else NEVER for s in range(4)))[0]]
        illegal = sum(a + b not in PAIRS for a, b in zip(initials, initials[1:]))
        known = [r[0] for r in rows if r[0] is not None]
        values = [conv, number, codes, roles, texts, costs, initials[0], initials[-1], illegal]
        values += [blank, duplicate, truncated, turns, min(known, default=None), max(known, default=None)]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        held, size, now, last = [], 0, None, None
        for batch in batches:
            for part in slices(batch, 3):
                for conv, turn, role, text, copies, seen in zip(*(c.to_pylist() for c in part.columns)):
                    if held and (conv != now or len(held) >= piece_rows or size + len(text) > PIECE_CHARS):
                        yield piece(next(numbers), now, held)
                        held, size = [], 0
                    if conv != now:
                        now, last = conv, None
                    held.append((turn, role, text, copies, seen, turn is not None and turn != last))
                    size, last = size + len(text), turn
        if held:
            yield piece(next(numbers), now, held)

    return run


def bring_prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prices at the end of every piece, from the costs of the pieces behind it (read back to front)."""
    now, prices = object(), ENDS
    for batch in batches:
        numbers, found = [], []
        for conv, number, costs in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != now:
                now, prices = conv, ENDS
            numbers.append(number)
            found.append(list(prices))
            prices = tuple(min(NEVER, *(costs[4 * end + s] + prices[end] for end in range(4))) for s in range(4))
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["piece", "ends"])


def trace_pieces():
    """The cheapest edits through a piece for each state it may start in, and the cost still to come at its start."""

    def work(codes, ends):
        edits, costs = [], []
        for row, end in zip(codes.to_pylist(), ends.to_pylist()):
            prices, moves = solve(row, tuple(end))
            traced = []
            for state in range(4):
                made = []
                for move in moves:
                    step, state = move[state]
                    made.append(step)
                traced.append("".join(made))
            edits.append(traced)
            costs.append(prices[0])
        return edits, costs

    return work


class Repair:
    """One conversation, repaired piece by piece."""

    def __init__(self, key, cost):
        self.key, self.cost, self.audit, self.state, self.last = key, cost, [], 0, None
        self.sums, self.low, self.high, self.digest, self.begun = [0] * 5, None, None, hashlib.sha256(), False

    def add(self, edits, codes, roles, first, last, low, high, *rest):
        *sums, texts = rest
        sums[0] += self.last is not None and self.last + first not in PAIRS
        self.sums, self.last = [a + b for a, b in zip(self.sums, sums)], last
        self.low, self.high = low if self.low is None else self.low, self.high if high is None else high
        self.edit(edits[self.state], codes, zip(roles, texts))

    def edit(self, edits, codes="", turns=()):
        """Apply edits; ``turns`` are the rows whose code is not x."""
        self.audit.append(edits)
        codes, turns = iter(codes), iter(turns)
        for edit in edits:
            role, text = (ROLES[FILL[self.state]], "") if edit == "I" or next(codes) == "x" else next(turns)
            if edit == "D":
                continue
            role = ROLES[FILL[self.state]] if edit == "R" else role
            self.state = NEXT[self.state][role[:1]]
            self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def result(self):
        self.edit(TAILS[self.state])
        illegal, blank, duplicate, truncated, turns = self.sums
        gaps = 0 if self.low is None else self.high - self.low + 1 - turns
        return self.key, gaps, blank, duplicate, truncated, illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def join_pieces(id_type: pa.DataType):
    """Follow the cheapest repair through the pieces of each conversation, in order, and digest its turns."""
    fields = StructType.fromDDL(AUDIT)
    names, kinds = ["conv_id", *fields.names], [id_type, *(to_arrow_type(f.dataType) for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                for key, cost, *row in zip(*(c.to_pylist() for c in part.columns)):
                    if now is None or key != now.key:
                        done += [now.result()] if now else []
                        now = Repair(key, cost)
                    now.add(*row)
                if done:
                    yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*done), kinds)], names=names)
                    done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(now.result(), kinds)], names=names)

    return run


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Audit every conversation of ``turns`` (``conv_id, turn, role, text``) and find its cheapest repair.

    One row per conversation: ``gaps`` (numbers missing between its first and last turn), rows that are
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (the last character is none of
    ``.!?``) by the first fault that holds, ``illegal`` (neighbours whose roles do not follow each other),
    ``cost`` and ``audit`` of the repair (D delete, I insert, K keep, R rerole) and ``repaired_sha256`` of
    the repaired ``role:text`` lines. Of equally cheap repairs the one first in the alphabet is taken.

    Rows are read by turn, those without a number first, and by role and text where turns are equal. A null
    role or text is one space; roles count by their first letter. Rows with a null ``conv_id`` form one
    conversation. Conversations in ``ids`` (a column ``conv_id``) without any row get zeros, an empty audit
    and the digest of nothing. Other columns are ignored; an empty table gives no rows.
    """
    ship_package(turns.sparkSession)
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)
    # equal rows travel as one with their number
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    at = F.struct(F.col("turn").isNotNull(), "turn")
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(at).alias("first"))
    a, b = rows.alias("a"), first.alias("b")
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.role") == F.col("b.role")) & (F.col("a.text") == F.col("b.text"))
    seen = ~F.struct(F.col("a.turn").isNotNull(), F.col("a.turn")).eqNullSafe(F.col("b.first"))
    rows = a.join(b, same).select("a.conv_id", "a.turn", "a.role", "a.text", "a.copies", seen.alias("seen"))

    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first()]
    key = turns.schema["conv_id"]
    id_type, key = to_arrow_type(key.dataType), StructField("conv_id", key.dataType)
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
    pieces = materialize(ordered.mapInArrow(cut_pieces(id_type, piece_rows), StructType([key, *StructType.fromDDL(PIECES)])))

    backwards = pieces.select("conv_id", "piece", "costs").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece"))
    ends = backwards.mapInArrow(bring_prices, "piece long, ends array<long>")
    found = derive(pieces.join(ends, "piece"), trace_pieces, "edits array<string>, cost long", ("codes", "ends"))
    forwards = found.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    forwards = forwards.select("conv_id", "cost", "edits", "codes", "roles", "first", "last", "low", "high", *COUNTS, "texts")
    result = forwards.mapInArrow(join_pieces(id_type), StructType([key, *StructType.fromDDL(AUDIT)]))
    if ids is None:
        return result
    ids = ids.select(F.col("conv_id").alias("id")).distinct()
    zeros = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(result, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").na.fill(zeros).withColumnRenamed("id", "conv_id")
