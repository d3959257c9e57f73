"""Repair conversations whose turns are missing, repeated, cut off or given to
the wrong speaker.

A sound conversation is empty, or one system turn may come first and then user
and assistant turns alternate, the assistant's last.  The cheapest edits that
make it so are found row by row: keeping a turn is free, and the others cost

    Delete 4 (a must for blank and repeated turns), Insert an empty turn 3,
    Rerole to user or assistant 3, and 3 more for a cut-off turn that stays.

Edits are weighed by one whole number.  Its high digits are the cost; below
them each edit has an octal digit at its own position, in the letters' order,
with zeros after the last.  The least number is therefore the cheapest list of
edits, and among equally cheap ones the first in the alphabet.  Edits lead from
one of four states to another, so only the least number of each state is kept.

Turns stream through in order.  After every few rows the edits on which all
states agree are given out, so a conversation of any length takes little
memory; only one in which no turn settles the question has to wait for its end.

Defined results: NULL roles and texts count as empty; turns are ordered by
number, NULL first, and equal numbers by role and text; NULL is a conversation
id like any other; no turns give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.storage import materialize

KEEP, REROLE, INSERT, DELETE, CUT_OFF = 0, 3, 3, 4, 3
LETTERS = " DIKR"  # an edit's octal digit is its place here
BLOCK = 32  # rows between two settlements
DIGITS = 2 * BLOCK + 4  # at most one turn is inserted before a row, and two at the end
WHITE = r"\x20\x09-\x0D"

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
ROLE = {USER: "user", ASSISTANT: "assistant"}
TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to insert after the last row


def edits_of(state: int, initial: str, fault: str) -> list[tuple[int, int, str]]:
    """What can be done with a row in ``state``: (state after it, cost, letters)."""
    found = [(state, DELETE, "D")]
    if fault in ("blank", "duplicate"):
        return found
    stays = CUT_OFF if fault == "truncated" else 0
    for before, at in ((0, state), (1, NEXT[state])):
        extra, inserted = before * INSERT + stays, "I" * before
        found.append((NEXT[at], extra + REROLE, inserted + "R"))
        fits = [s for s in (NEXT[at], SYSTEM if at == START else None) if s and INITIAL[s] == initial]
        found += [(s, extra + KEEP, inserted + "K") for s in fits]
    return found


def octal(letters: str) -> int:
    return int("".join(str(LETTERS.index(x)) for x in letters), 8)


EDITS = {(initial, fault): [[(after, cost << 3 * DIGITS, octal(letters), len(letters))
                             for after, cost, letters in edits_of(state, initial, fault)] for state in range(4)]
         for initial in ("s", "u", "a", "") for fault in ("", "blank", "duplicate", "truncated")}


class Conversation:
    """The turns of one conversation, as they stream by."""

    def __init__(self, conv):
        self.conv, self.state, self.place = conv, START, 0
        self.rows: list[tuple[int, str]] = []  # not given out yet
        # State -> weight, digits used, letters of earlier blocks.  The first
        # digit ranks the letters before it.
        self.alive = {START: (1 << 3 * (DIGITS - 1), 1, ())}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns: list[int] = []  # the least, the last and how many different ones
        self.before, self.audit = None, []

    def add(self, row: int, turn: int | None, initial: str, fault: str) -> None:
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = initial
        if turn is not None:
            least, last, n = self.turns or (turn, None, 0)
            self.turns = [least, turn, n + (turn != last)]
        best: dict[int, tuple[int, int, tuple]] = {}
        edits = EDITS[initial, fault]
        for state, (weight, used, earlier) in self.alive.items():
            for after, cost, letters, n in edits[state]:
                total = weight + cost + (letters << 3 * (DIGITS - used - n))
                if after not in best or total < best[after][0]:
                    best[after] = (total, used + n, earlier)
        self.alive = best
        self.rows.append((row, initial))

    def settle(self) -> Iterator[tuple]:
        """Start new digits, and give out the edits that all states share."""
        below = 3 * DIGITS
        order = sorted(weight & (1 << below) - 1 for weight, _, _ in self.alive.values())
        for state, (weight, used, earlier) in self.alive.items():
            digits = weight & (1 << below) - 1
            letters = "".join(LETTERS[digits >> 3 * (DIGITS - 1 - i) & 7] for i in range(1, used))
            rank = order.index(digits) + 1
            self.alive[state] = ((weight >> below << below) + (rank << below - 3), 1, (*earlier, letters))
        lists = [earlier for _, _, earlier in self.alive.values()]
        shared = 0
        while shared < len(lists[0]) and all(x[shared] == lists[0][shared] for x in lists):
            yield from self.give_out(lists[0][shared])
            shared += 1
        self.alive = {s: (weight, used, earlier[shared:]) for s, (weight, used, earlier) in self.alive.items()}

    def end(self) -> tuple[list[tuple], dict]:
        """The last edits, and the report."""
        done = []
        for state, (weight, used, earlier) in self.alive.items():
            n = TO_END[state]
            inserts = octal("I" * n) << 3 * (DIGITS - used - n) if n else 0
            done.append((weight + (n * INSERT << 3 * DIGITS) + inserts, used + n, earlier))
        self.alive = {START: min(done)}
        cost = self.alive[START][0] >> 3 * DIGITS
        edits = list(self.settle())
        least, last, n = self.turns or (0, 0, 1)
        return edits, {"gaps": last - least + 1 - n, **self.counts, "cost": cost, "audit": "".join(self.audit)}

    def give_out(self, letters: str) -> Iterator[tuple]:
        """(row, place, edit, role) of the turns that these edits leave; the
        role is None where it stays."""
        self.audit.append(letters)
        row = 0
        for letter in letters:
            if letter != "I":
                source, initial = self.rows[row]
                row += 1
            if letter == "D":
                continue
            is_system = letter == "K" and self.state == START and initial == "s"
            self.state = SYSTEM if is_system else NEXT[self.state]
            yield (None if letter == "I" else source, self.place, letter, None if letter == "K" else ROLE[self.state])
            self.place += 1
        del self.rows[:row]


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of the conversations in a sorted stream of turns, and for each
    conversation one row with its report."""
    current, kind = None, None
    out: list[tuple] = []

    def table() -> pa.RecordBatch:
        columns = list(zip(*out)) if out else [[]] * 6
        report = pa.struct([(name, pa.int64()) for name in REPORT] + [("audit", pa.string())])
        kinds = [kind, pa.int64(), pa.int64(), pa.string(), pa.string(), report]
        names = ["conv", "row", "place", "edit", "new_role", "report"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    def close() -> None:
        edits, report = current.end()
        out.extend((current.conv, *edit, None) for edit in edits)
        out.append((current.conv, None, None, None, None, report))

    for batch in batches:
        kind = batch.schema.field("conv").type
        for conv, row, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv != current.conv:
                if current is not None:
                    close()
                current = Conversation(conv)
            current.add(row, turn, initial, fault)
            if current.alive and len(current.rows) % BLOCK == 0:
                out.extend((conv, *edit, None) for edit in current.settle())
        yield table()
        out.clear()
    if current is not None:
        close()
        yield table()


def mark_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv, turn, role, text) with the first ``fault`` of each."""
    same = Window.partitionBy("conv", "role", F.sha2("text", 256)).orderBy("turn")
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated").otherwise(""))
    return turns.withColumn("fault", fault)


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns (``conv_col``, ``place`` from 0, ``role``, ``text``,
    ``edit`` and the ``turn`` they had), and one report row for each
    conversation: its faults, the ``cost`` of the edits and their initials in
    order (``audit``)."""
    empty = F.lit("")
    rows = mark_faults(turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, empty).alias("role"), F.coalesce(text_col, empty).alias("text")))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "turns")
    initial = F.substring("role", 1, 1)
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select(
        "conv", "row", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"), "fault")
    report = ", ".join(f"{name}: bigint" for name in REPORT)
    planned = materialize(ordered.mapInArrow(
        plan_edits, f"conv {rows.schema['conv'].dataType.simpleString()}, row bigint, place bigint, edit string, "
                    f"new_role string, report struct<{report}, audit: string>"), "planned-edits")
    edits = planned.filter("place is not null").drop("report")
    repaired = edits.join(rows.select("row", "turn", "role", "text"), "row", "left").select(
        F.col("conv").alias(conv_col), "place", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", empty).alias("text"), "edit", "turn")
    return repaired, planned.filter("report is not null").select(F.col("conv").alias(conv_col), "report.*")


def hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation in a sorted stream of its lines."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, line in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conv != current:
                done += [(current, digest.hexdigest())] if digest else []
                current, digest = conv, hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
        kind = batch.schema.field("conv").type
        yield pa.record_batch([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv", "sha256"])
    if digest:
        yield pa.record_batch([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv", "sha256"])


def transcript_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``sha256`` of the ``role:text`` lines of each conversation, in order of
    ``place``.  Lines stream through, so none is held in memory whole."""
    lines = turns.select(F.col(conv_col).alias("conv"), "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
    kind = lines.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(hash_in_order, f"conv {kind}, sha256 string").withColumnRenamed("conv", conv_col)
