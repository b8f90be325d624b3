"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns are kept, given another
role, deleted or inserted, at the least total cost; of equally cheap edits, the
ones whose initials come first in ASCII order are taken.

The search is a Viterbi pass over the turns in order.  It keeps the best edits
for each role that the repaired conversation could end with so far.  Their
histories form a tree.  As soon as all survivors descend from one turn, the
edits up to there are final and leave memory, so a conversation may be of any
length.  Each conversation is one sorted stream, because the digest of its
repaired text needs the turns in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from tidemark.llm.word_codes import text_slices

SPACES = " \t\n\x0b\x0c\r"
RETYPE, REMOVE, ADD, CUT_OFF = 2, 3, 2, 1
FAULTS = ("blank", "duplicate", "truncated")
# what the repaired conversation ends with so far: nothing, system, user or assistant; and the turns that may follow
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
# rows and characters of results that a task holds before it passes them on
RESULT_ROWS, RESULT_CHARACTERS = 2_000, 4 << 20


class Turn(NamedTuple):
    """A turn of a conversation with its first fault, if any."""

    number: int | None
    role: str
    text: str
    fault: str | None


class Step:
    """A turn in the tree of edits.  Its children are the references to it; without any, it is dropped."""

    __slots__ = ("parent", "edits", "turn", "children")

    def __init__(self, parent: Step | None, edits: str, turn: Turn | None):
        self.parent, self.edits, self.turn, self.children = parent, edits, turn, []
        if parent is not None:
            parent.children.append(self)

    def drop(self) -> None:
        """Leave the tree, with every ancestor that has no other child."""
        step = self
        while step.parent is not None and not step.children:
            step.parent.children.remove(step)
            step.parent, step = None, step.parent


@lru_cache(maxsize=1 << 16)
def survivors(standing: tuple[tuple[str, int], ...], initial: str, fault: str | None) -> tuple[int, tuple, tuple]:
    """The best way to each ending after one more turn.

    ``standing`` has the ending and extra cost of each survivor, in the order
    of their edits' initials.  Returned are the cost common to all new
    survivors, their own standing, and for each the survivor it continues and
    the edits of this turn: insertions, then one of K (keep), R (give another
    role) and D (delete).  Every survivor's edits end with this turn's, so none
    is a prefix of another, and whichever comes first now stays first.
    """
    found: dict[str, tuple[int, int, str]] = {}
    late = CUT_OFF if fault == "truncated" else 0
    for rank, (ending, cost) in enumerate(standing):
        ways = [(cost + REMOVE, rank, "D", ending)]
        for added in range(3 if fault in (None, "truncated") else 0):
            spent, before = cost + added * ADD + late, "I" * added
            if initial and initial in FOLLOWING[ending]:
                ways.append((spent, rank, before + "K", initial))
            ending = FOLLOWING[ending][-1]
            if ending != initial:
                ways.append((spent + RETYPE, rank, before + "R", ending))
        for *way, reached in ways:
            found[reached] = min(found.get(reached, (1 << 60, 0, "")), tuple(way))
    ordered = sorted(found.items(), key=lambda item: item[1][1:])
    base = min(way[0] for way in found.values())
    return (base, tuple((ending, way[0] - base) for ending, way in ordered), tuple(way[1:] for _, way in ordered))


class Repair:
    """The cheapest edits of one conversation, given out as soon as they are final."""

    def __init__(self) -> None:
        self.cost, self.standing = 0, (("", 0),)
        self.root = Step(None, "", None)
        self.tips = [self.root]

    def add(self, turn: Turn) -> Iterator[tuple[str, Turn | None]]:
        """Take the next turn; gives edits with their turns that no later turn can change."""
        base, self.standing, chosen = survivors(self.standing, turn.role[:1], turn.fault)
        self.cost += base
        former, self.tips = self.tips, [Step(self.tips[rank], edits, turn) for rank, edits in chosen]
        for tip in former:
            tip.drop()
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root.edits, self.root.turn

    def finish(self) -> Iterator[tuple[str, Turn | None]]:
        """The remaining edits, with the turns that a complete conversation still lacks."""
        lacking = {"": "", "a": "", "u": "I", "s": "II"}
        extra, rank = min((cost + ADD * len(lacking[ending]), rank) for rank, (ending, cost) in enumerate(self.standing))
        self.cost += extra
        path, step = [], self.tips[rank]
        while step is not self.root:
            path.append((step.edits, step.turn))
            step = step.parent
        yield from reversed(path)
        yield lacking[self.standing[rank][0]], None


def edited(edits: Iterable[tuple[str, Turn | None]]) -> Iterator[tuple[str, Turn | None, str, str]]:
    """Each edit with its turn, and the role and text it leaves in the repaired conversation (empty for a deletion)."""
    ending = ""
    for initials, turn in edits:
        for edit in initials:
            if edit == "D":
                yield edit, turn, "", ""
                continue
            role = turn.role if edit == "K" else "assistant" if ending == "u" else "user"
            ending = role[0]
            yield edit, turn, role, "" if edit == "I" else turn.text


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Whole conversations side by side, in order, with faults that show in a turn alone.

    Before the turns of one number stand the digests of role and text that
    occur there for the first time, so that a repeated turn is known without a
    memory of all earlier ones.
    """
    role, text = (F.coalesce(F.col(x), F.lit("")) for x in ("role", "text"))
    body = F.rtrim(text, F.lit(SPACES))
    fault = F.when(body == "", "blank").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), fault.alias("fault"),
                        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"))
    first = rows.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("_first"))
    first = first.select("conv_id", "_first.turn", *[F.lit(None).cast("string").alias(x) for x in ("role", "text", "fault")], "digest")
    return (first.withColumn("own", F.lit(False)).unionByName(rows.withColumn("own", F.lit(True))).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "own", "role", "text"))


def with_faults(rows: Iterable[tuple]) -> Iterator[Turn]:
    """The turns of one conversation, from rows of :func:`ordered_turns`."""
    at, new = object(), set()
    for _, number, role, text, fault, digest, own in rows:
        if number != at:
            at, new = number, set()
        if not own:
            new.add(digest)
            continue
        if fault != "blank" and digest not in new:
            fault = "duplicate"
        new.discard(digest)
        yield Turn(number, role, text, fault)


def per_conversation(turns: DataFrame, columns: dict[str, DataType], results: Callable[[Iterator[Turn]], Iterator[tuple]]) -> DataFrame:
    """conv_id and the ``columns`` that ``results`` makes of the turns of each conversation."""
    schema = StructType([turns.schema["conv_id"], *[StructField(name, kind) for name, kind in columns.items()]])
    kinds = [{LongType(): pa.int64(), StringType(): pa.string()}[kind] for kind in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = []

        def rows() -> Iterator[tuple]:
            for batch in text_slices(batches):
                ids[:] = [batch["conv_id"].type]
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def packed(waiting: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*waiting), [*ids, *kinds])], names=schema.names)

        waiting, size = [], 0
        for conversation, own in groupby(rows(), key=lambda row: row[0]):
            for result in results(with_faults(own)):
                waiting.append((conversation, *result))
                size += sum(len(x) for x in result if isinstance(x, str))
                if len(waiting) >= RESULT_ROWS or size >= RESULT_CHARACTERS:
                    yield packed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield packed(waiting)

    return ordered_turns(turns).mapInArrow(run, schema)


def final_edits(repair: Repair, turns: Iterable[Turn]) -> Iterator[tuple[str, Turn | None, str, str]]:
    """All edits of one conversation, in order; afterwards ``repair`` has their cost."""
    def edits() -> Iterator[tuple[str, Turn | None]]:
        for turn in turns:
            yield from repair.add(turn)
        yield from repair.finish()

    return edited(edits())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, place (from 0), edit (K, R or I), turn, role and text.

    ``turns`` has conv_id, turn, role and text, in any order; other columns are
    ignored.  Turns of one number are ordered by role and text, and those
    without a number come first.  Null roles and texts count as empty.  Blank
    turns, and turns whose role and text occur earlier in the conversation,
    are deleted.  ``turn`` is null for inserted turns, whose text is empty.
    Conversations of which nothing remains have no rows.
    """
    def results(own: Iterator[Turn]) -> Iterator[tuple]:
        kept = (x for x in final_edits(Repair(), own) if x[0] != "D")
        for place, (edit, turn, role, text) in enumerate(kept):
            yield place, edit, None if edit == "I" else turn.number, role, text

    return per_conversation(turns, {"place": LongType(), "edit": StringType(), "turn": LongType(), "role": StringType(),
                                    "text": StringType()}, results)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired, one row per conv_id.

    gaps: numbers missing between the first and the last turn; blank,
    duplicate, truncated: turns by their first fault; illegal: neighbouring
    turns whose roles can't follow each other; cost and audit: cost and
    initials of the edits; repaired_sha256: digest of the repaired lines
    ``role:text``.  Rows are read as :func:`repair_conversations` does.
    """
    def results(own: Iterator[Turn]) -> Iterator[tuple]:
        faults = dict.fromkeys(FAULTS, 0)
        lowest = highest = None
        count = illegal = 0

        def counted() -> Iterator[Turn]:
            nonlocal lowest, highest, count, illegal
            former = None
            for turn in own:
                if turn.fault:
                    faults[turn.fault] += 1
                if turn.number is not None and turn.number != highest:
                    lowest, highest = turn.number if lowest is None else lowest, turn.number
                    count += 1
                initial = turn.role[:1]
                illegal += former is not None and former + initial not in ("su", "ua", "au")
                former = initial
                yield turn

        repair, digest, audit, separator = Repair(), hashlib.sha256(), bytearray(), b""
        for edit, _, role, text in final_edits(repair, counted()):
            audit += edit.encode()
            if edit != "D":
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
        gaps = highest - lowest + 1 - count if count else 0
        yield gaps, *faults.values(), illegal, repair.cost, audit.decode(), digest.hexdigest()

    return per_conversation(turns, {"gaps": LongType(), **{x: LongType() for x in FAULTS}, "illegal": LongType(), "cost": LongType(),
                                    "audit": StringType(), "repaired_sha256": StringType()}, results)
