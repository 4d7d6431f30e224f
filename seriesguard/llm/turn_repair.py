"""Finds faults in conversations and repairs them at the least cost.

A proper conversation begins with at most one system turn, then user and assistant
take turns, the assistant last. Each conversation becomes a short signature of roles
and faults. Every distinct signature is solved once, see ``suffix_automaton``, and the
edits found are applied to the turns of all conversations that have it.

The turns' texts are shuffled once, to be read in order; everything before works on
their hashes. Turns pass through a task one by one, so a conversation of any length
needs no more memory than its own list of edits, which is part of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesguard.llm.common import settled
from seriesguard.llm.suffix_automaton import AFTER, ASSISTANT, START, SYSTEM, USER, Automaton
from seriesguard.session import ship_package

BLOCK = 4096  # symbols that are put together at a time
ALIKE = 8  # last symbols that signatures in the same task share
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
PROPER = ("su", "ua", "au")  # initials of neighbouring turns


def _signatures(turns: DataFrame) -> DataFrame:
    """Counts of faults and the signature of each conversation."""
    order = [F.asc_nulls_first("turn"), "role", "hash"]
    seen = Window.partitionBy("conv_id", "role", "hash").orderBy(*order)
    ordered = Window.partitionBy("conv_id").orderBy(*order)
    blank, again = F.col("last") == "", F.col("nth") > 1
    cut = ~F.col("last").isin(".", "!", "?")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    follows = F.concat(F.lag("initial").over(ordered), "initial")
    marked = turns.withColumn("nth", F.row_number().over(seen)).select(
        "conv_id", "turn",
        (F.row_number().over(ordered) - 1).alias("at"),
        F.when(blank | again, "-").when(cut, F.upper(role)).otherwise(role).alias("symbol"),
        blank.cast("long").alias("blank"),
        (~blank & again).cast("long").alias("duplicate"),
        (~blank & ~again & cut).cast("long").alias("truncated"),
        F.coalesce(~follows.isin(*PROPER), F.lit(False)).cast("long").alias("illegal"),
        F.coalesce(F.col("turn") != F.coalesce(F.lag("turn").over(ordered), F.col("turn") - 1), F.lit(False)).cast("long").alias("numbers"),
    )
    sums = [F.sum(c).alias(c) for c in (*COUNTS[1:], "numbers")]
    ends = [F.min("low").alias("low"), F.max("high").alias("high")]
    # Symbols are joined block by block, as a list of single ones takes far more memory.
    blocks = marked.withColumns({"low": F.col("turn"), "high": F.col("turn"), "block": F.floor(F.col("at") / BLOCK)}).groupBy("conv_id", "block").agg(
        *sums, *ends, F.expr("listagg(symbol) within group (order by at)").alias("part")
    )
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps")
    whole = blocks.groupBy("conv_id").agg(*sums, *ends, F.expr("listagg(part) within group (order by block)").alias("signature"))
    return whole.select("conv_id", gaps, *COUNTS[1:], "signature")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = Automaton()
    for batch in batches:
        costs, audits = zip(*map(automaton.solve, batch["signature"].to_pylist()))
        yield pa.RecordBatch.from_arrays([batch["signature"], pa.array(costs, pa.int64()), pa.array(audits)], names=["signature", "cost", "audit"])


class _Repaired:
    """Hashes a conversation while its turns pass by."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, START
        self.hash, self.separator = sha256(), b""

    def _write(self, role: str, text: str) -> None:
        self.hash.update(self.separator + f"{role}:{text}".encode())
        self.separator = b"\n"

    def _next_role(self) -> str:
        self.state = AFTER[self.state]
        return "user" if self.state == USER else "assistant"

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self._write(self._next_role(), "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "R":
            self._write(self._next_role(), text)
        elif edit == "K":
            self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            self._write(role, text)

    def digest(self) -> str:
        self.insert()
        return self.hash.hexdigest()


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation comes as its edits, in a row that has them, and then its turns in order."""
    row, repaired = None, None
    for batch in batches:
        rows, hashes = [], []
        for i, (audit, role, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("audit", "role", "text")))):
            if audit is None:
                repaired.turn(role, text)
                continue
            if repaired:
                rows.append(row)
                hashes.append(repaired.digest())
            row, repaired = batch["found"].slice(i, 1), _Repaired(audit)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(rows), pa.array(hashes)], names=["found", "repaired_sha256"])
    if repaired:
        yield pa.RecordBatch.from_arrays([row, pa.array([repaired.digest()])], names=["found", "repaired_sha256"])


def repair(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, the counts ``gaps``, ``blank``, ``duplicate``,
    ``truncated`` and ``illegal``, the ``cost`` and initials (``audit``) of its cheapest edits, and
    ``repaired_sha256`` of the repaired turns as ``role:text`` lines.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't matter.
    Turns without a number come first, and turns of one number in order of role and of their text's hash.
    A missing role or text is an empty one, so the turn is blank or gets a role. A repeated row is
    a duplicate turn. Turns without ``conv_id`` form a conversation. An empty table gives an empty
    one. Conversations of ``listed`` (``conv_id``) that have no turns get zeros and an empty text's hash.
    """
    ship_package(turns.sparkSession)

    def filled(name: str) -> Column:
        return F.coalesce(turns[name], F.lit("")).alias(name)

    read = turns.select(turns["conv_id"].alias("conv_id"), turns["turn"].alias("turn"), filled("role"), filled("text"))
    read = read.withColumn("hash", F.unhex(F.sha2("text", 256)))
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    found = _signatures(read.select("conv_id", "turn", "role", "hash", last.alias("last"), F.substring("role", 1, 1).alias("initial")))
    if listed is not None:
        nothing = {c: F.lit(0).cast("long") for c in COUNTS} | {"signature": F.lit("")}
        without = listed.select("conv_id").distinct().join(
            found.select(F.col("conv_id").alias("has_turns")), F.col("conv_id").eqNullSafe(F.col("has_turns")), "left_anti"
        )
        found = settled(found).unionByName(without.withColumns(nothing))
    found = settled(found)
    # Signatures that end alike meet in one task and share the automaton's nodes.
    distinct = found.select("signature").distinct().repartition(F.substring("signature", -ALIKE, ALIKE))
    solved = distinct.mapInArrow(_solve, "signature string, cost long, audit string")
    audits = found.join(solved, "signature").select("conv_id", F.struct("conv_id", *COUNTS, "cost", "audit").alias("found"), "audit")
    both = audits.unionByName(read, allowMissingColumns=True).repartition("conv_id")
    streamed = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "hash")
    found_type = audits.schema["found"].dataType.simpleString()
    repaired = streamed.select("found", "audit", "role", "text").mapInArrow(_apply, f"found {found_type}, repaired_sha256 string")
    return repaired.select("found.*", "repaired_sha256")
