"""Cheapest repair of conversations whose turns are damaged, by parsing spans of turns.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be kept, deleted or given another role, and
empty turns inserted, each at a cost. The grammar is in Chomsky normal form: its
symbols ``(p, q)`` stand for "leads from state p to state q", and every rule joins
``(p, r)`` and ``(r, q)``. A span's cell holds, for each symbol, the least pair of
cost and audit, an audit being the edits' initials in order. Since the symbols cover
every state between two turns, one cut of a span finds its cheapest repair, so spans
of 1, 2, 4, ... turns are combined bottom-up, in time linear in the turns.

Long conversations are cut into blocks by turn number. Blocks are parsed by
themselves, then joined; texts meet only within a block.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsmith.sources.tables import stored

KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 2), ("D", 3), ("I", 2)
#: What a turn that is kept although its text is cut off costs in addition.
TRUNCATED_COST = 1
#: Turn numbers per block of a conversation.
BLOCK_TURNS = 1024

#: States are named by the last turn: none yet, system, user, assistant.
_NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
_STATES, _ENDS = ("", "s", "u", "a"), ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\x0c\r"

Cell = dict[tuple[str, str], tuple[int, str]]


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (start, middle), (cost, audit) in left.items():
        for end in _STATES:
            if (more := right.get((middle, end))) is not None:
                found = cost + more[0], audit + more[1]
                if (start, end) not in out or found < out[start, end]:
                    out[start, end] = found
    return out


def _insertions() -> Cell:
    """The cell of a span without turns: any number of inserted ones."""
    one = {(p, q): (INSERT[1], INSERT[0]) for (p, role), q in _NEXT.items() if role in _ROLES}
    cell: Cell = {(p, p): (0, "") for p in _STATES}
    for _ in _STATES:
        more = join_spans(cell, one)
        cell = {k: min(x[k] for x in (cell, more) if k in x) for k in cell.keys() | more.keys()}
    return cell


INSERTIONS = _insertions()


@lru_cache
def _turn(code: str) -> Cell:
    """The cell of one turn after any insertions. ``code`` is the role's initial, ``?`` for other
    roles, in upper case (``!``) if the text is cut off, or ``-`` if the turn must go."""
    cell: Cell = {(p, p): (DELETE[1], DELETE[0]) for p in _STATES}
    if code != "-":
        extra = TRUNCATED_COST * (code == "!" or code.isupper())
        for (p, role), q in _NEXT.items():
            edits = [(KEEP[1] + extra, KEEP[0])] * (role == code.lower()) + [(REROLE[1] + extra, REROLE[0])] * (role in _ROLES)
            if edits:
                cell[p, q] = min(edits)
    return join_spans(INSERTIONS, cell)


def parse_turns(cells: list[Cell]) -> Cell:
    """The cell of all spans together, joined bottom-up."""
    while len(cells) > 1:
        cells = [join_spans(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else {(p, p): (0, "") for p in _STATES}


@lru_cache(maxsize=1 << 14)
def _parse_codes(codes: str) -> Cell:
    return parse_turns([_turn(code) for code in codes])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation; of equal costs, the least audit."""
    whole = join_spans(cell, INSERTIONS)
    return min(whole["", end] for end in _ENDS if ("", end) in whole)


def apply_edits(state: str, edits: str, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[str, str]]]:
    """The turns after the edits, from a state on, and the state they lead to."""
    out, rest = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT[0] else next(rest)
        if edit == DELETE[0]:
            continue
        if edit != KEEP[0]:
            role = _ROLES["a" if state == "u" else "u"]
        state = role[:1]
        out.append((role, text))
    return state, out


def _parse_blocks(batches):
    """Adds each block's cell, as lists of its symbols, costs and audits."""
    for batch in batches:
        found = [_parse_codes(codes) for codes in batch.column("codes").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "block", "initials")),
             pa.array([[f"{p}>{q}" for p, q in cell] for cell in found], pa.list_(pa.string())),
             pa.array([[cost for cost, _ in cell.values()] for cell in found], pa.list_(pa.int64())),
             pa.array([[audit for _, audit in cell.values()] for cell in found], pa.list_(pa.string()))],
            ["conv_id", "block", "initials", "symbols", "costs", "audits"])


def _join_blocks(batches):
    """The cheapest repair of each conversation, also cut into its blocks' edits."""
    for batch in batches:
        rows = []
        for conv_id, blocks in zip(batch.column("conv_id").to_pylist(), batch.column("blocks").to_pylist()):
            cells = [{tuple(s.split(">")): (c, a) for s, c, a in zip(b["symbols"], b["costs"], b["audits"])} for b in blocks]
            cost, audit = cheapest(parse_turns(cells))
            initials = "".join(b["initials"] for b in blocks)
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
            parts, state, at = [], "", 0
            for i, block in enumerate(blocks):
                begin, left = at, len(block["initials"])
                while left or (i == len(blocks) - 1 and at < len(audit)):
                    left -= audit[at] != INSERT[0]
                    at += 1
                edits = audit[begin:at]
                parts.append({"block": block["block"], "state": state, "edits": edits})
                state, _ = apply_edits(state, edits, [({"?": ""}.get(r, r), "") for r in block["initials"]])
            rows.append({"conv_id": conv_id, "illegal": illegal, "cost": cost, "audit": audit, "parts": parts})
        yield pa.RecordBatch.from_pylist(rows, pa.schema({
            "conv_id": batch.schema.field("conv_id").type, "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
            "parts": pa.list_(pa.struct({"block": pa.int64(), "state": pa.string(), "edits": pa.string()}))}))


def _repair_blocks(batches):
    """The repaired turns of each block."""
    for batch in batches:
        ids, blocks, places, roles, texts = [], [], [], [], []
        for row in batch.to_pylist():
            turns = [(t["role"], t["text"]) for t in row["turns"] for _ in range(t["copies"])]
            _, kept = apply_edits(row["state"], row["edits"], turns)
            ids += [row["conv_id"]] * len(kept)
            blocks += [row["block"]] * len(kept)
            places += range(len(kept))
            roles += [role for role, _ in kept]
            texts += [text for _, text in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.schema.field("conv_id").type), pa.array(blocks, pa.int64()), pa.array(places, pa.int64()),
             pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["conv_id", "block", "place", "role", "text"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the repaired turns.

    Needs columns conv_id, turn (whole number), role and text; others are ignored. The first
    result has one row per conversation: conv_id, gaps (missing turn numbers), blank, duplicate
    and truncated (turns by their first fault), illegal (neighbours in wrong order), cost and
    audit. The second has conv_id, block and place (which order the turns), role and text.

    Turns are ordered by turn, nulls first, then role and text. A null role or text counts as one
    space. Turns without conv_id belong to no conversation and are left out. Equal turns are
    counted before they are grouped, so many copies of one turn are a single row.
    """
    space = F.lit(" ")
    rows = (turns.where("conv_id is not null")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                    F.coalesce("text", space).alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").cast("int").alias("copies")))
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(order).alias("first"))
    end = F.rtrim(F.col("text"), F.lit(_SPACE))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    truncated = ~F.substring(end, -1, 1).isin(".", "!", "?")
    rows = (rows.join(first, ["conv_id", "role", "text"])
            .withColumn("blank", end == "").withColumn("seen", order > F.col("first"))
            .withColumn("fresh", ~F.col("blank") & ~F.col("seen")).withColumn("cut_off", F.col("fresh") & truncated)
            .withColumn("code", F.when(~F.col("fresh"), "-").when(~F.col("cut_off"), initial)
                        .otherwise(F.translate(F.upper(initial), "?", "!")))
            .withColumn("code", F.concat("code", F.repeat(F.lit("-"), F.col("copies") - 1)))
            .withColumn("initial", F.repeat(initial, F.col("copies"))))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 62)).cast("long")
    listed = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "copies", "code", "initial")))
    copies = F.col("copies").cast("long")
    blocks = rows.groupBy("conv_id", block.alias("block")).agg(
        listed.alias("turns"), F.min("turn").alias("least"), F.max("turn").alias("most"),
        F.sum(F.when(F.col("blank"), copies).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(copies - F.col("fresh").cast("long"))).alias("duplicate"),
        F.count_if("cut_off").alias("truncated"))
    together = lambda name: F.array_join(F.transform("turns", lambda t: t[name]), "")
    blocks = stored(blocks.withColumn("codes", together("code")).withColumn("initials", together("initial"))
                    .withColumn("numbers", F.size(F.array_distinct(F.filter("turns.turn", F.isnotnull)))), "turn-blocks")

    kind = blocks.schema["conv_id"].dataType.simpleString()
    parsed = blocks.select("conv_id", "block", "codes", "initials").mapInArrow(
        _parse_blocks, f"conv_id {kind}, block long, initials string, symbols array<string>, costs array<long>, audits array<string>")
    found = parsed.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("block", "initials", "symbols", "costs", "audits"))).alias("blocks"))
    found = stored(found.mapInArrow(_join_blocks, f"conv_id {kind}, illegal long, cost long, audit string, "
                                    "parts array<struct<block: long, state: string, edits: string>>"), "turn-repairs")
    faults = blocks.groupBy("conv_id").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    repaired = (blocks.select("conv_id", "block", F.transform("turns", lambda t: F.struct(t["role"], t["text"], t["copies"])).alias("turns"))
                .join(found.select("conv_id", F.inline("parts")), ["conv_id", "block"])
                .mapInArrow(_repair_blocks, f"conv_id {kind}, block long, place long, role string, text string"))
    return faults.join(found.drop("parts"), "conv_id"), repaired


def repair_digests(turns: DataFrame) -> DataFrame:
    """``repair_conversations`` with each repaired conversation as a digest.

    ``repaired_sha256`` is taken of the turns as ``role:text``, joined by newlines.
    """
    found, repaired = repair_conversations(turns)
    listed = F.array_sort(F.collect_list(F.struct("block", "place", F.concat("role", F.lit(":"), "text").alias("line"))))
    whole = repaired.groupBy("conv_id").agg(F.array_join(F.transform(listed, lambda t: t["line"]), "\n").alias("whole"))
    return found.join(whole, "conv_id", "left").select(
        *found.columns, F.sha2(F.coalesce("whole", F.lit("")).cast("binary"), 256).alias("repaired_sha256"))
