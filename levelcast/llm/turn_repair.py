"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may open with a system turn; after it, user and assistant
turns alternate, starting with the user and ending with the assistant. The cheapest
edits lead there: keep a turn, give it another role, delete it, or insert an empty one.

The edits depend only on the sequence of roles and faults, a string of few symbols.
Each symbol has a transfer matrix: for every two states of the turn order, the cost and
the audit (the edits' initials) of the cheapest way from one to the other. Matrices of
neighbours multiply, with the minimum for the sum and the sum for the product. Frequent
neighbours are replaced by rules (Re-Pair), so that what conversations have in common is
multiplied once. Audits are ropes: a product points at its factors' audits.

Rows are sorted over the whole cluster, not by conversation. So one conversation may
span many tasks; these exchange the matrices of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from levelcast.llm.common import measured
from levelcast.session import materialize

ROWS_A_TASK = 50_000
RULES = 500                 # at most, in the grammar of a task
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3

# The states of the turn order are named by the turn before; START and "a" may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_LEGAL = ("su", "ua", "au")
_SPACES = " \\t\\n\\u000b\\f\\r"

# An audit is a string or a pair of audits.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def letters(rope: Rope) -> str:
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            left += part[::-1]
    return "".join(out)


def _better(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if a[1] is b[1] or letters(a[1]) <= letters(b[1]) else b


def multiply(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest ways through ``a`` and then ``b``; ties go to the least audit."""
    out = [[None] * 4 for _ in a]
    for i, row in enumerate(a):
        for way, onward in zip(row, b):
            if way:
                for j, more in enumerate(onward):
                    if more:
                        out[i][j] = _better(out[i][j], (way[0] + more[0], (way[1], more[1])))
    return out


def _added(state: int) -> tuple[str, int]:
    """The role of a turn added in ``state``, and the state after it."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def _inserts() -> Matrix:
    """No, one or two inserted turns; more would repeat a state."""
    out = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for n in range(3):
            out[start][state] = _better(out[start][state], (n * INSERT, "I" * n))
            state = _added(state)[1]
    return out


INSERTS = _inserts()


def turn_matrix(role: str, fault: str) -> Matrix:
    """A turn of a role's initial with its fault, and any turns inserted before it."""
    out = [[(DELETE, "D") if i == j else None for j in range(4)] for i in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault else 0
        for state in range(4):
            after = _added(state)[1]
            out[state][after] = _better(out[state][after], (REROLE + extra, "R"))
            if (state, role) in _NEXT:
                after = _NEXT[state, role]
                out[state][after] = _better(out[state][after], (extra, "K"))
    return multiply(INSERTS, out)


SYMBOLS = [(role, fault) for role in ("s", "u", "a", "") for fault in ("", "truncated", "blank")]
_MATRICES = [turn_matrix(*s) for s in SYMBOLS]


def compress(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent neighbours by a new symbol while any occur twice.

    Negative values part sequences. Returns the shorter array and the rules.
    """
    rules = []
    symbols = symbols.astype(np.int64)
    while len(rules) < RULES and len(symbols) > 1:
        size = len(SYMBOLS) + len(rules)
        left, right = symbols[:-1], symbols[1:]
        codes = np.where((left >= 0) & (right >= 0), left * size + right, -1)
        counts = np.bincount(codes[codes >= 0], minlength=1)
        code = int(counts.argmax())
        if counts[code] < 2:
            break
        at = np.flatnonzero(codes == code)
        if code // size == code % size:     # of overlapping matches, every second one
            run = np.r_[True, np.diff(at) > 1]
            at = at[(at - at[np.flatnonzero(run)][np.cumsum(run) - 1]) % 2 == 0]
        symbols[at] = size
        symbols = np.delete(symbols, at + 1)
        rules.append((code // size, code % size))
    return symbols, rules


def sequence_matrices(symbols: np.ndarray, lengths: np.ndarray) -> list[Matrix]:
    """The transfer matrix of each of the sequences that ``symbols`` holds in a row."""
    ends = np.cumsum(lengths)
    short, rules = compress(np.insert(symbols.astype(np.int64), ends, -1))
    matrices = list(_MATRICES)
    for a, b in rules:
        matrices.append(multiply(matrices[a], matrices[b]))
    known, out, start = {}, [], 0
    for end in np.flatnonzero(short < 0):
        key = short[start:end].tobytes()
        if key not in known:
            parts = [matrices[s] for s in short[start:end]]
            while len(parts) > 1:
                pairs = (parts[i:i + 2] for i in range(0, len(parts), 2))
                parts = [multiply(*p) if len(p) > 1 else p[0] for p in pairs]
            known[key] = parts[0]
        out.append(known[key])
        start = end + 1
    return out


def apply_audit(audit: str, state: int, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    """The turns that the edits of ``audit`` leave, from ``state`` on."""
    out, at = ([], []), 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else (roles[at], texts[at])
        at += letter != "I"
        if letter == "D":
            continue
        if letter == "K":
            state = _NEXT[state, role[:1]]
        else:
            role, state = _added(state)
        out[0].append(role)
        out[1].append(text)
    return out


def classify(turns: DataFrame) -> DataFrame:
    """All turns with their ``fault``, null if none; null roles and texts count as one space.

    A turn is blank without a character other than white space, a duplicate if an
    earlier one has its role and text, and truncated if it does not end in ``.``, ``!``
    or ``?``. The first of these counts. Of equal turns with one number, one comes first.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text")).withColumn("same", F.md5("text"))
    order = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = measured(turns.groupBy("conv_id", "role", "same").agg(
        F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("same").alias("s"),
        F.col("first.turn").alias("t")))
    trimmed = F.expr(f"rtrim('{_SPACES}', text)")
    return turns.join(repeated, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r"))
                      & (F.col("same") == F.col("s")), "left").select(
        "conv_id", "turn", "role", "text", "same",
        F.when(trimmed == "", "blank").when(F.col("s").isNotNull() & ~F.col("turn").eqNullSafe(F.col("t")), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))


def conversations_of(batches: Iterator[pa.RecordBatch]) -> tuple[list[dict[str, list]], list[Matrix]]:
    """The conversations, or parts of them, in the sorted rows of a task, and the transfer matrix of each."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return [], []
    table = pa.Table.from_batches(held)
    rows = {name: table.column(name).to_pylist() for name in table.column_names}
    ids, key = rows["conv_id"], list(zip(*(rows[c] for c in ("conv_id", "turn", "role", "same"))))
    starts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
    for i in range(1, len(ids)):
        if key[i] == key[i - 1] and rows["fault"][i] != "blank":
            rows["fault"][i] = "duplicate"
    numbers = {s: i for i, s in enumerate(SYMBOLS)}
    symbols = [numbers[r[:1] if r[:1] in ("s", "u", "a") else "", "blank" if f == "duplicate" else f or ""]
               for r, f in zip(rows["role"], rows["fault"])]
    stops = [*starts[1:], len(ids)]
    parts = [{name: values[a:b] for name, values in rows.items()} for a, b in zip(starts, stops)]
    return parts, sequence_matrices(np.array(symbols), np.subtract(stops, starts))


def split_conversations(ordered: DataFrame) -> dict[tuple, tuple[int, int, bool]]:
    """How to pass through the parts of conversations that span several tasks.

    Maps (conv_id, task) to the states before and after that part, and whether it is
    the last. A task has two such parts at most, its first and its last.
    """
    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, matrices = conversations_of(batches)
        for i in sorted({0, len(parts) - 1} if parts else ()):
            ways = [way for row in matrices[i] for way in row]
            yield pa.RecordBatch.from_pylist([{
                "conv_id": parts[i]["conv_id"][0], "task": parts[i]["task"][0],
                "costs": [w and w[0] for w in ways], "audits": [w and letters(w[1]) for w in ways]}],
                to_arrow_schema(ways_type))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation in _by_conversation(batches):
            # For each state, the best way there so far, with the states between the parts.
            ways = [(0, "", (START,)), None, None, None]
            for part in conversation:
                after = [None] * 4
                for i, way in enumerate(ways):
                    for j in range(4):
                        if way and (cost := part["costs"][4 * i + j]) is not None:
                            new = (way[0] + cost, way[1] + part["audits"][4 * i + j], (*way[2], j))
                            after[j] = min(filter(None, (after[j], new)))
                ways = after
            ended = [(w[0] + end[0], w[1] + end[1], w[2]) for i, w in enumerate(ways) if w
                     for j in (START, ASSISTANT) if (end := INSERTS[i][j])]
            states = min(ended)[2]
            yield pa.RecordBatch.from_pylist([
                {"conv_id": p["conv_id"], "task": p["task"], "before": a, "after": b, "last": p is conversation[-1]}
                for p, a, b in zip(conversation, states, states[1:])], to_arrow_schema(states_type))

    part = f"conv_id {dict(ordered.dtypes)['conv_id']}, task int"
    ways_type = StructType.fromDDL(f"{part}, costs array<long>, audits array<string>")
    states_type = StructType.fromDDL(f"{part}, before long, after long, last boolean")
    edges = materialize(ordered.mapInArrow(outer, ways_type))
    several = edges.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("c"))
    split = edges.join(several, F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")
    found = split.repartition("conv_id").sortWithinPartitions("conv_id", "task").mapInArrow(
        chain, states_type).collect()
    return {(r["conv_id"], r["task"]): (r["before"], r["after"], r["last"]) for r in found}


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each conversation, from batches sorted by it."""
    held = []
    for row in (r for b in batches for r in b.to_pylist()):
        if held and held[0]["conv_id"] != row["conv_id"]:
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def repair(turns: DataFrame) -> DataFrame:
    """Repaired conversations, in one row for each task that a conversation spans.

    ``roles`` and ``texts`` are the repaired turns, ``audit`` the initials of the edits
    (Keep, Rerole, Delete, Insert) and ``cost`` their cost; ties take the audit that
    comes first. The counts of faults are those before the repair. Rows of a conversation
    follow each other by ``task``. ``turns`` needs conv_id (a long or a string), turn, role
    and text, any of them null; other columns are ignored.
    """
    rows = classify(turns)
    tasks = 1 + turns.count() // ROWS_A_TASK
    order = ["conv_id", "turn", "role", "same"]
    ordered = materialize(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn(
        "task", F.spark_partition_id()))
    split = split_conversations(ordered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for part, matrix in zip(*conversations_of(batches)):
            conv_id, task, initials = part["conv_id"][0], part["task"][0], [r[:1] for r in part["role"]]
            before, after, last = split.get((conv_id, task), (START, None, True))
            ways = [way if after in (None, state) else None for state, way in enumerate(matrix[before])]
            if last:
                ways = multiply([ways], INSERTS)[0]
            cost, audit = _better(ways[START], ways[ASSISTANT]) if last else ways[after]
            audit = letters(audit)
            roles, texts = apply_audit(audit, before, part["role"], part["text"])
            numbers = [t for t in part["turn"] if t is not None]
            faults = part["fault"]
            out.append({
                "conv_id": conv_id, "task": task, "first_turn": min(numbers, default=None),
                "last_turn": max(numbers, default=None), "turns": len(set(numbers)),
                "blank": faults.count("blank"), "duplicate": faults.count("duplicate"),
                "truncated": faults.count("truncated"),
                "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
                "opening": initials[0], "closing": initials[-1], "cost": cost, "audit": audit,
                "roles": roles, "texts": texts})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, to_arrow_schema(kind))
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, to_arrow_schema(kind))

    kind = StructType.fromDDL(f"""conv_id {dict(ordered.dtypes)['conv_id']}, task int, first_turn long, last_turn long,
        turns long, blank long, duplicate long, truncated long, illegal long, opening string, closing string, cost long,
        audit string, roles array<string>, texts array<string>""")
    return ordered.mapInArrow(run, kind)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text, for each conv_id of ``conversations``.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles may
    not follow each other. ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text``, joined by line ends. A conversation without turns has zeros, no edits
    and the digest of an empty string.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summed = ("turns", "blank", "duplicate", "truncated", "illegal", "cost")
        state, digest = None, None

        def result() -> pa.RecordBatch:
            seen = state["first_turn"] is not None
            return pa.RecordBatch.from_pylist([{
                "conv_id": state["conv_id"],
                "gaps": state["last_turn"] - state["first_turn"] + 1 - state["turns"] if seen else 0,
                **{c: state[c] for c in summed[1:]}, "audit": "".join(state["audit"]),
                "repaired_sha256": digest.hexdigest()}], to_arrow_schema(kind))

        for batch in batches:
            for row in batch.to_pylist():
                lines = "\n".join(map(":".join, zip(row["roles"], row["texts"])))
                if state and state["conv_id"] == row["conv_id"]:
                    for c in summed:
                        state[c] += row[c]
                    state["turns"] -= row["first_turn"] is not None and state["last_turn"] == row["first_turn"]
                    state["illegal"] += state["closing"] + row["opening"] not in _LEGAL
                    state["closing"] = row["closing"]
                    state["audit"].append(row["audit"])
                    if row["first_turn"] is not None:
                        state["last_turn"] = row["last_turn"]
                        if state["first_turn"] is None:
                            state["first_turn"] = row["first_turn"]
                    if row["roles"]:
                        digest.update(("\n" * state["begun"] + lines).encode())
                        state["begun"] = True
                    continue
                if state:
                    yield result()
                state, digest = row | {"audit": [row["audit"]], "begun": bool(row["roles"])}, sha256(lines.encode())
        if state:
            yield result()

    parts = repair(turns)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kind = StructType.fromDDL(f"conv_id {dict(turns.dtypes)['conv_id']}, {', '.join(c + ' long' for c in counts)}, "
                              "audit string, repaired_sha256 string")
    found = parts.repartition("conv_id").sortWithinPartitions("conv_id", "task").mapInArrow(run, kind)
    every = conversations.select(F.col("conv_id").alias("c")).distinct()
    return every.join(found, F.col("c").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("c").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
