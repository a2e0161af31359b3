"""Repairs the structure of conversations at the least cost, and says what was wrong with them.

A repaired conversation is empty, or a system turn that may be missing followed
by pairs of a user's and an assistant's turn. Blank and repeated turns go,
truncated ones cost extra, and roles are changed or empty turns inserted where
that is cheapest.

Turns are sorted over all tasks and solved in runs of at most 256. Several runs of
one conversation are in turn solved as turns are, so no search grows with a conversation.
"""

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm import edit_lattice
from tidemark.llm.staging import staged

SPACE = " \t\n\v\f\r"
# Turns of a run as a power of two.
RUN = 8
LEGAL = {"su", "ua", "au"}
REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, sha256 string"
COSTS = {"K": 0, "I": edit_lattice.INSERT, "R": edit_lattice.RENAME, "D": edit_lattice.DELETE}


def _ordered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(k, turn, role, text, at): the rows in order, with numbers that rise within a conversation."""
    space = lambda name: F.coalesce(turns[name], F.lit(" "))
    rows = turns.select(turns[key].alias("k"), turns[turn].alias("turn"), space(role).alias("role"), space(text).alias("text"))
    order = [F.col("k"), F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(rows.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")


def _with_faults(rows: DataFrame) -> DataFrame:
    """Adds ``fault``, the first that holds: b blank, d repeats an earlier turn, t truncated, else -."""
    content = F.sha2("text", 256)
    first = staged(rows.groupBy("k", "role", content.alias("content")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n").toDF("_k", "_role", "_content", "_first"), "repeated-turns")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(end == "", "b").when(F.col("at") > F.col("_first"), "d").when(end.isin(".", "!", "?"), "-").otherwise("t"))
    joined = rows.join(first, F.col("k").eqNullSafe(F.col("_k")) & (F.col("role") == F.col("_role")) & (content == F.col("_content")), "left")
    return joined.select(*rows.columns, fault.alias("fault"))


def _run_layer(layers: Column) -> Column:
    import pandas as pd

    @F.pandas_udf("string")
    def join(runs: pd.Series) -> pd.Series:
        return runs.map(lambda run: edit_lattice.run_layer(tuple(run)))

    return join(layers)


def _nodes(layers: Column, start: Column, goal: Column) -> Column:
    """The node after each layer."""
    import pandas as pd

    @F.pandas_udf("array<string>")
    def solve(runs: pd.Series, starts: pd.Series, goals: pd.Series) -> pd.Series:
        return pd.Series([[node for _, node in edit_lattice.solve(tuple(r), s, g)] for r, s, g in zip(runs, starts, goals)])

    return solve(layers, start, goal)


def _edits(layers: Column, start: Column, goal: Column) -> Column:
    import pandas as pd

    @F.pandas_udf("array<string>")
    def solve(runs: pd.Series, starts: pd.Series, goals: pd.Series) -> pd.Series:
        return pd.Series([edit_lattice.edits(tuple(r), s, g) for r, s, g in zip(runs, starts, goals)])

    return solve(layers, start, goal)


def _runs(rows: DataFrame, at: str, layer: Column) -> DataFrame:
    """(k, run, first, layers): up to 256 neighbouring rows of a conversation in one array."""
    listed = F.array_sort(F.collect_list(F.struct(at, layer.alias("layer"))))
    runs = rows.groupBy("k", F.shiftright(at, RUN).alias("run")).agg(F.min(at).alias("first"), listed.alias("l"))
    return runs.select("k", "run", "first", F.col("l.layer").alias("layers"))


def _between(runs: DataFrame) -> DataFrame:
    """Adds to each run the nodes where the cheapest repair of its conversation enters (``start``) and leaves it (``goal``)."""
    several = staged(runs.groupBy("k").agg(F.count("*").alias("n")).where("n > 1").select(F.col("k").alias("_k")), "long-conversations")
    is_long = F.col("k").eqNullSafe(F.col("_k"))
    short = runs.join(several, is_long, "left_anti").select("*", F.lit(edit_lattice.START).alias("start"), F.lit(edit_lattice.END).alias("goal"))
    if several.isEmpty():
        return short
    number = (F.row_number().over(Window.partitionBy("k").orderBy("run")) - 1).cast("bigint")
    long = staged(runs.join(several, is_long, "left_semi").select("*", number.alias("number")), "runs-of-turns")
    upper = _between(staged(_runs(long, "number", _run_layer(F.col("layers"))), "joined-runs"))
    nodes = upper.select(F.col("k").alias("_k"), "first", "start", "goal", _nodes(F.col("layers"), F.col("start"), F.col("goal")).alias("nodes"))
    nodes = nodes.select("_k", "first", "start", "goal", "nodes", F.posexplode("nodes").alias("i", "node"))
    last = (F.col("goal") == edit_lattice.END) & (F.col("i") == F.size("nodes") - 1)
    nodes = nodes.select("_k", (F.col("first") + F.col("i")).alias("_number"),
                         F.when(F.col("i") == 0, F.col("start")).otherwise(F.get("nodes", F.col("i") - 1)).alias("start"),
                         F.when(last, edit_lattice.END).otherwise(F.col("node")).alias("goal"))
    long = long.join(nodes, is_long & (F.col("number") == F.col("_number")))
    return short.unionByName(long.select(*short.columns))


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per row of ``turns``: k (its key), at, turn, role, text, fault, audit, and ``repaired``: the turns in its place.

    Exploding ``repaired`` in the order of ``at`` gives the repaired
    conversations. Rows are taken by turn, nulls first, then by role and a hash of
    the text. A null role or text counts as one space; rows with a null key
    are one conversation. An empty table gives no row.
    """
    rows = staged(_with_faults(_ordered(turns, key, turn, role, text)), "turns-with-faults")
    initial = F.left("role", F.lit(1))
    layer = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), "fault")
    runs = _between(staged(_runs(rows, "at", layer), "runs-of-turns"))
    runs = staged(runs.select(F.col("k").alias("_k"), F.col("run").alias("_run"), "first",
                              _edits(F.col("layers"), F.col("start"), F.col("goal")).alias("edits")), "edited-runs")
    rows = rows.join(runs, F.col("k").eqNullSafe(F.col("_k")) & (F.shiftright("at", RUN) == F.col("_run")))
    rows = rows.withColumn("edits", F.get("edits", (F.col("at") - F.col("first")).cast("int")))
    name = lambda e: F.when(F.lower(e) == "u", "user").when(F.lower(e) == "a", "assistant").otherwise(F.col("role"))
    repaired = F.transform(F.filter(F.split("edits", ""), lambda e: ~e.isin("d", "")), lambda e: F.struct(
        name(e).alias("role"), F.when(e.isin("u", "a"), "").otherwise(F.col("text")).alias("text")))
    return rows.select("k", "at", "turn", "role", "text", "fault", F.translate("edits", "uaUAkd", "IIRRKD").alias("audit"),
                       repaired.alias("repaired"))


class _Report:
    """What was wrong with one conversation, from its rows in order."""

    def __init__(self, key: str | None):
        self.key, self.turns, self.first, self.last = key, 0, None, None
        self.faults, self.illegal, self.cost, self.audit = dict.fromkeys("bdt-", 0), 0, 0, []
        self.initial, self.hash, self.begun = None, hashlib.sha256(), False

    def add(self, turn: str | None, initial: str, fault: str, audit: str, lines: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.turns += 1
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL
        self.initial = initial
        self.faults[fault] += 1
        self.cost += sum(map(COSTS.__getitem__, audit)) + (edit_lattice.TRUNCATED if fault == "t" and "D" not in audit else 0)
        self.audit.append(audit)
        if lines is not None:
            self.hash.update((("\n" if self.begun else "") + lines).encode("utf-8", "surrogatepass"))
            self.begun = True

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *map(self.faults.get, "bdt"), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def report(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation of ``repair``: missing turn numbers, faults, illegal neighbours, cost, audit and a digest.

    The digest is the SHA-256 of the repaired turns as ``role:text`` lines. Rows
    stream through, so the longest conversation takes no more memory than its audit.
    """
    import pandas as pd

    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = repaired.repartition("k").sortWithinPartitions("k", "at").select(
        F.col("k").cast("string").alias("k"), F.col("turn").cast("string"), F.left("role", F.lit(1)).alias("initial"), "fault", "audit",
        F.when(F.size("repaired") > 0, lines).alias("lines"))

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["k", *(part.split()[0] for part in REPORT.split(", "))]
        now = None
        for batch in batches:
            done = []
            for k, *row in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch)):
                if now is None or k != now.key:
                    done += [now.row()] if now else []
                    now = _Report(k)
                now.add(*row)
            yield pd.DataFrame(done, columns=names)
        if now:
            yield pd.DataFrame([now.row()], columns=names)

    type_ = repaired.schema["k"].dataType
    return rows.mapInPandas(stream, f"k string, {REPORT}").withColumn("k", F.col("k").cast(type_)).withColumnRenamed("k", key)
