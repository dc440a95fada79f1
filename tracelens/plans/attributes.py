"""Machine attributes and task placement constraints.

Attribute state follows a simple rule: for each (machine, attribute) the row with the
latest time decides; among rows at the same time a deletion wins, then the largest value
by byte order. Attribute history grows with the number of machines, not with the workload;
constraint rows, which do grow with it, are never paired with each machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import integer_order, is_integer_text
from tracelens.sources.storage import checkpoint_root
from tracelens.schemas import (
    CMP_EQUAL,
    CMP_GREATER_THAN,
    CMP_LESS_THAN,
    CMP_NOT_EQUAL,
    END_OF_TRACE_US,
    SCHEDULE,
    TASK_KEY,
)

_PAIR = ["machine_id", "attribute_name"]


def _deciding(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The deciding row per key: largest (time, deleted, value)."""
    best = F.max(F.struct("time_us", "attribute_deleted", "attribute_value"))
    decided_time = [] if "time_us" in keys else [F.col("_d.time_us").alias("time_us")]
    return rows.groupBy(*keys).agg(best.alias("_d")).select(
        *keys,
        *decided_time,
        F.col("_d.attribute_deleted").alias("attribute_deleted"),
        F.col("_d.attribute_value").alias("attribute_value"),
    )


def machine_attribute_state(machine_attributes: DataFrame) -> DataFrame:
    """Each machine's attribute values at the end of the log, deletions applied.

    Columns: machine_id, attribute_name, attribute_value, set_us.
    """
    final = _deciding(machine_attributes, _PAIR)
    return final.where(F.col("attribute_deleted") != 1).select(
        *_PAIR, "attribute_value", F.col("time_us").alias("set_us")
    )


def attribute_coverage(machine_attributes: DataFrame) -> DataFrame:
    """How many machines have each attribute, its distinct values, and whether all are integers.

    Columns: attribute_name, machines, distinct_values, numeric.
    """
    state = machine_attribute_state(machine_attributes)
    numeric = F.bool_and(F.when(F.col("attribute_value").isNotNull(), is_integer_text("attribute_value")))
    return state.groupBy("attribute_name").agg(
        F.count("*").alias("machines"),
        F.count_distinct("attribute_value").alias("distinct_values"),
        F.coalesce(numeric, F.lit(True)).alias("numeric"),
    )


def attribute_versions(machine_attributes: DataFrame) -> DataFrame:
    """Validity intervals of each (machine, attribute) state.

    Every distinct time of a pair opens a version decided by the rows at that time;
    ``valid_to_us`` is the pair's next time (null for the last). Columns: machine_id,
    attribute_name, valid_from_us, valid_to_us, is_set, attribute_value.
    """
    per_time = _deciding(machine_attributes, [*_PAIR, "time_us"])
    w = Window.partitionBy(*_PAIR).orderBy("time_us")
    return per_time.select(
        *_PAIR,
        F.col("time_us").alias("valid_from_us"),
        F.lead("time_us").over(w).alias("valid_to_us"),
        (F.col("attribute_deleted") != 1).alias("is_set"),
        "attribute_value",
    )


def _changes(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Changes in the number of machines per key and time. Columns: keys..., t, d."""
    deltas = versions.select(*keys, F.col("valid_from_us").alias("t"), F.lit(1).alias("d")).unionByName(
        versions.where(F.col("valid_to_us").isNotNull()).select(
            *keys, F.col("valid_to_us").alias("t"), F.lit(-1).alias("d")
        )
    )
    return deltas.groupBy(*keys, "t").agg(F.sum("d").alias("d"))


def _rank_ranges(position: F.Column, size: F.Column) -> F.Column:
    """The ranges of ranks that a position from 1 to ``size`` lies in, as in a binary indexed tree.

    A range is known by its last rank q * 2**j with q odd, and has 2**j ranks.
    """
    levels = F.sequence(F.lit(0), F.length(F.bin(size)) - 1)
    ends = F.transform(levels, lambda j: F.ceil(position / F.pow(F.lit(2), j)).cast("bigint") * F.pow(F.lit(2), j).cast("bigint"))
    odd = lambda end, j: F.floor(end / F.pow(F.lit(2), j)).cast("bigint") % 2 == 1
    return F.filter(ends, odd)


def _ranges_up_to(rank: F.Column) -> F.Column:
    """The ranges of :func:`_rank_ranges` that together hold the ranks from 1 to ``rank``."""
    levels = F.sequence(F.lit(0), F.length(F.bin(rank)) - 1)
    ends = F.transform(levels, lambda j: F.floor(rank / F.pow(F.lit(2), j)).cast("bigint") * F.pow(F.lit(2), j).cast("bigint"))
    return F.filter(ends, lambda end, j: F.floor(rank / F.pow(F.lit(2), j)).cast("bigint") % 2 == 1)


def _threshold_ranks(thresholds: DataFrame, values: DataFrame) -> DataFrame:
    """For every integer value of an attribute, how many thresholds lie below it and up to it.

    Columns: attribute_name, attribute_value, below, upto, size (of all ranks, which start at 1).
    """
    both = thresholds.withColumn("is_threshold", F.lit(1)).unionByName(values.withColumn("is_threshold", F.lit(0)))
    both = both.withColumn("place", integer_order("attribute_value"))
    name = Window.partitionBy("attribute_name")
    upto = F.sum("is_threshold").over(name.orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.sum("is_threshold").over(Window.partitionBy("attribute_name", "place"))
    ranked = both.select("attribute_name", "attribute_value", (upto - same).alias("below"), upto.alias("upto"), (F.sum("is_threshold").over(name) + 1).alias("size"))
    return ranked.distinct()


def constraint_satisfying_machines(
    task_constraints: DataFrame, machine_attributes: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """For each distinct constraint row, how many machines satisfied it at its time.

    Candidates are the machines of the machine log. Changes in the number of machines that have an
    attribute, and a value of it, are put in one order of time with the constraints' questions,
    and each question reads the running sum. For ordered comparisons the thresholds of an attribute
    are ranked. A change then counts in a few ranges of ranks, and a question adds up a few, both at most the
    logarithm of the number of thresholds; no constraint is paired with machines or values.
    Columns: the six constraint columns and machines.
    """
    candidates = machine_events.select("machine_id").distinct()
    versions = attribute_versions(machine_attributes.join(candidates, "machine_id", "left_semi"))
    # Read by several branches below, and much smaller than what it comes from.
    checkpoint_root(machine_events.sparkSession)
    changes = _changes(versions.where("is_set"), ["attribute_name", "attribute_value"]).checkpoint()

    constraints = task_constraints.distinct()
    key_cols = ["time_us", "comparison_operator", "attribute_name", "attribute_value"]
    op, value = F.col("comparison_operator"), F.col("attribute_value")
    asked = constraints.select(*key_cols).distinct()
    is_ordered = op.isin(CMP_LESS_THAN, CMP_GREATER_THAN)
    ordered = asked.where(is_ordered & is_integer_text(value))
    pair = ["attribute_name", "attribute_value"]
    integers = changes.where(is_integer_text(value))
    ranks = _threshold_ranks(ordered.select(*pair).distinct(), integers.select(*pair).distinct())

    # Where a change counts, and where a question looks: the attribute, one value, or a range of ranks.
    place = lambda kind, text=None, end=None: F.struct(
        F.lit(kind).alias("kind"), (F.lit(None) if text is None else text).cast("string").alias("text"), (F.lit(None) if end is None else end).cast("bigint").alias("end")
    )
    ranges = lambda kind, ends: F.transform(ends, lambda end: place(kind, end=end))
    ranked = integers.join(ranks, pair).select(
        "attribute_name",
        "t",
        "d",
        F.explode(
            F.concat(
                ranges("less", _rank_ranges(F.col("upto") + 1, F.col("size"))),
                ranges("greater", _rank_ranges(F.col("below") + 1, F.col("size"))),
            )
        ).alias("place"),
    )
    plain = changes.select("attribute_name", "t", "d", F.explode(F.array(place("any"), place("value", value))).alias("place"))
    steps = plain.unionByName(ranked).groupBy("attribute_name", "place", "t").agg(F.sum("d").alias("d"))

    question = F.struct(*key_cols).alias("question")
    term = lambda places, sign: F.transform(places, lambda p: F.struct(p.alias("place"), F.lit(sign).alias("sign")))
    below, whole, upto = (_ranges_up_to(c) for c in (F.col("below") + 1, F.col("size"), F.col("upto")))
    terms = F.when(op == CMP_LESS_THAN, term(ranges("less", below), 1)).otherwise(
        F.concat(term(ranges("greater", whole), 1), term(ranges("greater", upto), -1))
    )
    by_rank = ordered.join(ranks, pair).select("attribute_name", F.col("time_us").alias("t"), question, F.inline(terms))
    by_value = asked.where(~is_ordered).select(
        "attribute_name",
        F.col("time_us").alias("t"),
        question,
        F.when(value.isNull(), place("any")).otherwise(place("value", value)).alias("place"),
        F.lit(1).alias("sign"),
    )
    so_far = (
        Window.partitionBy("attribute_name", "place")
        .orderBy("t", F.col("question").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sequence = steps.unionByName(by_rank.unionByName(by_value), allowMissingColumns=True)
    answers = (
        sequence.select("question", (F.coalesce(F.sum("d").over(so_far), F.lit(0)) * F.col("sign")).alias("n"))
        .where(F.col("question").isNotNull())
        .groupBy("question")
        .agg(F.sum("n").alias("n"))
    )

    total = candidates.agg(F.count("*")).scalar()
    n = F.coalesce("n", F.lit(0))
    # Without a value, EQUAL asks for the attribute to be absent and NOT EQUAL for it to be set.
    others = op == F.when(value.isNotNull(), CMP_NOT_EQUAL).otherwise(CMP_EQUAL)
    machines = F.when(op.isin(CMP_EQUAL, CMP_NOT_EQUAL) & others, total - n).otherwise(n)
    # Null attribute values must match in the join back to the rows.
    same = F.struct(*[constraints[c] for c in key_cols]).eqNullSafe(answers["question"])
    return constraints.join(answers, same, "left").select(
        "time_us", "job_id", "task_index", "comparison_operator", "attribute_name", "attribute_value", machines.cast("bigint").alias("machines")
    )


def _satisfied(op, want, is_set, have) -> F.Column:
    """Whether a machine state (is_set, have) meets constraint (op, want)."""
    present = F.coalesce(is_set, F.lit(False))
    return (
        F.when(op == CMP_EQUAL, F.when(want.isNull(), ~present).otherwise(present & have.eqNullSafe(want)))
        .when(op == CMP_NOT_EQUAL, F.when(want.isNull(), present).otherwise(~present | ~have.eqNullSafe(want)))
        .when(
            op.isin(CMP_LESS_THAN, CMP_GREATER_THAN),
            present
            & is_integer_text(have)
            & is_integer_text(want)
            & F.when(
                op == CMP_LESS_THAN, integer_order(have) < integer_order(want)
            ).otherwise(integer_order(have) > integer_order(want)),
        )
    )


def constraint_violations(
    task_events: DataFrame, task_constraints: DataFrame, machine_attributes: DataFrame
) -> DataFrame:
    """Placements on machines that failed the task's constraints when it was scheduled.

    A placement uses the task's constraint rows recorded at the latest constraint time not
    after it; the machine's attribute state is taken as of the placement time.
    Columns: job_id, task_index, time_us, machine_id, violated.
    """
    placements = (
        task_events.where(
            (F.col("event_type") == SCHEDULE)
            & F.col("machine_id").isNotNull()
            & (F.col("time_us") < F.lit(END_OF_TRACE_US))
        )
        .select(*TASK_KEY, "time_us", "machine_id")
        .distinct()
    )
    constraints = task_constraints.distinct().withColumnRenamed("time_us", "c_time")
    times = constraints.select(*TASK_KEY, "c_time").distinct()
    chosen = (
        placements.join(times, list(TASK_KEY))
        .where(F.col("c_time") <= F.col("time_us"))
        .groupBy(*TASK_KEY, "time_us", "machine_id")
        .agg(F.max("c_time").alias("c_time"))
    )
    checks = chosen.join(constraints, [*TASK_KEY, "c_time"])
    versions = attribute_versions(machine_attributes).alias("v")
    cond = [
        F.col("c.machine_id") == F.col("v.machine_id"),
        F.col("c.attribute_name") == F.col("v.attribute_name"),
        F.col("v.valid_from_us") <= F.col("c.time_us"),
        F.col("v.valid_to_us").isNull() | (F.col("v.valid_to_us") > F.col("c.time_us")),
    ]
    state = checks.alias("c").join(versions, cond, "left")
    ok = _satisfied(
        F.col("c.comparison_operator"), F.col("c.attribute_value"), F.col("v.is_set"), F.col("v.attribute_value")
    )
    failing = state.where(~F.coalesce(ok, F.lit(False)))
    return failing.groupBy("c.job_id", "c.task_index", "c.time_us", "c.machine_id").agg(
        F.count("*").alias("violated")
    ).select("job_id", "task_index", "time_us", "machine_id", "violated")


def constrained_tasks_by_class(task_events: DataFrame, task_constraints: DataFrame) -> DataFrame:
    """Share of tasks with placement constraints, per smallest class.

    Columns: scheduling_class, tasks, constrained, share.
    """
    tasks = task_events.groupBy(*TASK_KEY).agg(F.min("scheduling_class").alias("scheduling_class")).where(
        F.col("scheduling_class").isNotNull()
    )
    constrained = task_constraints.select(*TASK_KEY).distinct().withColumn("_c", F.lit(True))
    flagged = tasks.join(constrained, list(TASK_KEY), "left")
    out = flagged.groupBy("scheduling_class").agg(
        F.count("*").alias("tasks"), F.count_if(F.col("_c").isNotNull()).alias("constrained")
    )
    return out.withColumn("share", F.col("constrained") / F.col("tasks"))
