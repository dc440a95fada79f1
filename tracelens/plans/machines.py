"""Machine capacity, outages and history, from the machine event log.

The machine tables describe the cluster, not the workload: they grow with the number of
machines (about 12,000 per cluster), so per-machine windows here are small and bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import bit_length_bucket, seconds, state_name, traced_time
from tracelens.schemas import DAY_US, END_OF_TRACE_US, MACHINE_ADD, MACHINE_REMOVE, MACHINE_UPDATE


def machine_cpu_distribution(machine_events: DataFrame) -> DataFrame:
    """Machines counted by CPU capacity, each at its smallest recorded non-null capacity.

    A capacity of 0 counts; rows without capacity are ignored, whatever their event type.
    Columns: cpus, machines.
    """
    per_machine = (
        machine_events.where(F.col("cpus").isNotNull()).groupBy("machine_id").agg(F.min("cpus").alias("cpus"))
    )
    return per_machine.groupBy("cpus").agg(F.count("*").alias("machines"))


def _event_order() -> list:
    """Per-machine event order: time, then REMOVE before ADD before UPDATE, then cpus, memory and
    platform, each with nulls first; rows tied on all of these are equal."""
    type_rank = (
        F.when(F.col("event_type") == MACHINE_REMOVE, 0)
        .when(F.col("event_type") == MACHINE_ADD, 1)
        .otherwise(2)
    )
    return [F.col("time_us"), type_rank, *(F.col(c).asc_nulls_first() for c in ("cpus", "memory", "platform_id"))]


def _latest_state(frame: Window) -> F.Column:
    """'up'/'down' by the latest ADD or REMOVE within ``frame``, null before any."""
    add_or_remove = F.when(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE), F.col("event_type"))
    return state_name(F.last(add_or_remove, True).over(frame))


def machine_segments(machine_events: DataFrame) -> DataFrame:
    """Splits each machine's timeline into segments, one per event.

    Repeated rows and events at the end sentinel are dropped. Each event opens a segment
    that ends at the machine's next event or at the horizon (the largest remaining time).
    A segment carries the state of the latest ADD or REMOVE up to and including its
    opening event ('up'/'down', null before any), the latest non-null cpus (``capacity``),
    and ``next_add_us``, the time of the first ADD after the opening event.

    Columns: machine_id, start_us, end_us, state, capacity, next_add_us.
    """
    events = machine_events.where(F.col("time_us") != F.lit(END_OF_TRACE_US)).distinct()
    horizon = events.agg(F.max("time_us")).scalar()
    order = _event_order()
    w = Window.partitionBy("machine_id").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The first ADD after each event, found with a running minimum over the reversed order
    # (a frame ending at unboundedFollowing would be recomputed for every row).
    reverse = [F.col("time_us").desc(), order[1].desc(), F.col("cpus").desc_nulls_last()]
    after = Window.partitionBy("machine_id").orderBy(*reverse).rowsBetween(Window.unboundedPreceding, -1)
    add_time = F.when(F.col("event_type") == MACHINE_ADD, F.col("time_us"))
    return events.select(
        "machine_id",
        F.col("time_us").alias("start_us"),
        F.coalesce(F.lead("time_us").over(w), horizon).alias("end_us"),
        _latest_state(upto).alias("state"),
        F.last("cpus", True).over(upto).alias("capacity"),
        F.min(add_time).over(after).alias("next_add_us"),
    )


def machine_outages(machine_events: DataFrame) -> DataFrame:
    """Periods in which a machine went offline and later came back.

    Down segments followed by an ADD form outages; consecutive down segments that share
    the same next ADD are one outage, from the start of the first to that ADD. Outages of
    zero length are dropped. Columns: machine_id, down_us, up_us, duration_us.
    """
    down = machine_segments(machine_events).where((F.col("state") == "down") & F.col("next_add_us").isNotNull())
    outages = down.groupBy("machine_id", F.col("next_add_us").alias("up_us")).agg(F.min("start_us").alias("down_us"))
    return outages.select(
        "machine_id", "down_us", "up_us", (F.col("up_us") - F.col("down_us")).alias("duration_us")
    ).where(F.col("duration_us") > 0)


def maintenance_loss(machine_events: DataFrame) -> DataFrame:
    """Share of CPU capacity over time lost while machines were offline and later reconnected.

    Each segment weighs capacity x length in seconds. Lost sums counted down segments
    (those followed by an ADD); total is lost plus up segments. Segments with unknown
    state or capacity, and time after a permanent removal, are in neither sum.
    Columns: lost_cpu_seconds, total_cpu_seconds, share.
    """
    seg = machine_segments(machine_events).where(F.col("capacity").isNotNull())
    weight = F.col("capacity") * seconds(F.col("end_us") - F.col("start_us"))
    lost = F.sum(F.when((F.col("state") == "down") & F.col("next_add_us").isNotNull(), weight))
    up = F.sum(F.when(F.col("state") == "up", weight))
    totals = seg.agg(
        F.coalesce(lost, F.lit(0.0)).alias("lost_cpu_seconds"), F.coalesce(up, F.lit(0.0)).alias("up_cpu_seconds")
    )
    return totals.select(
        "lost_cpu_seconds",
        (F.col("lost_cpu_seconds") + F.col("up_cpu_seconds")).alias("total_cpu_seconds"),
    ).withColumn("share", F.try_divide("lost_cpu_seconds", "total_cpu_seconds"))


def machine_churn_by_day(machine_events: DataFrame) -> DataFrame:
    """Machines added, removed and updated per day (distinct events inside the trace).

    Columns: day, adds, removes, updates, machines.
    """
    events = machine_events.where(traced_time("time_us")).distinct()
    return events.groupBy(F.floor(F.col("time_us") / F.lit(DAY_US)).cast("bigint").alias("day")).agg(
        F.count_if(F.col("event_type") == MACHINE_ADD).alias("adds"),
        F.count_if(F.col("event_type") == MACHINE_REMOVE).alias("removes"),
        F.count_if(F.col("event_type") == MACHINE_UPDATE).alias("updates"),
        F.count_distinct("machine_id").alias("machines"),
    )


def machine_capacity_history(machine_events: DataFrame) -> DataFrame:
    """Versioned history of each machine's state and capacity, for joins as of a time.

    Each distinct (machine, time) opens a version that reflects every event up to and
    including the last one at that time: state by the latest ADD/REMOVE, and cpus, memory
    and platform each the latest non-null value. ``valid_to_us`` is the next version's
    start (null for the current one). Columns: machine_id, valid_from_us, valid_to_us,
    state, cpus, memory, platform_id.
    """
    events = machine_events.where(F.col("time_us") != F.lit(END_OF_TRACE_US)).distinct()
    w = Window.partitionBy("machine_id").orderBy(*_event_order())
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.select(
        "machine_id",
        "time_us",
        F.lead("time_us").over(w).alias("_next_time"),
        _latest_state(upto).alias("state"),
        F.last("cpus", True).over(upto).alias("cpus"),
        F.last("memory", True).over(upto).alias("memory"),
        F.last("platform_id", True).over(upto).alias("platform_id"),
    )
    # The last event at each time carries the version; its successor's time closes it.
    versions = running.where(F.col("_next_time").isNull() | (F.col("_next_time") != F.col("time_us")))
    return versions.select(
        "machine_id",
        F.col("time_us").alias("valid_from_us"),
        F.col("_next_time").alias("valid_to_us"),
        "state",
        "cpus",
        "memory",
        "platform_id",
    )


_INVENTORY_FIELDS = ("state", "cpus", "memory", "platform_id")
INVENTORY_COLUMNS = ["machine_id", "state", "cpus", "memory", "platform_id", "last_event_us"]


def inventory_state(machine_events: DataFrame) -> DataFrame:
    """Each machine's latest value of every field, with the position that set it.

    A field's position is the sort key of the event that last set it in the per-machine
    event order (time, REMOVE before ADD before UPDATE, then the values with nulls first). The table is
    an aggregation, not a window, and two such tables merge exactly by taking, per field,
    the value at the larger position (:func:`merge_inventory`).
    Columns: machine_id, last_event_us, and <field>, <field>_key for state, cpus, memory,
    platform_id.
    """
    events = machine_events.where(F.col("time_us") != F.lit(END_OF_TRACE_US))
    _, type_rank, *_ = _event_order()
    position = F.struct(
        F.col("time_us").alias("t"),
        type_rank.alias("r"),
        # Structs compare a null below any value, which puts nulls first.
        F.col("cpus").alias("c"),
        F.col("memory").alias("m"),
        F.col("platform_id").alias("p"),
    )
    sources = {
        "state": (F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE), state_name("event_type")),
        "cpus": (F.col("cpus").isNotNull(), F.col("cpus")),
        "memory": (F.col("memory").isNotNull(), F.col("memory")),
        "platform_id": (F.col("platform_id").isNotNull(), F.col("platform_id")),
    }
    aggs = [F.max("time_us").alias("last_event_us")]
    for field, (present, value) in sources.items():
        # Ties on the position go to the larger value, so every engine picks the same row.
        keyed = F.when(present, F.struct(position.alias("p"), value.alias("v")))
        aggs.append(F.max(keyed).alias(f"_{field}"))
    per_machine = events.groupBy("machine_id").agg(*aggs)
    return per_machine.select(
        "machine_id",
        "last_event_us",
        *[c for f in _INVENTORY_FIELDS for c in (F.col(f"_{f}.v").alias(f), F.col(f"_{f}.p").alias(f"{f}_key"))],
    )


def machine_inventory_latest(machine_events: DataFrame) -> DataFrame:
    """The current state of every machine. Columns: machine_id, state, cpus, memory,
    platform_id, last_event_us."""
    return inventory_state(machine_events).select(*INVENTORY_COLUMNS)


def merge_inventory(current: DataFrame | None, update: DataFrame) -> DataFrame:
    """Upserts :func:`inventory_state` tables by machine_id, field by field.

    Each field keeps the value set at the later position and ``last_event_us`` the larger
    time, so merging batches of events in any order gives the state of all of them, and
    merging the same events again changes nothing.
    """
    if current is None:
        return update
    both = current.select(*update.columns).unionByName(update)
    aggs = [F.max("last_event_us").alias("last_event_us")]
    for f in _INVENTORY_FIELDS:
        aggs.append(F.max(F.when(F.col(f"{f}_key").isNotNull(), F.struct(F.col(f"{f}_key").alias("p"), F.col(f).alias("v")))).alias(f"_{f}"))
    merged = both.groupBy("machine_id").agg(*aggs)
    return merged.select(
        "machine_id",
        "last_event_us",
        *[c for f in _INVENTORY_FIELDS for c in (F.col(f"_{f}.v").alias(f), F.col(f"_{f}.p").alias(f"{f}_key"))],
    )


def platform_capacity(machine_events: DataFrame) -> DataFrame:
    """Current capacity per machine platform: machines, machines up, and total CPUs and
    memory of the machines that are up (from the current inventory).

    Columns: platform_id, machines, machines_up, cpus_up, memory_up.
    """
    inventory = machine_inventory_latest(machine_events)
    up = F.col("state") == "up"
    return inventory.groupBy("platform_id").agg(
        F.count("*").alias("machines"),
        F.count_if(up).alias("machines_up"),
        F.sum(F.when(up, F.col("cpus"))).alias("cpus_up"),
        F.sum(F.when(up, F.col("memory"))).alias("memory_up"),
    )


def outage_duration_histogram(machine_events: DataFrame) -> DataFrame:
    """How long machines stay offline: outages by power-of-two bucket of whole seconds.

    Columns: bucket, outages, machines, total_s.
    """
    outages = machine_outages(machine_events)
    whole_s = F.floor(F.col("duration_us") / F.lit(1_000_000))
    return outages.groupBy(bit_length_bucket(whole_s).alias("bucket")).agg(
        F.count("*").alias("outages"),
        F.count_distinct("machine_id").alias("machines"),
        F.sum(seconds("duration_us")).alias("total_s"),
    )
