"""Schemas, event codes and constants of the cluster trace.

Times are microseconds from the trace origin held as ``bigint``. Two values are
sentinels: ``0`` means "before the trace began" and ``2**63 - 1`` means "after the
trace ended". Capacities, requests and usage are fractions scaled so that the
largest machine has 1.0.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Time sentinel for events after the end of the trace.
END_OF_TRACE_US = 2**63 - 1
# Usage is sampled over 300-second measurement windows.
WINDOW_US = 300_000_000
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
MICROS_PER_SECOND = 1_000_000.0

# Machine event types.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Job and task event types.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8
TERMINAL_EVENTS = (EVICT, FAIL, FINISH, KILL, LOST)

# Placement-constraint comparison operators.
CMP_EQUAL = 0
CMP_NOT_EQUAL = 1
CMP_LESS_THAN = 2
CMP_GREATER_THAN = 3

# Resource name -> (request column in task_events, usage column in task_usage).
RESOURCES = {
    "cpu": ("cpu_request", "cpu_rate"),
    "memory": ("memory_request", "canonical_memory"),
    "disk": ("disk_request", "local_disk_usage"),
}
RESOURCE_NAMES = tuple(RESOURCES)


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}


def _schema(spec: str) -> T.StructType:
    """Builds a nullable StructType from ``"name type, ..."`` without a running session."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Column order matches the trace's headerless CSV export.
MACHINE_EVENTS = _schema(
    "time_us bigint, machine_id bigint, event_type int, platform_id string, cpus double, memory double"
)
MACHINE_ATTRIBUTES = _schema(
    "time_us bigint, machine_id bigint, attribute_name string, attribute_value string, attribute_deleted int"
)
JOB_EVENTS = _schema(
    "time_us bigint, missing_info int, job_id bigint, event_type int, user_name string,"
    " scheduling_class int, job_name string, logical_job_name string"
)
TASK_EVENTS = _schema(
    "time_us bigint, missing_info int, job_id bigint, task_index int, machine_id bigint, event_type int,"
    " user_name string, scheduling_class int, priority int, cpu_request double, memory_request double,"
    " disk_request double, different_machines int"
)
TASK_CONSTRAINTS = _schema(
    "time_us bigint, job_id bigint, task_index int, comparison_operator int, attribute_name string,"
    " attribute_value string"
)
TASK_USAGE = _schema(
    "start_us bigint, end_us bigint, job_id bigint, task_index int, machine_id bigint, cpu_rate double,"
    " canonical_memory double, assigned_memory double, unmapped_page_cache double, total_page_cache double,"
    " max_memory double, disk_io_time double, local_disk_usage double, max_cpu_rate double,"
    " max_disk_io_time double, cycles_per_instruction double, memory_accesses_per_instruction double,"
    " sample_portion double, aggregation_type int, sampled_cpu_usage double"
)
USAGE_DELIVERIES = _schema(
    "delivered_us bigint, start_us bigint, end_us bigint, job_id bigint, task_index int, machine_id bigint,"
    " cpu_rate double"
)
SHARD_LINES = _schema("shard string, line_no bigint, line string")

TRACE_TABLES = {
    "machine_events": MACHINE_EVENTS,
    "machine_attributes": MACHINE_ATTRIBUTES,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_constraints": TASK_CONSTRAINTS,
    "task_usage": TASK_USAGE,
}
ALL_TABLES = dict(TRACE_TABLES, shard_lines=SHARD_LINES, usage_deliveries=USAGE_DELIVERIES)

TASK_KEY = ("job_id", "task_index")
