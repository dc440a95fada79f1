"""Models trained on the trace with Spark ML: eviction risk and load forecast; and hardware families.

Features are assembled with built-in DataFrame expressions and the estimators are Spark ML
ones, so training and scoring run distributed over the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.plans.load import machine_load
from tracelens.plans.machines import machine_inventory_latest
from tracelens.schemas import EVICT, SUBMIT, TASK_KEY, WINDOW_US
from tracelens.sources.storage import checkpoint_root

EVICTION_FEATURES = ["priority", "scheduling_class", "cpu_request", "memory_request", "disk_request", "different_machines"]


def eviction_examples(task_events: DataFrame) -> DataFrame:
    """One row per task with a SUBMIT row: features of its earliest SUBMIT (ties to the
    smallest CPU request) and ``label`` = 1 when the task was ever evicted."""
    submit = F.when(
        F.col("event_type") == SUBMIT, F.struct("time_us", "cpu_request", *[c for c in EVICTION_FEATURES if c != "cpu_request"])
    )
    per_task = task_events.groupBy(*TASK_KEY).agg(
        F.min(submit).alias("_s"), F.max((F.col("event_type") == EVICT).cast("int")).alias("label")
    )
    return per_task.where(F.col("_s").isNotNull()).select(
        *TASK_KEY, "label", *[F.col(f"_s.{c}").alias(c) for c in EVICTION_FEATURES]
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Nulls become -1 plus a missing-indicator column, then one assembled vector."""
    cols = []
    out = df
    for c in EVICTION_FEATURES:
        out = out.withColumn(f"{c}_f", F.coalesce(F.col(c).cast("double"), F.lit(-1.0))).withColumn(
            f"{c}_missing", F.col(c).isNull().cast("double")
        )
        cols += [f"{c}_f", f"{c}_missing"]
    return VectorAssembler(inputCols=cols, outputCol="features").transform(out)


def is_holdout(job_id: F.Column) -> F.Column:
    """Held-out tasks: those of jobs whose id is a multiple of five."""
    return (job_id % 5) == 0


def train_eviction_model(task_events: DataFrame, seed: int = 7) -> PipelineModel:
    """Fits a gradient-boosted tree classifier on the training tasks only."""
    train = _with_feature_vector(eviction_examples(task_events).where(~is_holdout(F.col("job_id"))))
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=15, maxDepth=5, seed=seed)
    return Pipeline(stages=[gbt]).fit(train)


def score_evictions(model: PipelineModel, task_events: DataFrame) -> DataFrame:
    """Eviction probability of the held-out tasks. Columns: job_id, task_index, label, p_evict."""
    test = _with_feature_vector(eviction_examples(task_events).where(is_holdout(F.col("job_id"))))
    scored = model.transform(test)
    return scored.select(*TASK_KEY, "label", vector_to_array("probability")[1].alias("p_evict"))


def base_rate_scores(task_events: DataFrame) -> DataFrame:
    """Held-out tasks scored with the share of evicted training tasks (one half if there are none)."""
    examples = eviction_examples(task_events)
    rate = examples.where(~is_holdout(F.col("job_id"))).agg(F.coalesce(F.avg("label"), F.lit(0.5))).scalar()
    return examples.where(is_holdout(F.col("job_id"))).select(*TASK_KEY, "label", rate.alias("p_evict"))


def machine_capacity_clusters(machine_events: DataFrame) -> DataFrame:
    """Groups machines into hardware families by current CPU and memory capacity.

    Capacities come from a short list of machine models, so machines with equal capacities
    form one family; it is named by its smallest machine id. Machines without a known
    capacity are left out. Columns: machine_id, cpus, memory, family, family_machines.
    """
    machines = machine_inventory_latest(machine_events).where(F.col("cpus").isNotNull() & F.col("memory").isNotNull())
    families = machines.groupBy("cpus", "memory").agg(
        F.min("machine_id").alias("family"), F.count("*").alias("family_machines")
    )
    return machines.join(families, ["cpus", "memory"]).select("machine_id", "cpus", "memory", "family", "family_machines")


def _lagged_cpu_load(task_usage: DataFrame, lags: int, window_us: int) -> DataFrame:
    """CPU load per machine and window with the loads of the ``lags`` previous windows
    (0 when the machine had no load there). Windows of one machine form a bounded group."""
    return _with_lags(_cpu_load(task_usage, window_us), lags)


def _cpu_load(task_usage: DataFrame, window_us: int) -> DataFrame:
    return machine_load(task_usage, window_us).where(F.col("resource") == "cpu").select("machine_id", "window_id", "load")


def _with_lags(cpu: DataFrame, lags: int) -> DataFrame:
    w = Window.partitionBy("machine_id").orderBy("window_id")
    out = cpu
    for k in range(1, lags + 1):
        out = out.withColumn(f"lag{k}", F.coalesce(F.sum("load").over(w.rangeBetween(-k, -k)), F.lit(0.0)))
    recent = w.rangeBetween(-12, -1)
    return out.withColumn("recent_mean", F.coalesce(F.avg("load").over(recent), F.lit(0.0)))


FORECAST_FEATURES = ["lag1", "lag2", "lag3", "recent_mean"]


def evaluate_load_forecast(task_usage: DataFrame, holdout_fraction: float = 0.2, window_us: int = WINDOW_US) -> DataFrame:
    """Held-out accuracy of the forecast: the model is fitted on the earlier windows and
    scored on the last ``holdout_fraction`` of the trace's windows, next to two baselines
    (the previous window's load, and the mean of the last hour).

    Columns: cells, model_mae, last_value_mae, recent_mean_mae, model_rmse, last_value_rmse.
    """
    history = _lagged_cpu_load(task_usage, 3, window_us)
    first, last = F.min("window_id"), F.max("window_id")
    bounds = history.agg(first.alias("lo"), last.alias("hi"))
    cut = bounds.select((F.col("hi") - (F.col("hi") - F.col("lo")) * holdout_fraction).alias("cut")).scalar()
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="load", regParam=0.01).fit(
        assembler.transform(history.where(F.col("window_id") < cut))
    )
    scored = model.transform(assembler.transform(history.where(F.col("window_id") >= cut)))
    err = F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("load")
    naive = F.col("lag1") - F.col("load")
    return scored.agg(
        F.count("*").alias("cells"),
        F.avg(F.abs(err)).alias("model_mae"),
        F.avg(F.abs(naive)).alias("last_value_mae"),
        F.avg(F.abs(F.col("recent_mean") - F.col("load"))).alias("recent_mean_mae"),
        F.sqrt(F.avg(err * err)).alias("model_rmse"),
        F.sqrt(F.avg(naive * naive)).alias("last_value_rmse"),
    )


def machine_load_forecast(task_usage: DataFrame, lags: int = 3, window_us: int = WINDOW_US) -> DataFrame:
    """Forecasts each machine's CPU load in the window after its latest one.

    A linear model of the load on the previous ``lags`` windows and the mean of the last
    hour is fitted on all machine windows, then applied to each machine's most recent
    windows. Columns: machine_id, window_id (the forecast window), forecast, last_load.
    """
    feats = [f"lag{k}" for k in range(1, lags + 1)] + ["recent_mean"]
    checkpoint_root(task_usage.sparkSession)
    cpu = _cpu_load(task_usage, window_us).checkpoint()
    # The window to forecast is one more row per machine, with a load not known yet.
    ahead = cpu.groupBy("machine_id").agg((F.max("window_id") + 1).alias("window_id")).withColumn("load", F.lit(None).cast("double"))
    rows = VectorAssembler(inputCols=feats, outputCol="features").transform(_with_lags(cpu.unionByName(ahead), lags))
    if cpu.isEmpty():
        return ahead.select("machine_id", "window_id", F.col("load").alias("forecast"), F.col("load").alias("last_load"))
    model = LinearRegression(featuresCol="features", labelCol="load", regParam=0.01).fit(rows.where(F.col("load").isNotNull()))
    predicted = model.transform(rows.where(F.col("load").isNull()))
    return predicted.select(
        "machine_id",
        "window_id",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"),
        F.col("lag1").alias("last_load"),
    )
