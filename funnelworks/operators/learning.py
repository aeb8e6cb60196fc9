"""Learned scores and forecasts with Spark ML.

* lead win scoring: logistic regression on closed leads (Won = 1, Lost = 0);
* job delay risk: logistic regression on finished jobs (Delayed = 1,
  Completed = 0);
* daily revenue forecast: linear trend with weekday effects over the daily
  Delivered revenue series, for the 30 days after the data ends.

Rows whose id is a multiple of 5 are held out from training; the area under
the ROC curve on held-out labelled rows is reported with the scores.
Features are built with DataFrame expressions and joins (line totals, order
facts), and every estimator trains distributed over the partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_folder
from ..sources.tables import load_tables

HOLD_OUT = 5


@dataclass
class Scored:
    scores: DataFrame
    auc: float
    train_rows: int
    held_out_rows: int


#: Slots for hashed text values; values that share one share a weight.
TEXT_SLOTS = 1 << 10


def _fit_and_score(rows: DataFrame, label: str, categorical: list[str], numeric: list[str],
                   estimator, score_name: str) -> Scored:
    """Train on labelled rows with id mod 5 != 0, score every row, and
    measure AUC on the labelled rows held out."""
    # Text values are free, so they are hashed rather than listed.
    hasher = FeatureHasher(inputCols=categorical, outputCol="hashed", numFeatures=TEXT_SLOTS)
    assembler = VectorAssembler(inputCols=["hashed", *numeric], outputCol="features", handleInvalid="keep")
    pipeline = Pipeline(stages=[hasher, assembler, estimator])
    held = (F.col("id") % HOLD_OUT) == 0
    # Features are materialised once; fitting makes several passes over them.
    rows = rows.checkpoint()
    labelled = rows.where(F.col(label).isNotNull())
    train = labelled.where(~held)
    n_train = train.count()
    if n_train == 0 or train.select(label).distinct().count() < 2:
        # Nothing to learn from: every row gets the labelled base rate (0.5 with no labels).
        rate = labelled.agg(F.avg(label)).first()[0]
        scores = rows.select("id", F.lit(0.5 if rate is None else float(rate)).alias(score_name))
        return Scored(scores, float("nan"), n_train, labelled.where(held).count())
    model = pipeline.fit(train)
    scored = model.transform(rows).withColumn(score_name, vector_to_array("probability")[1])
    test = scored.where(held & F.col(label).isNotNull())
    n_test = test.count()
    auc = float("nan")
    if n_test and test.select(label).distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol=score_name, labelCol=label,
                                            metricName="areaUnderROC").evaluate(test)
    return Scored(scored.select("id", score_name), float(auc), n_train, n_test)


# --- lead win scoring ----------------------------------------------------------

def lead_features(leads: DataFrame, lead_products: DataFrame) -> DataFrame:
    """Lead columns and line aggregates; status and updated_at stay out."""
    lines = lead_products.groupBy(F.col("lead_id").alias("__l")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("double").alias("units"),
        F.log1p(F.coalesce(F.sum("total_price"), F.lit(0)).cast("double")).alias("log_value"),
        F.log1p(F.coalesce(F.avg("unit_price"), F.lit(0)).cast("double")).alias("log_avg_price"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_if(F.col("variant").isNotNull()).alias("n_variants"))
    base = leads.select(
        "id", "status",
        F.lower(F.trim("lead_source")).alias("source"), F.lower(F.trim("priority")).alias("prio"),
        F.when(F.col("email").isNull() | (F.col("email") == ""), 0.0).otherwise(1.0).alias("has_email"),
        F.when(F.col("gst_number").isNull() | (F.col("gst_number") == ""), 0.0).otherwise(1.0).alias("has_gst"),
    )
    feats = base.join(lines, F.col("id") == F.col("__l"), "left").drop("__l").fillna(
        0, ["n_lines", "units", "log_value", "log_avg_price", "n_products", "n_variants"])
    return feats.withColumn("label", F.when(F.col("status") == "Won", 1.0).when(F.col("status") == "Lost", 0.0))


def lead_win_scoring(leads: DataFrame, lead_products: DataFrame) -> Scored:
    rows = lead_features(leads, lead_products)
    # Source and priority carry most of the signal; high-cardinality text
    # such as city or owner only adds noise, so it is left out.
    numeric = ["has_email", "has_gst", "n_lines", "log_value", "log_avg_price", "n_variants"]
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.05,
                            elasticNetParam=0.0, standardization=True)
    return _fit_and_score(rows, "label", ["source", "prio"], numeric, lr, "win_probability")


# --- job delay risk --------------------------------------------------------------

def job_features(jobs: DataFrame, orders: DataFrame) -> DataFrame:
    """Job quantity and stage, and its order's status, value and origin;
    never the job's own status, dates or notes."""
    order_facts = orders.select(
        F.col("id").alias("__o"), F.col("status").alias("order_status"),
        F.log1p(F.coalesce(F.col("total_amount"), F.lit(0)).cast("double")).alias("log_order_value"),
        F.col("quotation_id").isNotNull().cast("double").alias("from_quote"))
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("double")
    rows = jobs.join(order_facts, F.col("order_id") == F.col("__o"), "left").select(
        "id", "status",
        F.lower(F.trim("stage")).alias("stage_key"),
        F.coalesce(F.col("order_status"), F.lit("none")).alias("order_status"),
        qty.alias("qty"), F.log1p(F.greatest(qty, F.lit(0.0))).alias("log_qty"),
        (qty >= 5).cast("double").alias("qty5"), (qty >= 10).cast("double").alias("qty10"),
        F.coalesce(F.col("log_order_value"), F.lit(0.0)).alias("log_order_value"),
        F.coalesce(F.col("from_quote"), F.lit(0.0)).alias("from_quote"),
        F.col("order_id").isNull().cast("double").alias("no_order"))
    return rows.withColumn("label", F.when(F.col("status") == "Delayed", 1.0)
                           .when(F.col("status") == "Completed", 0.0))


def job_delay_risk(jobs: DataFrame, orders: DataFrame) -> Scored:
    rows = job_features(jobs, orders)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return _fit_and_score(rows, "label", ["stage_key", "order_status"],
                          ["qty", "log_qty", "qty5", "qty10", "log_order_value", "from_quote", "no_order"], lr,
                          "delay_probability")


# --- revenue forecast --------------------------------------------------------------

def daily_delivered_revenue(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("status") == "Delivered")
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue")))


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    out = df.withColumn("t", F.datediff("day", F.lit(origin)).cast("double"))
    for d in range(1, 7):
        out = out.withColumn(f"dow{d}", (F.dayofweek("day") == d).cast("double"))
    return out


def revenue_forecast(spark: SparkSession, orders: DataFrame, horizon: int = 30,
                     half_life_days: int = 30) -> DataFrame:
    """day, forecast_revenue for the ``horizon`` days after the last day with
    Delivered revenue.  The model (trend + weekday effects) is fitted on the
    whole daily series; days without revenue count as 0.  A day's weight halves
    every ``half_life_days``, which follows recent shifts (older orders are
    mostly Delivered, recent ones still open) without leaving any day out."""
    daily = daily_delivered_revenue(orders)
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return spark.createDataFrame([], "day date, forecast_revenue double")
    calendar = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    history = (calendar.join(daily, "day", "left").fillna(0.0, ["revenue"])
               .withColumn("weight", F.pow(F.lit(0.5), F.datediff(F.lit(last), "day") / half_life_days)))
    feats = [f"dow{d}" for d in range(1, 7)] + ["t"]
    train = VectorAssembler(inputCols=feats, outputCol="features").transform(_calendar_features(history, first))
    model = LinearRegression(featuresCol="features", labelCol="revenue", weightCol="weight", regParam=0.0).fit(train)
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("day"))
    future = VectorAssembler(inputCols=feats, outputCol="features").transform(_calendar_features(future, first))
    return (model.transform(future)
            .select("day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue")))


def forecast_backtest(spark: SparkSession, orders: DataFrame, horizon: int = 30,
                      half_life_days: int = 30) -> tuple[float, float]:
    """(model MAE, naive MAE) on the last ``horizon`` days, held out: the
    model is fitted on the days before them, the naive forecast is the mean
    of the 28 days before them."""
    daily = daily_delivered_revenue(orders)
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return float("nan"), float("nan")
    cut = last - dt.timedelta(days=horizon)
    fitted = revenue_forecast(spark, orders.where(F.to_date("created_at") <= F.lit(cut)), horizon, half_life_days)
    days = spark.range(1, horizon + 1).select(F.date_add(F.lit(cut), F.col("id").cast("int")).alias("day"))
    actual = days.join(daily, "day", "left").fillna(0.0, ["revenue"])
    recent = daily.where((F.col("day") > F.lit(cut - dt.timedelta(days=28))) & (F.col("day") <= F.lit(cut)))
    naive = float(recent.agg(F.sum("revenue")).first()[0] or 0.0) / 28.0
    scored = actual.join(fitted, "day", "left").fillna(0.0, ["forecast_revenue"])
    row = scored.agg(F.avg(F.abs(F.col("forecast_revenue") - F.col("revenue"))).alias("mae"),
                     F.avg(F.abs(F.lit(naive) - F.col("revenue"))).alias("naive")).first()
    return float(row["mae"]), float(row["naive"])


# --- jobs over stored tables ----------------------------------------------

def _write_metrics(spark: SparkSession, name: str, result: Scored) -> None:
    folder = new_output_folder(spark, name)
    spark.createDataFrame([(result.auc, result.train_rows, result.held_out_rows)],
                          "held_out_auc double, train_rows long, held_out_rows long").write.json(f"{folder}/metrics")


def run_lead_win_scoring(spark, root):
    t = load_tables(spark, root)
    result = lead_win_scoring(t.leads, t.lead_products)
    _write_metrics(spark, "lead-win-model", result)
    return result.scores


def run_job_delay_risk(spark, root):
    t = load_tables(spark, root)
    result = job_delay_risk(t.production_jobs, t.sales_orders)
    _write_metrics(spark, "job-delay-model", result)
    return result.scores


def run_revenue_forecast(spark, root):
    orders = load_tables(spark, root).sales_orders
    mae, naive = forecast_backtest(spark, orders)
    spark.createDataFrame([(mae, naive)], "held_out_mae double, naive_mae double").write.json(
        f"{new_output_folder(spark, 'revenue-forecast')}/metrics")
    return revenue_forecast(spark, orders)
