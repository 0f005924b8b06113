"""When open orders will be completed, to estimate the delivery backlog.

Many orders are never completed, so two models are learned from orders old enough for
their outcome to be known: the chance that an order is completed at all, and how many
days that takes. An order that is still open has already outlived part of these days.
Both its chance and its expected date take that into account, so no date lies in the past.

Features are the product category, the creation month of year, the log price, and how
the craftsman's earlier orders went. Both models are MLlib regressions, trained distributed.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions import OPEN_STATUSES
from martloom.functions.columns import STATUS_DONE
from martloom.operators.ids import shared_dir

#: Pseudo-count pulling a craftsman with few orders towards the overall mean.
SMOOTHING = 20.0
#: Days after which an order that isn't done counts as never completed.
SETTLED_DAYS = 90
FEATURES = ["type_vec", "month_vec", "craftsman_days", "craftsman_share", "log_price"]


def settled_rows(star_rows: DataFrame, as_of: dt.date, settled_days: int = SETTLED_DAYS) -> DataFrame:
    """Orders whose outcome is known on as_of, with done (0 or 1) and days (NULL unless it is a valid duration)."""
    done = F.col("order_status") == STATUS_DONE
    return (
        star_rows.where(F.col("order_created_date") <= F.lit(as_of - dt.timedelta(days=settled_days)))
        .withColumn("done", F.coalesce(done, F.lit(False)).cast("double"))
        .withColumn("days", F.when(done & (F.col("diff_order_date") >= 0), F.col("diff_order_date").cast("double")))
    )


#: The columns of settled orders that the models and their features are made from.
LEARNED_FROM = ("craftsman_id", "product_type", "product_price", "order_created_date", "done", "days")


def open_rows(star_rows: DataFrame) -> DataFrame:
    return star_rows.where(F.col("order_status").isin(list(OPEN_STATUSES)))


def craftsman_record(settled: DataFrame, days: float, share: float) -> DataFrame:
    """Each craftsman's mean days and share of completed orders, pulled towards the overall ones."""
    def mean(value: str, overall: float) -> Column:
        return (F.coalesce(F.sum(value), F.lit(0.0)) + SMOOTHING * overall) / (F.count(value) + SMOOTHING)

    return settled.groupBy("craftsman_id").agg(mean("days", days).alias("craftsman_days"), mean("done", share).alias("craftsman_share"))


@dataclass
class CompletionModel:
    craftsmen: DataFrame
    overall_days: float
    overall_share: float
    encoder: PipelineModel
    chance: PipelineModel
    duration: PipelineModel

    def predict(self, rows: DataFrame, age: str | Column) -> DataFrame:
        """rows with completion_chance and predicted_days (from creation) of orders still open at this age in days.

        A Weibull distribution with scale s and shape k leaves exp(-(t/s)^k) of the orders
        to be completed after day t; predicted_days is the median of what is left.
        """
        shape = 1.0 / self.duration.stages[-1].scale
        encoded = self.encoder.transform(with_features(rows, self.craftsmen, self.overall_days, self.overall_share))
        scored = self.duration.transform(self.chance.transform(encoded))
        outlived = F.pow(F.greatest(age if isinstance(age, Column) else F.col(age), F.lit(0)) / F.col("usual_days"), F.lit(shape))
        waiting = vector_to_array("chances")[1] * F.exp(-outlived)
        return scored.withColumn("completion_chance", waiting / (waiting + vector_to_array("chances")[0])).withColumn(
            "predicted_days", F.col("usual_days") * F.pow(outlived + math.log(2), F.lit(1.0 / shape))
        )


def with_features(rows: DataFrame, craftsmen: DataFrame, days: float, share: float) -> DataFrame:
    return (
        rows.join(craftsmen, "craftsman_id", "left")
        .fillna({"craftsman_days": days, "craftsman_share": share})
        .withColumn("log_price", F.log1p(F.greatest(F.coalesce(F.col("product_price"), F.lit(0)).cast("double"), F.lit(0.0))))
        .withColumn("created_month", F.month("order_created_date").cast("string"))
        .withColumn("product_type_key", F.coalesce(F.col("product_type"), F.lit("")))
    )


def train_completion_model(star_rows: DataFrame, as_of: dt.date, settled_days: int = SETTLED_DAYS) -> CompletionModel | None:
    """Learn from the orders settled on as_of; None if none of them was completed.

    The models are fitted on the later half of these orders, with the craftsmen's records
    from the earlier half, so that no order's own outcome is among its features. Fitting
    reads its rows many times, so the columns it needs are joined once and written.
    """
    shared_dir(star_rows.sparkSession)
    settled = settled_rows(star_rows, as_of, settled_days).select(*LEARNED_FROM).checkpoint(eager=True)
    days, share, middle = settled.agg(
        F.avg("days"), F.avg("done"), F.expr("date_from_unix_date(percentile_approx(unix_date(order_created_date), 0.5))")
    ).first()
    if days is None:
        return None
    earlier = craftsman_record(settled.where(F.col("order_created_date") < F.lit(middle)), days, share)
    later = with_features(settled.where(F.col("order_created_date") >= F.lit(middle)), earlier, days, share)
    if later.where(F.col("days").isNotNull()).isEmpty():
        later = with_features(settled, earlier, days, share)
    later = later.checkpoint(eager=True)
    encoder = Pipeline(
        stages=[
            StringIndexer(inputCols=["product_type_key", "created_month"], outputCols=["type_idx", "month_idx"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_idx", "month_idx"], outputCols=["type_vec", "month_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
        ]
    ).fit(later)
    encoded = encoder.transform(later).select("features", "done", "days")
    chance = LogisticRegression(labelCol="done", family="multinomial", regParam=0.01, probabilityCol="chances", rawPredictionCol="chance_raw", predictionCol="chance_class")
    # The regression needs durations above zero, so a day is taken at its middle; all of them are observed to their end.
    durations = encoded.where(F.col("days").isNotNull()).select("features", (F.col("days") + 0.5).alias("label"), F.lit(1.0).alias("censor"))
    duration = AFTSurvivalRegression(predictionCol="usual_days")
    return CompletionModel(
        craftsman_record(settled, days, share), days, share, encoder, Pipeline(stages=[chance]).fit(encoded), Pipeline(stages=[duration]).fit(durations)
    )


def backlog_forecast(star_rows: DataFrame, as_of: dt.date, model: CompletionModel | None = None) -> DataFrame:
    """Every open order with its chance of completion and, if it is completed, the expected date.

    completion_chance adds up to the number of orders still to be delivered.
    predicted_days counts from the order's creation; the expected date is never before
    as_of. All three are NULL if no completed order could be learned from.
    """
    model = model or train_completion_model(star_rows, as_of)
    waiting = open_rows(star_rows)
    if model is None:
        scored = waiting.withColumn("completion_chance", F.lit(None).cast("double")).withColumn("predicted_days", F.lit(None).cast("double"))
    else:
        scored = model.predict(waiting, F.datediff(F.lit(as_of), "order_created_date"))
    expected = F.date_add("order_created_date", F.floor("predicted_days").cast("int"))
    return scored.select(
        "product_name",
        "product_description",
        "product_price",
        "craftsman_name",
        "craftsman_email",
        "customer_name",
        "customer_email",
        "order_created_date",
        "order_status",
        F.round("completion_chance", 4).alias("completion_chance"),
        F.round("predicted_days", 1).alias("predicted_days"),
        F.when(F.col("predicted_days").isNotNull(), F.greatest(expected, F.lit(as_of))).alias("expected_completion_date"),
    )
