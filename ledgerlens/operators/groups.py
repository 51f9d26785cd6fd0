"""Groups of students with alike meal and spending habits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import MEAL_SLOTS
from ledgerlens.functions.dates import day, hour_of_day
from ledgerlens.functions.money import mean_double
from ledgerlens.session import written

PLURALS = {"breakfast": "breakfasts", "lunch": "lunches", "dinner": "dinners"}
FIGURES = [*PLURALS.values(), "avg_amount"]


def habit_figures(purchases: DataFrame) -> DataFrame:
    """Per student: the days with a purchase at each meal, and the mean purchase."""
    hour = hour_of_day(F.col("ts"))
    meals = [F.count_distinct(F.when(hour.between(first, last), day(F.col("ts")))).alias(PLURALS[name])
             for name, first, last in MEAL_SLOTS]
    mean = F.coalesce(mean_double(F.sum("amount"), F.count("amount")), F.lit(0.0))
    return purchases.groupBy("student_id").agg(*meals, mean.alias("avg_amount"))


def habit_groups(purchases: DataFrame, groups: int = 4, starts: int = 10) -> DataFrame:
    """Each student's figures and group, from 1 for the group with the smallest mean purchases.

    Students are divided by k-means on standardised logarithms, the best of several starts.  Fewer kinds of students than
    ``groups`` give fewer groups, and no purchases give no rows.
    """
    students = written(habit_figures(purchases), "habit_figures")
    groups = min(groups, students.select(*FIGURES).distinct().limit(groups).count())
    if groups < 2:
        return students.withColumn("habit_group", F.lit(1))
    logs = {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in FIGURES}
    spread = students.agg(*[f(log).alias(f"{name}_{c}") for c, log in logs.items()
                            for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()
    scaled = students.select("*", *[
        ((log - spread[f"mean_{c}"]) / spread[f"deviation_{c}"] if spread[f"deviation_{c}"] else F.lit(0.0)).alias(f"_{c}")
        for c, log in logs.items()])
    points = VectorAssembler(inputCols=[f"_{c}" for c in FIGURES], outputCol="_point").transform(scaled)
    models = [KMeans(k=groups, seed=seed, maxIter=200, tol=1e-6, featuresCol="_point", predictionCol="_group").fit(points)
              for seed in range(starts)]
    grouped = min(models, key=lambda model: model.summary.trainingCost).transform(points)
    numbers = grouped.groupBy("_group").agg(F.avg("avg_amount").alias("_mean")).select(
        "_group", F.row_number().over(Window.orderBy("_mean", "_group")).alias("habit_group"))
    return grouped.join(F.broadcast(numbers), "_group").select("student_id", *FIGURES, "habit_group")
