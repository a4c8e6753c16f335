"""Rating prediction: estimate the rating of unrated titles from what the catalogue knows.

Features come only from the title itself and its credits: type, adult flag, start
year, runtime, genres and credit counts per title. No rating of another title is
used as a lookup. A gradient-boosted tree regressor from Spark ML is trained on
rated titles outside the holdout (titles whose id number is divisible by 10);
the holdout error is reported next to the error of always predicting the mean
training rating.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import is_acting_credit
from marquee.session import checkpoint_dir, store_root
from marquee.sources.store import VersionedTable, stable_name
from marquee.tables import Tables


@dataclass
class HoldoutReport:
    rmse: float
    baseline_rmse: float
    holdout_titles: int

    @property
    def ratio(self) -> float:
        return self.rmse / self.baseline_rmse if self.baseline_rmse else float("nan")


def title_features(titles: DataFrame, principals: DataFrame) -> DataFrame:
    """One row per title with raw feature columns (nulls made explicit)."""
    credits = principals.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("credit_rows"),
        F.countDistinct("nconst").alias("people"),
        F.count(F.when(is_acting_credit("category"), F.lit(1))).alias("acting_rows"),
    )
    t = titles.select("tconst", "titleType", "isAdult", "startYear", "runtimeMinutes", "genres")
    joined = t.join(credits, "tconst", "left")
    return joined.select(
        "tconst",
        F.coalesce("titleType", F.lit("(none)")).alias("type_text"),
        F.coalesce(F.col("isAdult").cast("double"), F.lit(-1.0)).alias("adult"),
        F.coalesce(F.col("startYear").cast("double"), F.lit(-1.0)).alias("year"),
        F.coalesce(F.col("runtimeMinutes").cast("double"), F.lit(-1.0)).alias("runtime"),
        F.coalesce(F.filter("genres", lambda g: g.isNotNull()), F.array().cast("array<string>")).alias("genre_list"),
        F.coalesce(F.col("credit_rows").cast("double"), F.lit(0.0)).alias("credit_rows"),
        F.coalesce(F.col("people").cast("double"), F.lit(0.0)).alias("people"),
        F.coalesce(F.col("acting_rows").cast("double"), F.lit(0.0)).alias("acting_rows"),
    )


def in_holdout(tconst: str = "tconst"):
    """Titles whose id number (the digits of the id) is divisible by 10."""
    digits = F.regexp_extract(F.col(tconst), r"(\d+)", 1)
    return (F.length(digits) > 0) & (F.substring(digits, -1, 1) == "0")


def predict_ratings(
    titles: DataFrame, ratings: DataFrame, principals: DataFrame, seed: int = 7, max_iter: int = 20
) -> tuple[DataFrame, HoldoutReport]:
    """Predicted rating for every title, plus the holdout report.

    Returns (tconst, predicted, labelled) for each title row and the error report.
    """
    labels = ratings.where(F.col("averageRating").isNotNull()).groupBy("tconst").agg(
        F.first(F.col("averageRating").cast("double")).alias("label")
    )
    # Fitting passes over the features many times, so their joins run once.
    checkpoint_dir(titles.sparkSession)
    data = title_features(titles, principals).join(labels, "tconst", "left").checkpoint()
    train = data.where(F.col("label").isNotNull() & ~in_holdout())
    holdout = data.where(F.col("label").isNotNull() & in_holdout())
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="type_text", outputCol="type_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
            CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, minDF=1.0),
            VectorAssembler(
                inputCols=["type_vec", "adult", "year", "runtime", "genre_vec", "credit_rows", "people", "acting_rows"],
                outputCol="features",
            ),
            GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=5, seed=seed),
        ]
    )
    model = pipeline.fit(train)
    mean_label = train.agg(F.avg("label")).first()[0]
    scored_holdout = model.transform(holdout)
    err = scored_holdout.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean_label) - F.col("label")) ** 2)).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    report = HoldoutReport(float(err["rmse"] or 0.0), float(err["base"] or 0.0), int(err["n"]))
    predictions = model.transform(data).select(
        "tconst", F.col("prediction").cast("double").alias("predicted"), F.col("label").isNotNull().alias("labelled")
    )
    return predictions, report


def run_rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the folder's tables, write the holdout report, return every title's prediction."""
    t = Tables(spark, folder)
    predictions, report = predict_ratings(t.title_basics, t.title_ratings, t.title_principals)
    metrics = spark.createDataFrame(
        [(report.rmse, report.baseline_rmse, report.ratio, report.holdout_titles)],
        "holdout_rmse double, baseline_rmse double, ratio double, holdout_titles long",
    )
    VersionedTable(spark, f"{store_root(spark)}/rating_model_report/{stable_name(folder)}").write(metrics)
    return predictions
