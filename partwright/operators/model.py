"""Salary model and record anomaly scores over current employee records."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.functions import keys as K


#: The category of jobs of only spaces; the encoder takes no empty names.
BLANK_JOB = "(blank)"


def salary_examples(cur: DataFrame) -> DataFrame:
    """Examples with features (normalised job, department, hire year) and salary.

    Every record with a salary, job, department and hire date is one; a job of
    only spaces is a category of its own.
    """
    return cur.filter(
        F.col("sal").isNotNull() & F.col("job").isNotNull()
        & F.col("deptno").isNotNull() & F.col("hiredate").isNotNull()
    ).select(
        "empno",
        F.coalesce(K.fold_text(F.col("job")), F.lit(BLANK_JOB)).alias("job_n"),
        F.col("deptno").cast("string").alias("dept_s"),
        F.year("hiredate").cast("double").alias("hire_year"),
        F.col("sal").cast("double").alias("sal"),
    )


def salary_model(train: DataFrame):
    """Fit log-salary on one-hot job, one-hot department and hire year.

    Salaries scale multiplicatively with job and department, so the model
    is linear in the log of salary. Salaries under 1 count as 1 there.
    Training is distributed (Spark ML).
    """
    stages = [
        StringIndexer(inputCol="job_n", outputCol="job_i", handleInvalid="keep"),
        StringIndexer(inputCol="dept_s", outputCol="dept_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["job_i", "dept_i"], outputCols=["job_v", "dept_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["job_v", "dept_v", "hire_year"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_sal", regParam=0.001, elasticNetParam=0.0),
    ]
    data = train.withColumn("log_sal", F.log(F.greatest("sal", F.lit(1.0))))
    return Pipeline(stages=stages).fit(data)


def predict_salary(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("predicted_sal", F.exp(F.col("prediction")))


def anomaly_scores(cur: DataFrame) -> DataFrame:
    """How unusual each record's salary, commission and dates are in its group.

    Groups are (department, normalised job). Each measure is turned into a
    robust z-score against its group's mean and standard deviation; the
    score is the root of the summed squares. Group statistics are one
    aggregate joined back, so a large group is never gathered in one task.
    """
    base = cur.select(
        "empno", "deptno",
        K.fold_text(F.col("job")).alias("job"),
        F.col("sal").cast("double").alias("sal"),
        F.col("comm").cast("double").alias("comm"),
        F.datediff(F.col("hiredate"), F.lit("1970-01-01")).cast("double").alias("hire_day"),
    )
    measures = ("sal", "comm", "hire_day")
    stats = base.groupBy("deptno", "job").agg(
        F.count(F.lit(1)).alias("group_size"),
        *[F.avg(m).alias(f"{m}_mean") for m in measures],
        *[F.stddev_samp(m).alias(f"{m}_sd") for m in measures],
    )
    # Records without a job or department form groups as well.
    group = stats.select(F.col("deptno").alias("_deptno"), F.col("job").alias("_job"), *[c for c in stats.columns if c not in ("deptno", "job")])
    joined = base.join(group, F.col("deptno").eqNullSafe(F.col("_deptno")) & F.col("job").eqNullSafe(F.col("_job")))

    def z(m: str):
        sd = F.col(f"{m}_sd")
        return F.when((sd > 0) & F.col(m).isNotNull(), (F.col(m) - F.col(f"{m}_mean")) / sd).otherwise(F.lit(0.0))

    scored = joined.select(
        "empno", "deptno", "job", "group_size",
        z("sal").alias("sal_z"), z("comm").alias("comm_z"), z("hire_day").alias("hire_z"),
    )
    return scored.withColumn(
        "score", F.sqrt(F.col("sal_z") ** 2 + F.col("comm_z") ** 2 + F.col("hire_z") ** 2)
    )
