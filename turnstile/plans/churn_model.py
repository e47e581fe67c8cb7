"""Churn risk: learn which live monthly members cancel within 60 days.

Training examples are the members live at a cutoff 60 days before the
report date, described only by what was known at that cutoff (events up to
the cutoff, check-ins up to the cutoff). The label is whether the full
history's verdict ends the membership within the 60 days after it. A
logistic regression from Spark ML is fitted on a hash-based 80% of those
tickets and evaluated on the rest; then every member live on the report
date is scored with features computed the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions import rules
from turnstile.functions.columns import anchor_date, as_of_lit
from turnstile.operators import churn, history, state
from turnstile.session import store
from turnstile.sources.tables import Sources, known_on, load_sources

HORIZON_DAYS = 60

FEATURES = (
    "tenure_days", "days_since_anchor", "recurr_pay_count", "recurr_avg_dues", "refund_count",
    "failed_payments", "pending_cancel", "visit_days_30", "visit_days_total",
)


def _as_date(value: date | str) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


def member_features(src: Sources, cutoff: date) -> DataFrame:
    """Features of the monthly members live at ``cutoff``, from rows dated and loaded by then."""
    day = as_of_lit(cutoff)
    src = known_on(src, cutoff)
    decoded = history.decode_events(src.pass_events.where(F.col("sk_date").isNotNull()), src.event_types)
    st = state.ticket_state_from_events(decoded)
    live = st.where(
        (F.col("last_active") == 1)
        & F.col("date_join").isNotNull()
        & churn.verdict_action(cutoff).isNull()
    )
    monthly = churn.monthly_flags(src.tickets).where("is_monthly").select("sk_ticket")
    fails = decoded.groupBy("sk_ticket").agg(
        F.count(F.when(F.col("eventtype").isin(*rules.FAIL_TYPES), F.lit(1))).alias("failed_payments")
    )
    visits = (
        src.attendance.groupBy("sk_ticket")
        .agg(
            F.count_distinct(F.when(F.col("sk_date_checkin") > F.date_sub(day, 30), F.col("sk_date_checkin"))).alias("visit_days_30"),
            F.count_distinct("sk_date_checkin").alias("visit_days_total"),
        )
    )
    base = live.join(monthly, "sk_ticket").join(fails, "sk_ticket", "left").join(visits, "sk_ticket", "left")
    return base.select(
        "sk_ticket",
        F.datediff(day, F.col("date_join")).cast("double").alias("tenure_days"),
        F.datediff(day, anchor_date()).cast("double").alias("days_since_anchor"),
        F.coalesce(F.col("recurr_pay_count"), F.lit(0)).cast("double").alias("recurr_pay_count"),
        F.coalesce(F.col("recurr_avg_dues"), F.lit(0)).cast("double").alias("recurr_avg_dues"),
        F.coalesce(F.col("refund_count"), F.lit(0)).cast("double").alias("refund_count"),
        F.coalesce(F.col("failed_payments"), F.lit(0)).cast("double").alias("failed_payments"),
        (F.col("last_event") == rules.PENDING).cast("double").alias("pending_cancel"),
        F.coalesce(F.col("visit_days_30"), F.lit(0)).cast("double").alias("visit_days_30"),
        F.coalesce(F.col("visit_days_total"), F.lit(0)).cast("double").alias("visit_days_total"),
    )


def training_set(src: Sources, as_of: date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Members live at ``as_of - horizon`` labelled by whether they ended within the horizon."""
    cutoff = as_of - timedelta(days=horizon_days)
    features = member_features(src, cutoff)
    full_state = state.ticket_state(src.pass_events, src.event_types)
    ended = churn.cancel_verdict(full_state, as_of).where(
        (F.col("cancel_date") > as_of_lit(cutoff)) & (F.col("cancel_date") <= as_of_lit(as_of))
    ).select("sk_ticket", F.lit(1.0).alias("label"))
    return features.join(ended, "sk_ticket", "left").withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))


def in_holdout(key: str = "sk_ticket", percent: int = 20) -> F.Column:
    """Deterministic hash split: about ``percent`` percent of keys are held out."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


@dataclass(frozen=True)
class ChurnModel:
    model: PipelineModel
    holdout_auc: float
    train_rows: int


def fit_churn_model(train: DataFrame) -> ChurnModel:
    """Fit scaler plus logistic regression and measure AUC on held-out tickets.

    Every step passes over the examples again, so they are stored first.
    """
    train = store(train, "churn_examples")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    fit_rows = train.where(~in_holdout())
    model = pipeline.fit(fit_rows)
    scored = model.transform(train.where(in_holdout()))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    return ChurnModel(model=model, holdout_auc=float(auc), train_rows=fit_rows.count())


def churn_risk_model(spark: SparkSession, base: str, as_of: date | str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Score every monthly member live on ``as_of`` with its 60-day churn probability."""
    as_of = _as_date(as_of)
    src = load_sources(spark, base)
    fitted = fit_churn_model(training_set(src, as_of))
    current = member_features(src, as_of)
    scored = fitted.model.transform(current)
    return scored.select(
        "sk_ticket",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.lit(fitted.holdout_auc).alias("holdout_auc"),
    )
