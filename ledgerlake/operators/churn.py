"""Churn: per-transaction features and labels, a seeded split, and a logistic-regression model.

The label is 1 when an account's last transaction is more than ``threshold`` days before
``as_of``.  Because the label is a threshold on one of the two default features, a model trained
on them sees its own label: high accuracy here says nothing about forecasting.  The features are
a parameter so that a leak-free set can be used.

Scale notes.  Per-account facts (last activity, owner, owner's join date) are computed once per
account with a partial aggregate and two joins on the much smaller account-level table; only that
table is joined to the transactions, so a hot account costs one row until the final join (where
adaptive execution splits the skewed partition).  The mean used to fill missing tenure is one
scalar computed from the per-account table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir

DEFAULT_THRESHOLD = 400
DEFAULT_FEATURES = ("last_transaction_days_ago", "join_days_ago")
SPLIT_SEED = 42
TEST_PERCENT = 20

FEATURE_COLUMNS = [
    "transaction_id", "account_id", "date", "amount", "transaction_type", "customer_id",
    "account_type", "balance", "created_date", "name", "email", "join_date",
    "last_transaction_date", "last_transaction_days_ago", "join_days_ago",
]


class ChurnDataError(ValueError):
    """The labelled data cannot train a two-class model."""


def as_of_column(as_of) -> Column:
    """``as_of`` as a date literal; ``None`` means today, fixed once for the whole query."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def account_facts(tx: DataFrame, accounts: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """One row per account id that has staged transactions.

    Columns: account_id, _rows, last_transaction_date, last_transaction_days_ago, customer_id,
    account_type, balance, created_date, name, email, join_date, _join_days (null if unknown).
    """
    ref = as_of_column(as_of)
    last = (tx.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.max("date").alias("last_transaction_date")))
    facts = (last
             .join(accounts.select("account_id", "customer_id", "account_type", "balance", "created_date"),
                   "account_id", "left")
             .join(customers.select("customer_id", "name", "email", "join_date"), "customer_id", "left"))
    return facts.select(
        "account_id", "_rows", "last_transaction_date",
        F.datediff(ref, F.col("last_transaction_date")).alias("last_transaction_days_ago"),
        "customer_id", "account_type", "balance", "created_date", "name", "email", "join_date",
        F.datediff(ref, F.col("join_date")).cast("bigint").alias("_join_days"))


def mean_join_days(facts: DataFrame) -> Column:
    """Mean days since the owner joined over transactions with a known join date.

    Returned as a scalar-subquery column: it is computed once per query inside the same plan
    (weighted by each account's transaction count, exact integer sums, one division).
    """
    return facts.agg(
        (F.sum(F.col("_rows") * F.col("_join_days")).cast("double")
         / F.sum(F.when(F.col("_join_days").isNotNull(), F.col("_rows"))).cast("double"))
        .alias("mean_join_days")).scalar()


def _filled_join_days(mean) -> Column:
    fill = mean if isinstance(mean, Column) else F.lit(mean)
    return F.coalesce(F.col("_join_days").cast("double"), fill.cast("double"))


def churn_features(tx: DataFrame, accounts: DataFrame, customers: DataFrame, as_of=None,
                   facts: DataFrame | None = None, mean: Column | float | None = None) -> DataFrame:
    """One feature row per staged transaction (see :data:`FEATURE_COLUMNS`).

    Missing ``join_days_ago`` is filled with its mean over all rows, each transaction once.
    """
    facts = facts if facts is not None else account_facts(tx, accounts, customers, as_of)
    if mean is None:
        mean = mean_join_days(facts)
    rows = tx.select("transaction_id", "account_id", "date", "amount", "transaction_type")
    joined = join_facts_splitting_hot_accounts(rows, facts)
    return joined.select(*FEATURE_COLUMNS[:-1], _filled_join_days(mean).alias("join_days_ago"))


#: Accounts holding at least this share of transactions are joined by broadcast.
HOT_ACCOUNT_SHARE = 0.01


def join_facts_splitting_hot_accounts(rows: DataFrame, facts: DataFrame,
                                      share: float = HOT_ACCOUNT_SHARE) -> DataFrame:
    """Left-join transaction rows to their account's facts without one task per busy account.

    Accounts holding at least ``share`` of all rows are at most ``1 / share`` accounts, so their
    facts are broadcast and their rows joined where they are; all other rows take the ordinary
    shuffle join, in which no key is large.  Rows without an account have no facts and skip the
    joins.  The per-account row counts come from ``facts``.
    """
    total = facts.agg(F.sum("_rows").alias("n")).scalar()
    hot = facts.where(F.col("_rows") >= F.lit(share) * total).drop("_rows")
    hot_keys = F.broadcast(hot.select("account_id"))
    nowhere = rows.where(F.col("account_id").isNull())
    rows = rows.where(F.col("account_id").isNotNull())
    hot_rows = rows.join(hot_keys, "account_id", "left_semi").join(F.broadcast(hot), "account_id", "left")
    cold_rows = rows.join(hot_keys, "account_id", "left_anti").join(facts.drop("_rows"), "account_id", "left")
    return hot_rows.unionByName(cold_rows).unionByName(nowhere, allowMissingColumns=True)


def label(days: Column, threshold) -> Column:
    """1 when ``days`` is not null and strictly greater than ``threshold``, else 0."""
    return F.when(days.isNotNull() & (days > threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def churn_labels(features: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Feature rows with ``churn``; every row of an account gets the same label."""
    return features.withColumn("churn", label(F.col("last_transaction_days_ago"), F.lit(threshold)))


def churn_multi_threshold(features: DataFrame, thresholds=(30, 60, 90)) -> DataFrame:
    """One row per (feature row, threshold) with the label at that threshold."""
    stacked = features.select(
        "transaction_id", "account_id", "last_transaction_days_ago",
        F.explode(F.array(*[F.lit(int(t)) for t in thresholds])).alias("threshold_days"))
    return stacked.select("transaction_id", "account_id", "threshold_days", "last_transaction_days_ago",
                          label(F.col("last_transaction_days_ago"), F.col("threshold_days")).alias("churn"))


def class_counts(labelled: DataFrame) -> list[tuple[int, int]]:
    """(churn, rows) per class present; at most two rows reach the driver."""
    return [(r["churn"], r["rows"]) for r in
            labelled.groupBy("churn").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows")).collect()]


def require_both_classes(counts: list[tuple[int, int]], what: str = "labelled rows") -> None:
    present = {c for c, n in counts if n}
    if not {0, 1} <= present:
        raise ChurnDataError(
            f"churn needs both classes 0 and 1 in the {what}; found only {sorted(present)}")


def churn_class_balance(spark: SparkSession, labelled: DataFrame) -> DataFrame:
    """Rows per churn class; raises :class:`ChurnDataError` when fewer than two classes exist."""
    counts = class_counts(labelled)
    require_both_classes(counts)
    return spark.createDataFrame(counts, "churn int, rows bigint")


def split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    """0-99 from the first 8 hex digits of md5('<seed>:<key>') read as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)).cast("int")


def churn_split(labelled: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Labelled rows with ``split`` = 'test' or 'train', by a hash of seed and transaction_id.

    Membership depends only on seed and id, never on partitioning or row order.
    """
    return labelled.withColumn(
        "split", F.when(split_bucket(F.col("transaction_id"), seed) < F.lit(test_percent), "test")
        .otherwise("train"))


def training_rows(split: DataFrame, features=DEFAULT_FEATURES) -> DataFrame:
    rows = split.where(F.col("split") == "train")
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    return rows


def test_rows(split: DataFrame, features=DEFAULT_FEATURES) -> DataFrame:
    rows = split.where(F.col("split") == "test")
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    return rows


def train_churn_model(split: DataFrame, features=DEFAULT_FEATURES, c: float = 1.0,
                      max_iter: int = 1000, tol: float = 1e-11) -> PipelineModel:
    """Fit L2 logistic regression with intercept on unscaled features, training rows only.

    Minimises ``0.5*|w|^2 + c * sum(log-loss)``: Spark minimises ``mean(log-loss) + r/2*|w|^2``,
    which has the same optimum for ``r = 1 / (c * n_train)``.  Equal rows are counted first and
    weighted, so each pass reads about one row per account rather than per transaction.  Raises :class:`ChurnDataError`
    unless both classes are present in training.
    """
    train = training_rows(split, features)
    counts = class_counts(train)
    require_both_classes(counts, "training rows")
    n = sum(k for _, k in counts)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, weightCol="weight", standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol, family="binomial")
    weighted = train.groupBy(*features, F.col("churn").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    model = Pipeline(stages=[assembler, lr]).fit(weighted)
    if model.stages[-1].summary.totalIterations >= max_iter:
        raise ChurnDataError(f"the churn model did not converge within {max_iter} iterations")
    # A fitted model keeps its training summary, and with it the session, which cannot be sent to tasks once the
    # session has observed a query.  A loaded model has none.
    return load_model(save_model(model, fresh_dir(split.sparkSession, "fitted-churn-model")))


def model_terms(spark: SparkSession, model: PipelineModel, features=DEFAULT_FEATURES) -> DataFrame:
    """One row per term: intercept and each feature's coefficient."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))]
    rows += [(f, float(w)) for f, w in zip(features, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict(model: PipelineModel, rows: DataFrame, keep=("transaction_id", "churn")) -> DataFrame:
    """``keep`` columns plus probability of class 1 and prediction (1 when above 0.5)."""
    scored = model.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p1.alias("probability"),
                         (p1 > F.lit(0.5)).cast("int").alias("prediction"))


def churn_predict(model: PipelineModel, split: DataFrame, features=DEFAULT_FEATURES) -> DataFrame:
    """Predictions for held-out rows whose features are all present."""
    return predict(model, test_rows(split, features))


def churn_accuracy(predictions: DataFrame) -> DataFrame:
    """test_rows and accuracy, the share of predictions equal to the label."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("churn")).cast("double")).alias("accuracy"))


def save_model(model: PipelineModel, path: str) -> str:
    """Save a model, replacing an earlier copy at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def churned_accounts(facts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per account with transactions: owner, last activity and label."""
    return facts.select("account_id", "customer_id", "last_transaction_date", "last_transaction_days_ago",
                        label(F.col("last_transaction_days_ago"), F.lit(threshold)).alias("churn"))


def churn_rate_by_account_type(churned: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account type: accounts, churned accounts and their share."""
    typed = churned.join(accounts.select("account_id", "account_type")
                         .where(F.col("account_type").isNotNull()), "account_id")
    return (typed.groupBy("account_type")
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("churn").cast("bigint").alias("churned"))
            .withColumn("churn_rate", F.col("churned").cast("double") / F.col("accounts").cast("double")))


def account_feature_rows(facts: DataFrame, mean: Column | float | None) -> DataFrame:
    """Per active account (last activity known): the two default features."""
    return (facts.where(F.col("last_transaction_days_ago").isNotNull())
            .select("account_id", "last_transaction_days_ago",
                    _filled_join_days(mean).alias("join_days_ago")))


def churn_score_accounts(model: PipelineModel, facts: DataFrame, mean: Column | float | None) -> DataFrame:
    """Score every active account with a trained model."""
    rows = account_feature_rows(facts, mean).where(F.col("join_days_ago").isNotNull())
    return predict(model, rows, keep=("account_id", "last_transaction_days_ago", "join_days_ago"))


def inactive_accounts(tx: DataFrame, accounts: DataFrame, as_of=None,
                      threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Staged accounts never used or with no transaction in the last ``threshold`` days."""
    ref = as_of_column(as_of)
    last = (tx.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.max("date").alias("last_transaction_date")))
    joined = accounts.select("account_id", "customer_id", "account_type").join(last, "account_id", "left")
    days = F.datediff(ref, F.col("last_transaction_date"))
    return (joined.withColumn("days_inactive", days)
            .where(F.col("last_transaction_date").isNull() | (F.col("days_inactive") > F.lit(threshold))))
