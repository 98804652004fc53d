"""Training and scoring for a bag-of-tokens logistic regression classifier, using Spark ML."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    lit,
    log2,
    lower,
    regexp_extract_all,
    signum,
)

from varve.operators.rows import create_literal_df
from varve.session import materialize

# Tokens are hashed, so the model's size does not grow with the vocabulary.
NUM_FEATURES = 2**15
REGULARIZATION = 0.0005
MAX_ITERATIONS = 30


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, returning an empty array for null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)


def token(name: str, value: Column) -> Column:
    """Encode a categorical feature as a ``name=value`` token, with null encoded as an empty value."""
    return concat(lit(f"{name}="), coalesce(value.cast("string"), lit("")))


def log2_bucket(value: Column) -> Column:
    """Bucket a number on a log2 scale, preserving its sign."""
    return (signum(value) * ceil(log2(F.abs(value) + 1))).cast("int")


def train_classifier(
    training_data: DataFrame, tokens: Column, label: Column, model_path: str
) -> None:
    """Fit a model to a boolean ``label`` and save it to ``model_path``, which must not already exist."""
    weighted_examples = training_data.groupBy(
        tokens.alias("tokens"), label.cast("double").alias("label")
    ).count()
    # Add one blank example per class so the fit is well defined when a class is missing or the input is empty.
    placeholder_examples = create_literal_df(
        training_data.sparkSession,
        [([""], 0, 1), ([""], 1, 1)],
        "tokens array<string>, label double, count bigint",
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    # Materialize the input because fit() scans it several times before caching anything.
    materialized = materialize(
        weighted_examples.unionByName(placeholder_examples), "examples"
    )
    estimator.fit(_hash_features(materialized, NUM_FEATURES)).write().save(model_path)


def score(
    df: DataFrame, tokens: Column, model_path: str, output_column: str
) -> DataFrame:
    """Add the saved model's positive-class probability as ``output_column``."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        _hash_features(df.withColumn("tokens", tokens), model.numFeatures)
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)
