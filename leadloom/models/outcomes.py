"""Lead conversion and deal win probability models.

Both are logistic regressions on features from the first version of each lead or deal. Closed records
created before ``test_from`` (by default the month before the run's) form the training set; closed
records created later are held out as ``test``.
"""

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.money import amount
from leadloom.functions.sql import literal
from leadloom.functions.stages import strip_category_prefix
from leadloom.functions.text import tidy
from leadloom.operators.versions import ENTITY_KEY, first_version_expr, latest_versions
from leadloom.run import Run
from leadloom.session import checkpoint_with_metrics, get_shared_dir
from leadloom.sinks.folders import Location

_NUM_HASHED_FEATURES = 1 << 14

# Precision of the Gaussian prior on each weight (L2 regularization). Shrinks rare categories toward the average.
_PRIOR_PRECISION = 4.0


def lead_conversion_model(
    spark: SparkSession, data_dir: str, test_from: date | None = None, **options
) -> DataFrame:
    """Score every lead with its ``probability`` of ending CONVERTED (``label`` 1) rather than JUNK (0)."""
    run = Run(spark, data_dir, **options)
    first_version = first_version_expr(
        "date_create",
        "utm_source",
        "utm_medium",
        "is_return_customer",
        "company_id",
        "opportunity",
    )
    leads_df = latest_versions(
        run.read(schemas.LEADS_STAGING), ["status_id"], first=first_version
    )
    features = {
        "project": "project_id",
        "source": tidy("first.utm_source"),
        "medium": tidy("first.utm_medium"),
        "is_returning": "int(first.is_return_customer <=> 'Y')",
        "has_company": "IF(first.company_id != '', 1, 0)",
        "has_amount": f"IF({amount('first.opportunity')} > 0, 1, 0)",
    }
    labelled_df = leads_df.selectExpr(
        "*", "CASE status_id WHEN 'CONVERTED' THEN 1 WHEN 'JUNK' THEN 0 END AS label"
    )
    return _fit_and_score(labelled_df, features, test_from or run.month_start(-1))


def deal_win_model(
    spark: SparkSession, data_dir: str, test_from: date | None = None, **options
) -> DataFrame:
    """Score every deal with its win ``probability`` and its probability-weighted current amount."""
    run = Run(spark, data_dir, **options)
    first_version = first_version_expr(
        "date_create", "utm_source", "category_id", "lead_id", "opportunity"
    )
    deals_df = latest_versions(
        run.read(schemas.DEALS_STAGING),
        ["stage_id", "opportunity"],
        first=first_version,
    )
    features = {
        "project": "project_id",
        "source": tidy("first.utm_source"),
        "category": "first.category_id",
        "has_lead": "int(first.lead_id IS NOT NULL)",
        "lacks_amount": f"IF({amount('first.opportunity')} > 0, 0, 1)",
        "log_thousands": f"coalesce(ln({amount('first.opportunity')} / 1000), 0)",
    }
    label_expr = (
        f"CASE {strip_category_prefix()} WHEN 'WON' THEN 1 WHEN 'LOSE' THEN 0 END"
    )
    labelled_df = deals_df.selectExpr(
        "*", f"{label_expr} AS label", f"{amount()} AS amount"
    )
    scored_df = _fit_and_score(
        labelled_df, features, test_from or run.month_start(-1), "amount"
    )
    return scored_df.selectExpr(
        "* EXCEPT (amount)", "probability * amount AS expected_amount"
    )


def _fit_and_score(
    labelled_df: DataFrame,
    features: Mapping[str, str],
    test_from: date,
    *passthrough_columns: str,
) -> DataFrame:
    """Split, fit and score. String features are categorical; feature hashing avoids a pass to build a vocabulary."""
    split_expr = f"""CASE
        WHEN label IS NULL OR first.date_create IS NULL THEN 'score'
        WHEN first.date_create < {literal(test_from)} THEN 'train'
        ELSE 'test' END"""
    output_columns = [*ENTITY_KEY, "split", "label", *passthrough_columns]
    features_df, metrics = checkpoint_with_metrics(
        labelled_df.selectExpr(
            *ENTITY_KEY,
            f"{split_expr} AS split",
            "label",
            *passthrough_columns,
            *(f"{sql} AS {name}" for name, sql in features.items()),
        ),
        examples="count_if(split = 'train')",
        successes="count_if(split = 'train' AND label = 1)",
    )
    if not 0 < metrics["successes"] < metrics["examples"]:
        smoothed_rate = (metrics["successes"] + 1) / (metrics["examples"] + 2)
        return features_df.selectExpr(
            *output_columns, f"double({smoothed_rate}) AS probability"
        )

    hashed_df = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(features_df)
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / metrics["examples"],
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = _strip_training_summary(
        features_df.sparkSession, regression.fit(hashed_df.filter("split = 'train'"))
    )
    return model.transform(hashed_df).select(
        *output_columns, vector_to_array("probability")[1].alias("probability")
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so that it can be serialized to executors.

    A newly fitted model's summary references the session, which is not serializable once it has observed a query.
    """
    temp_location = Location(spark, f"{get_shared_dir(spark)}/model-{uuid.uuid4().hex}")
    model.write().session(spark).save(temp_location.path)
    try:
        return LogisticRegressionModel.read().session(spark).load(temp_location.path)
    finally:
        temp_location.remove()
