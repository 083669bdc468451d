"""Score feature tables with tree models.

Trees are evaluated in vectorised Arrow UDFs. Compiling them to CASE expressions would make the query plan
grow with the model, and sixty small trees already exceed the JVM's JIT size limit for a generated method.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.cleaning import clean_key
from ledgersift.functions.numeric import sigmoid
from ledgersift.ml import tree_walk
from ledgersift.ml.tree_model import TreeModel
from ledgersift.operators.features import to_numeric_columns
from ledgersift.operators.joins import lookup
from ledgersift.operators.labels import LABEL_COLUMN
from ledgersift.operators.roster import imputed_inputs
from ledgersift.sources.tabular import quoted_col

cloudpickle.register_pickle_by_value(tree_walk)


def _ensure_nonempty_inputs(inputs: Sequence[Column]) -> Sequence[Column]:
    """Fall back to a dummy column for a model without splits, since the UDF needs one to get the batch size."""
    return inputs or [F.lit(0.0)]


def margin(
    features: DataFrame, model: TreeModel, overrides: Mapping[str, float] | None = None
) -> Column:
    """Return the model's log-odds for each row. ``overrides`` replaces the named features with constants."""
    inputs = to_numeric_columns(features, model.input_columns())
    for name, value in (overrides or {}).items():
        inputs[model.tested_features().index(name)] = F.lit(value).cast("double")
    return _predict_margin(inputs, model)


def _predict_margin(inputs: Sequence[Column], model: TreeModel) -> Column:
    """Apply the scoring UDF. Inputs are positional because Spark resolves column names case-insensitively."""
    trees = model.walkable_trees(model.tested_features())

    @F.arrow_udf("double")
    def tree_margin(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            tree_walk.predict_margins(trees, tree_walk.to_numpy_columns(arrays))
        )

    # Mark the UDF nondeterministic so the optimiser does not inline it into filters and score rows twice.
    return tree_margin.asNondeterministic()(*_ensure_nonempty_inputs(inputs))


def with_probability(features: DataFrame, model: TreeModel) -> DataFrame:
    """Add the model's ``margin`` and ``probability`` columns."""
    scored = features.withColumn("margin", margin(features, model))
    return scored.withColumn("probability", sigmoid(F.col("margin")))


def with_predicted_label(scores: DataFrame, threshold: Column | float) -> DataFrame:
    """Add ``threshold`` and ``label`` columns. The label is 1 if the probability is at or above the threshold."""
    with_threshold = scores.withColumn("threshold", F.lit(threshold))
    return with_threshold.withColumn(
        "label", (F.col("probability") >= F.col("threshold")).cast("int")
    )


def score(features: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``margin``, ``probability``, ``threshold`` and ``label`` columns for a single model."""
    return with_predicted_label(with_probability(features, model), model.threshold)


def score_with_models(
    features: DataFrame, models: Sequence[TreeModel], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row of scores per model and account, in a single pass over the features."""
    per_model = F.arrays_zip(
        F.lit([model.model_id for model in models]).cast("array<bigint>"),
        F.array(*(margin(features, model) for model in models)).cast("array<double>"),
        F.lit([model.threshold for model in models]).cast("array<double>"),
    )
    margins = features.select("acct_id", *keep, per_model.alias("per_model")).select(
        "acct_id", *keep, F.inline("per_model").alias("model_id", "margin", "threshold")
    )
    scores = with_predicted_label(
        margins.withColumn("probability", sigmoid(F.col("margin"))), F.col("threshold")
    )
    return scores.select(
        "model_id", "acct_id", "margin", "probability", "threshold", "label", *keep
    )


def score_roster_accounts(
    roster: DataFrame, features: DataFrame, model: TreeModel
) -> DataFrame:
    """Score each distinct roster account. Unseen accounts are mean-imputed and flagged with ``is_imputed``."""
    input_names = model.input_columns()
    log_odds = _predict_margin(
        [F.get("inputs", i) for i in range(len(input_names))], model
    )
    margins = imputed_inputs(roster, features, input_names).withColumn(
        "margin", log_odds
    )
    scores = with_predicted_label(
        margins.withColumn("probability", sigmoid(F.col("margin"))), model.threshold
    )
    return scores.select("acct_id", "probability", "label", "is_imputed")


def attach_scores(
    roster: DataFrame, scores: DataFrame, num_scores: int | None = None
) -> DataFrame:
    """Join the output of ``score_roster_accounts`` onto the roster, keeping the roster's other columns.

    ``num_scores`` is the row count of ``scores``. Join keys are matched case-sensitively and lower-cased
    afterwards. A row without a key gets probability 0 and keeps its existing label, which defaults to 0.
    """
    replaced_cols = {
        name.lower(): name
        for name in roster.columns
        if name.lower() in scores.columns[1:]
    }
    existing_label = (
        quoted_col(replaced_cols["label"]).try_cast("double")
        if "label" in replaced_cols
        else F.lit(None)
    )
    passthrough_cols = {
        name: (
            F.nullif(quoted_col(name), F.lit(""))
            if dtype == "string"
            else quoted_col(name)
        )
        for name, dtype in roster.dtypes
        if name not in replaced_cols.values()
    }
    passthrough_cols["acct"] = clean_key(F.col("acct"))
    cleaned = roster.select(
        *passthrough_cols.values(), existing_label.try_cast("int")
    ).toDF(*passthrough_cols, "_own_label")
    return lookup(
        cleaned, scores.withColumnRenamed("acct_id", "acct"), "acct", size=num_scores
    ).select(
        *(
            F.lower("acct").alias(name) if name == "acct" else quoted_col(name)
            for name in passthrough_cols
        ),
        F.coalesce("probability", F.lit(0.0)).alias("probability"),
        F.coalesce("label", "_own_label", F.lit(0)).alias("label"),
        "is_imputed",
    )


def top_feature_contributions(
    scored: DataFrame, model: TreeModel, top_n: int = 3
) -> DataFrame:
    """Return each account's largest positive feature contributions to the log-odds, breaking ties by name."""
    feature_names = model.tested_features()
    trees = model.walkable_trees(feature_names, with_credits=True)

    @F.arrow_udf("array<double>")
    def tree_contributions(*arrays: pa.Array) -> pa.Array:
        matrix = tree_walk.compute_contributions(
            trees if feature_names else [], tree_walk.to_numpy_columns(arrays)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    contributions = tree_contributions(
        *_ensure_nonempty_inputs(to_numeric_columns(scored, model.input_columns()))
    )
    sort_keys = F.transform(
        "credits", lambda x, i: F.struct((-x).alias("cost"), i.alias("place"))
    )
    top_contributions = F.slice(F.sort_array(sort_keys), 1, top_n)
    return (
        scored.select("acct_id", "probability", contributions.alias("credits"))
        .select(
            "acct_id",
            "probability",
            F.posexplode(top_contributions).alias("index", "reason"),
        )
        .filter(F.col("reason.cost") < 0)
        .select(
            "acct_id",
            (F.col("index") + 1).alias("reason_rank"),
            F.get(
                F.lit(feature_names).cast("array<string>"), F.col("reason.place")
            ).alias("feature"),
            (-F.col("reason.cost")).alias("contribution"),
            "probability",
        )
    )


def loss_by_tree(labelled: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Compute each model's mean ``log_loss`` after each boosting iteration used for scoring.

    Each task emits one partial sum per tree rather than one row per account and tree.
    """
    feature_names = sorted(
        {name for model in models for name in model.tested_features()}
    )
    ensembles = [model.walkable_trees(feature_names) for model in models]
    tree_keys = [
        (model.model_id, tree_no)
        for model in models
        for tree_no in model.scoring_trees()
    ]

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss_sums, num_rows = np.zeros(len(tree_keys)), 0
        for batch in batches:
            labels, *columns = tree_walk.to_numpy_columns(batch.columns)
            loss_sums += [
                loss
                for trees in ensembles
                for loss in tree_walk.compute_staged_loss_sums(trees, columns, labels)
            ]
            num_rows += batch.num_rows
        if num_rows:
            yield pa.record_batch(
                {
                    "model_id": pa.array(
                        [model_id for model_id, _ in tree_keys], pa.int64()
                    ),
                    "tree_no": pa.array(
                        [tree_no for _, tree_no in tree_keys], pa.int32()
                    ),
                    "loss": loss_sums,
                    "rows": np.full(len(tree_keys), num_rows, np.int64),
                }
            )

    available_cols = {column for model in models for column in model.input_columns()}
    numeric_cols = to_numeric_columns(
        labelled, [name if name in available_cols else None for name in feature_names]
    )
    inputs = labelled.select(
        LABEL_COLUMN,
        *(column.alias(f"input_{i}") for i, column in enumerate(numeric_cols)),
    )
    partial_sums = inputs.mapInArrow(
        sum_losses, "model_id bigint, tree_no int, loss double, rows bigint"
    )
    # Decimal sums are order-independent, so a tree that changes no score ties exactly with the previous tree.
    total_loss = F.sum(F.col("loss").cast("decimal(36,14)")).cast("double")
    return partial_sums.groupBy("model_id", "tree_no").agg(
        (total_loss / F.sum("rows")).alias("log_loss")
    )
