"""Evaluation metrics for sentiment classification."""

from pyspark.sql import DataFrame

from lodgelex.functions.sql import literal, to_aliased_columns, unpivot_records
from lodgelex.schema import SENTIMENTS


def classification_report(
    predictions: DataFrame, label_col: str, *group_cols: str
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group and class of ``label_col``.

    Classes with no reviews still get a row, and undefined ratios are reported as 0. Each row also
    includes its group's ``accuracy`` and ``mean_f1``.
    """
    classes = range(len(SENTIMENTS))
    confusion_exprs = {
        f"n_{i}_{j}": f"count_if({label_col} = {literal(actual)} AND predicted = {literal(predicted)})"
        for i, actual in enumerate(SENTIMENTS)
        for j, predicted in enumerate(SENTIMENTS)
    }
    actual_counts = [" + ".join(f"n_{i}_{j}" for j in classes) for i in classes]
    predicted_counts = [" + ".join(f"n_{i}_{j}" for i in classes) for j in classes]
    f1 = [
        _safe_divide(f"2 * n_{i}_{i}", f"{actual_counts[i]} + {predicted_counts[i]}")
        for i in classes
    ]
    records = (
        {
            label_col: literal(actual),
            "n_rows": actual_counts[i],
            **{
                f"n_as_{predicted.lower()}": f"n_{i}_{j}"
                for j, predicted in enumerate(SENTIMENTS)
            },
            "class_precision": _safe_divide(f"n_{i}_{i}", predicted_counts[i]),
            "class_recall": _safe_divide(f"n_{i}_{i}", actual_counts[i]),
            "f1": f1[i],
        }
        for i, actual in enumerate(SENTIMENTS)
    )
    accuracy = _safe_divide(
        " + ".join(f"n_{i}_{i}" for i in classes), " + ".join(confusion_exprs)
    )
    mean_f1 = _safe_divide(" + ".join(f1), str(len(SENTIMENTS)))
    return (
        predictions.groupBy(*group_cols)
        .agg(*to_aliased_columns(confusion_exprs))
        .selectExpr(
            *group_cols,
            unpivot_records(records),
            f"{accuracy} AS accuracy",
            f"{mean_f1} AS mean_f1",
        )
    )


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
