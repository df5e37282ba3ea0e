"""Evaluating classifiers from their scores: predictions, accuracy, confusion, reports, loss.

All metrics come from one grouped aggregation of conditional counts, so a
model version with most of the rows is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import class_id_to_sentiment
from revlens.functions.scores import argmax_id, complete_scores, cross_entropy_term, top_probability


def score_columns(logits: str = "logits", label: str = "label_id", n_classes: int = 3) -> dict[str, Column]:
    """``valid``, ``predicted_id`` and ``probability`` for a logits column.

    A row is valid when its label is a known class id and its scores are complete.
    """
    complete = complete_scores(logits, n_classes)
    known = F.coalesce(F.col(label).isin(*range(n_classes)), F.lit(False))
    return {
        "complete": complete,
        "valid": complete & known,
        "predicted_id": F.when(complete, argmax_id(logits)),
        "probability": F.when(complete, top_probability(logits)),
    }


def logits_to_predictions(df: DataFrame, keep: list[str], logits: str = "logits") -> DataFrame:
    """Predicted class id, sentiment label and its softmax probability per row."""
    c = score_columns(logits)
    return df.select(*keep,
                     c["predicted_id"].alias("predicted_id"),
                     class_id_to_sentiment(c["predicted_id"]).alias("predicted_label"),
                     c["probability"].alias("probability"))


def prediction_counts(label: str, classes: tuple[int, ...], predicted: str = "predicted_label") -> Column:
    """Aggregate to an array with a struct for each class: how many rows have it, are predicted as it, and both."""
    real, found = F.col(label), F.col(predicted)
    return F.array(*[F.struct(F.lit(c).alias(label), F.count_if(real == c).alias("n_test"), F.count_if(found == c).alias("n_predicted"),
                              F.count_if((real == c) & (found == c)).alias("n_correct")) for c in classes])


def accuracy_by(df: DataFrame, keys: list[str], logits: str = "logits", label: str = "label_id") -> DataFrame:
    """Valid rows and the share predicted correctly, per group (null when none are valid)."""
    c = score_columns(logits, label)
    hit = F.when(c["valid"], (c["predicted_id"] == F.col(label)).cast("double"))
    return df.groupBy(*keys).agg(F.count_if(c["valid"]).alias("n_scored"), F.avg(hit).alias("accuracy"))


def cross_entropy_by(df: DataFrame, keys: list[str], logits: str = "logits", label: str = "label_id") -> DataFrame:
    """Valid rows and their mean -ln p(true class), per group."""
    c = score_columns(logits, label)
    loss = F.when(c["valid"], cross_entropy_term(logits, F.col(label)))
    return df.groupBy(*keys).agg(F.count_if(c["valid"]).alias("n_scored"), F.avg(loss).alias("loss"))


def _cell(t: int, p: int) -> str:
    return f"_c_{t}_{p}".replace("-", "m")


def confusion_counts(df: DataFrame, keys: list[str], truth: Column, prediction: Column,
                     valid: Column, classes: list[int]) -> DataFrame:
    """One wide row per group with the count of every (true, predicted) cell, zeros included."""
    cells = [F.count_if(valid & (truth == t) & (prediction == p)).alias(_cell(t, p))
             for t in classes for p in classes]
    return df.groupBy(*keys).agg(*cells)


def confusion_matrix(df: DataFrame, keys: list[str], truth: Column, prediction: Column,
                     valid: Column, classes: list[int]) -> DataFrame:
    """Long form: one row per group and (true_label, predicted_label) with its count."""
    wide = confusion_counts(df, keys, truth, prediction, valid, classes)
    cells = F.array(*[F.struct(F.lit(t).alias("true_label"), F.lit(p).alias("predicted_label"),
                               F.col(_cell(t, p)).alias("n"))
                      for t in classes for p in classes])
    return wide.select(*keys, F.inline(cells))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, keys: list[str], truth: Column, prediction: Column,
                          valid: Column, classes: list[int]) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages.

    Orientation is (true, predicted): precision divides by predicted counts,
    recall by true counts. A zero denominator gives 0.
    """
    wide = confusion_counts(df, keys, truth, prediction, valid, classes)
    rows, prec, rec, f1s, sup = [], [], [], [], []
    total = sum((F.col(_cell(t, p)) for t in classes for p in classes), F.lit(0))
    for k in classes:
        tp = F.col(_cell(k, k))
        predicted = sum((F.col(_cell(t, k)) for t in classes), F.lit(0))
        actual = sum((F.col(_cell(k, p)) for p in classes), F.lit(0))
        p_k, r_k = _ratio(tp, predicted), _ratio(tp, actual)
        f_k = _ratio(2 * p_k * r_k, p_k + r_k)
        prec.append(p_k), rec.append(r_k), f1s.append(f_k), sup.append(actual)
        rows.append(F.struct(F.lit(str(k)).alias("class_name"), p_k.alias("precision"),
                             r_k.alias("recall"), f_k.alias("f1"), actual.cast("long").alias("support")))
    n = len(classes)
    macro = [sum(m, F.lit(0.0)) / n for m in (prec, rec, f1s)]
    weighted = [_ratio(sum((s * v for s, v in zip(sup, m)), F.lit(0.0)), total) for m in (prec, rec, f1s)]
    for name, (p_, r_, f_) in (("macro avg", macro), ("weighted avg", weighted)):
        rows.append(F.struct(F.lit(name).alias("class_name"), p_.alias("precision"), r_.alias("recall"),
                             f_.alias("f1"), total.cast("long").alias("support")))
    return wide.select(*keys, F.inline(F.array(*rows)))


def accuracy_report(accuracy: Column) -> Column:
    """``{"metrics": {"accuracy": {"value": accuracy}}}`` as JSON text (null kept)."""
    body = F.struct(F.struct(F.struct(accuracy.alias("value")).alias("accuracy")).alias("metrics"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def accuracy_gate(accuracy: Column, minimum: float) -> Column:
    """Passes when accuracy >= minimum; a null accuracy fails."""
    return F.coalesce(accuracy >= F.lit(float(minimum)), F.lit(False))


def report_accuracy(report: Column) -> Column:
    """The accuracy value read back from an evaluation report's JSON text."""
    return F.get_json_object(report, "$.metrics.accuracy.value").cast("double")
