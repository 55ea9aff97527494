"""Contingency tables and macro/micro averages on small hand-checked cases."""

import pytest

from lexitally.operators import metrics


def pairs(spark, labels, predicted):
    return spark.createDataFrame(list(zip(labels, predicted)), "label string, predicted string")


def test_ordinary_case(spark):
    p = pairs(spark, "aaaabbbccc", "aaabbbacaa")
    table = {r.label: (r.tp, r.fp, r.fn, r.tn) for r in metrics.contingency(p).collect()}
    assert table == {"a": (3, 3, 1, 3), "b": (2, 1, 1, 6), "c": (1, 0, 2, 7)}
    macro = metrics.macro_average(metrics.contingency(p)).first()
    assert macro.precision == pytest.approx(0.722222, abs=1e-6)
    assert macro.recall == pytest.approx(0.583333, abs=1e-6)
    assert macro.f1 == pytest.approx(0.645390, abs=1e-6)
    micro = metrics.micro_average(metrics.contingency(p)).first()
    assert micro.precision == micro.recall == micro.f1 == pytest.approx(0.6)


def test_class_never_predicted_gives_null_macro(spark):
    p = pairs(spark, "aabc", "aabb")
    table = {r.label: (r.tp, r.fp, r.fn, r.tn) for r in metrics.contingency(p).collect()}
    assert table == {"a": (2, 0, 0, 2), "b": (1, 1, 0, 2), "c": (0, 0, 1, 3)}
    macro = metrics.macro_average(metrics.contingency(p)).first()
    assert macro.precision is None and macro.f1 is None
    assert macro.recall == pytest.approx(0.666667, abs=1e-6)
    assert metrics.micro_average(metrics.contingency(p)).first().f1 == pytest.approx(0.75)


def test_model_classes_without_documents_keep_rows(spark):
    p = pairs(spark, "ab", "ab")
    classes = spark.createDataFrame([("a",), ("b",), ("z",)], "label string")
    table = {r.label: (r.tp, r.fp, r.fn, r.tn) for r in metrics.contingency(p, classes).collect()}
    assert table["z"] == (0, 0, 0, 2)
    laws = metrics.contingency(p, classes).collect()
    assert all(r.tp + r.fp + r.fn + r.tn == 2 for r in laws)
    assert sum(r.fp for r in laws) == sum(r.fn for r in laws)


def test_averages_report(spark):
    report = {r.average: r for r in metrics.averages_report(pairs(spark, "aaaabbbccc", "aaabbbacaa")).collect()}
    assert report["micro"].n_evaluated == 10
    assert report["macro"].f1 == pytest.approx(0.645390, abs=1e-6)


def test_zero_division_value_in_macro_average(spark):
    # Class b is never predicted: its precision has no denominator.
    table = spark.createDataFrame([("a", 3, 1, 0, 0), ("b", 0, 0, 1, 3)], "label string, tp long, fp long, fn long, tn long")
    assert tuple(metrics.macro_average(table).first()) == (None, 0.5, None)
    assert tuple(metrics.macro_average(table, zero_division=0).first()) == (0.375, 0.5, pytest.approx(3 / 7))
    assert metrics.macro_average(table, zero_division=1).first().precision == 0.875
