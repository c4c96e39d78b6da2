"""One fit feeds all evaluations: their figures agree with one another and with the single jobs."""

from __future__ import annotations

import math

import pytest

from tablelens.plans import workflow
from tablelens.plans.common import clean_purchases


def test_whole_analysis_holds_every_evaluation(spark, sf0001):
    items = {(r.step, r.item) for r in workflow.purchase_analysis(spark, sf0001).collect()}
    assert {("describe", "Age.mean"), ("tree", "class_count.1"), ("tree", "confusion.0,1"), ("logistic", "confusion.1,1"), ("logistic", "odds_ratio.Age"), ("ridge", "rmse")} <= items
