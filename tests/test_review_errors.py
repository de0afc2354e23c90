"""Misclassified reviews, against terms and scores worked out one by one."""

import math

from lexiwatch.plans.review_errors import misclassified_reviews
from lexiwatch.plans.sentiment import trained_sentiment


def test_errors_and_their_terms(spark, sf001):
    job = trained_sentiment(spark, sf001)
    predictions = {r.review_id: r for r in job.test_predictions.collect()}
    texts = {r.review_id: r for r in job.prepared.collect()}
    train = {r.clean_text for r in texts.values() if r.split == "train"}
    coefficients = {r.term_id: (r.term, r.coef) for r in job.coefficient_table().collect()}
    vectors = {r.review_id: r.vector for r in job.labelled_vectors("test").collect()}
    found = {r.review_id: r for r in misclassified_reviews(spark, sf001).collect()}
    assert found and found.keys() == {i for i, r in predictions.items() if r.prediction != r.label}
    for i, r in found.items():
        assert math.isclose(r.probability, predictions[i].probability) and r.in_train == (texts[i].clean_text in train)
        side = 1 if r.label == 0 else -1
        pushes = sorted(((side * e.weight * coefficients[e.term_id][1], coefficients[e.term_id][0]) for e in vectors[i]),
                        key=lambda p: (-p[0], p[1]))
        assert r.misleading_terms == [term for push, term in pushes if push > 0][:5]
