"""Quality of learners on held-out house blocks and loans."""

import numpy as np
import pytest

from tabweave.plans import models
from tabweave.plans.splits import distinct_blocks


def _r2(spark, sf_dir, job):
    truth = {r.block_id: r.med_house_val for r in distinct_blocks(spark, sf_dir).collect()}
    rows = job(spark, sf_dir).collect()
    y, found = np.array([truth[r.block_id] for r in rows]), np.array([r.prediction for r in rows])
    assert len({r.block_id for r in rows}) == len(rows)
    return 1 - ((y - found) ** 2).sum() / ((y - y.mean()) ** 2).sum()


@pytest.mark.parametrize("job, least", [(models.fit_extra_trees, 0.75), (models.fit_svr, 0.7), (models.fit_adaboost_regress, 0.65)])
def test_learner_explains_house_values(spark, sf_dir, job, least):
    assert _r2(spark, sf_dir, job) > least


def test_network_gives_probabilities_and_beats_the_most_frequent_label(spark, sf_dir):
    rows = models.fit_mlp(spark, sf_dir).collect()
    _, test, classes = models.loan_split(spark, sf_dir)
    truth = {r.app_id: r.outcome for r in test.collect()}
    assert all(abs(sum(r.probability) - 1) < 1e-9 and r.prediction == classes[int(np.argmax(r.probability))] for r in rows)
    label = [truth[r.app_id] for r in rows]
    right = np.mean([r.prediction == t for r, t in zip(rows, label)])
    assert right > max(label.count(c) for c in classes) / len(label) + 0.05
