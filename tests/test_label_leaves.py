import numpy as np

from gaugeloom.estimators.hoeffding import HoeffdingTree


def test_classifier_matches_prequential_naive_bayes_without_standardisation():
    rng = np.random.default_rng(1)
    y = rng.integers(3, size=120)
    x = rng.normal(size=(120, 4)) + y[:, None]
    expected = [0]
    for n in range(1, len(y)):
        scores = {}
        for label in np.unique(y[:n]):
            x_class = x[:n][y[:n] == label]
            variances = x_class.var(axis=0) + 0.01 * x[:n].var(axis=0) + 1e-9
            deviance = (
                (x[n] - x_class.mean(axis=0)) ** 2 / variances + np.log(variances)
            ).sum()
            scores[label] = np.log(len(x_class)) - deviance / 2
        expected.append(max(scores, key=scores.get))
    tree = HoeffdingTree(classify=True, leaf_prediction="nb")
    assert [*tree.learn(x[:50], y[:50]), *tree.learn(x[50:], y[50:])] == expected
    assert tree.moments is None
