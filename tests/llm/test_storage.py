import numpy as np
import pytest

from tallydock.llm import storage
from tallydock.llm.rule_ensemble import RuleEnsemble, fit_rules
from tests.support.faults import stopped_before_publishing


def test_interrupted_save_preserves_previous_rules(spark, tmp_path):
    features = dict(zip("ab", np.random.default_rng(1).random((2, 300))))
    root = str(tmp_path)
    rules = fit_rules(features, ((features["a"] > 0.5) & (features["b"] <= 0.3)) * 1.0)
    with pytest.raises(FileNotFoundError):
        storage.load_quality_rules(spark, root)
    storage.save_quality_rules(spark, RuleEnsemble(0.25, {}), root)
    with stopped_before_publishing("quality_rules"):
        storage.save_quality_rules(spark, rules, root)
    assert storage.load_quality_rules(spark, root) == RuleEnsemble(0.25, {})
    storage.save_quality_rules(spark, rules, root)
    assert rules.weights and storage.load_quality_rules(spark, root) == rules
