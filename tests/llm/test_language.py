from random import Random

import numpy as np
import pytest

from tallydock.llm.byte_gru import PAD_TOKEN, Network
from tallydock.llm.queries import document_languages

# Three synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdef", "kk": "klmnop", "ru": "абвгде"}


def test_backpropagation_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.untrained(3, 4, rng, np.float64)
    windows, labels = rng.integers(3, size=(2, 7, 5))
    windows[4:, 0] = PAD_TOKEN

    def loss():
        return -np.log(
            np.take_along_axis(network.probabilities(windows), labels[None], 0)[0][
                windows != PAD_TOKEN
            ]
        ).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_before = loss()
        weights += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_network_is_bidirectional_and_ignores_padding():
    network = Network.untrained(2, 4, np.random.default_rng(1), np.float64)
    unpadded, padded, last_token_changed = (
        network.probabilities(np.array(tokens)[:, None])
        for tokens in ([1, 2, 3], [1, 2, 3, PAD_TOKEN], [1, 2, 4])
    )
    assert padded[:, :3] == pytest.approx(unpadded) and not padded[:, 3].any()
    assert last_token_changed[:, 0] != pytest.approx(unpadded[:, 0])
