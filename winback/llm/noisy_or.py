"""Multiple-instance learning: a bag is positive if any of its instances is, and only the bags are labelled."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Bags:
    """``count`` bags of instances with sparse binary features. Instances with no active features are omitted.

    Attributes:
        bag: the bag index of each instance.
        instance, feature: parallel index arrays, with one entry per active feature of an instance.
    """

    count: int
    bag: np.ndarray
    instance: np.ndarray
    feature: np.ndarray


@dataclass(frozen=True)
class NoisyOr:
    """A noisy-OR model over bags of instances.

    An instance is positive with probability ``p = 1 - exp(-sum of its feature weights)``, and a bag with probability
    ``1 - prod(1 - p)``.

    Attributes:
        leak: the weight of an implicit extra instance in every bag, which accounts for labels no feature explains.
    """

    weights: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        bags: Bags,
        labels: np.ndarray,
        num_features: int,
        l1: float = 2.0,
        l2: float = 1.0,
    ) -> NoisyOr:
        """Maximise the concave penalised log-likelihood of the bag labels using projected Adam.

        Weights are non-negative, so padding cannot mask a positive instance. The L2 penalty spreads weight across
        correlated features so that each also contributes on its own; the L1 penalty drops incidental features.
        """
        params = np.append(np.full(num_features, 0.1), -4.0)
        moment1 = np.zeros_like(params)
        moment2 = np.zeros_like(params)
        for step in range(1, _TRAINING_STEPS + 1):
            model = cls(params[:-1], np.exp(params[-1]))
            weight_grad, leak_grad = model._gradient(bags, labels)
            # A pseudo-count of one negative bag keeps the leak small when there are no labels.
            gradient = np.append(
                weight_grad + l1 + l2 * model.weights, (leak_grad + 1) * model.leak
            )
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient**2 - moment2)
            params -= (
                _LEARNING_RATE
                * moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1.0)
            )
            params[:-1] = np.maximum(params[:-1], 0)
        return cls(params[:-1], float(np.exp(params[-1])))

    def scores(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probabilities of the bags and of the instances."""
        bag_hazards, instance_hazards = self._hazards(bags)
        return -np.expm1(-bag_hazards), -np.expm1(-instance_hazards)

    def _hazards(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return ``-log(1 - p)`` for bags and instances. On this scale, noisy-OR reduces to a sum."""
        instance_hazards = np.bincount(
            bags.instance, self.weights[bags.feature], len(bags.bag)
        )
        return (
            np.bincount(bags.bag, instance_hazards, bags.count) + self.leak,
            instance_hazards,
        )

    def _gradient(self, bags: Bags, labels: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the gradient of the negative log-likelihood with respect to the weights and the leak."""
        hazards, _ = self._hazards(bags)
        bag_grad = np.where(labels, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        return (
            np.bincount(
                bags.feature, bag_grad[bags.bag][bags.instance], len(self.weights)
            ),
            bag_grad.sum(),
        )
