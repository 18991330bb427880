"""The Adam optimizer (Kingma and Ba, 2015)."""

import numpy as np


class Adam:
    """Adam optimizer that updates the `weights` array in place."""

    def __init__(
        self, weights: np.ndarray, rate: float, betas: tuple[float, float] = (0.9, 0.99)
    ):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self._decay = betas
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step using `gradient`."""
        beta1, beta2 = self._decay
        self.steps += 1
        # The offset stops the moments of zero-gradient weights from decaying into slow subnormals.
        gradient = gradient + 1e-15
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient * gradient - self._square)
        bias_correction = (1 - beta2**self.steps) ** 0.5 / (1 - beta1**self.steps)
        self.weights -= (
            self.rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-8)
        )
