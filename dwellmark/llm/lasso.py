"""Lasso logistic regression on a bounded sample, using accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009)."""

import numpy as np

_MAX_ITERATIONS = 5000
# The solver has converged when every coefficient satisfies its optimality condition within this tolerance.
_TOLERANCE = 1e-5


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the standardized weights' L1 norm.

    ``counts`` gives the number of examples each row represents. Both classes must be present. Constant features get weight 0.
    """
    sample_weights = counts / counts.sum()
    means = counts @ features / counts.sum()
    stddevs = np.sqrt(sample_weights @ (features - means) ** 2)
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    design = np.column_stack([np.ones(len(labels)), (features - means) * scales])
    # The second derivative of the log loss is at most 1/4, so this step size never overshoots.
    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)
    coefs = np.zeros(design.shape[1])
    lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        residuals = (1 + np.tanh(design @ lookahead / 2)) / 2 - labels
        updated = lookahead - step_size * (sample_weights * residuals) @ design
        prev_coefs = coefs
        coefs = updated - updated.clip(-shrinkage, shrinkage)
        if np.abs(coefs - lookahead).max() <= step_size * _TOLERANCE:
            break
        # Adaptive restart: reset the momentum whenever it opposes the descent direction.
        momentum_steps = (
            0 if (lookahead - coefs) @ (coefs - prev_coefs) > 0 else momentum_steps + 1
        )
        lookahead = coefs + momentum_steps / (momentum_steps + 3) * (coefs - prev_coefs)
    weights = coefs[1:] * scales
    return float(coefs[0] - weights @ means), weights
