"""L-BFGS optimization for the smooth loss functions of the two text classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute an inner product. Unlike BLAS, rounding does not depend on the number of cores."""
    return np.einsum("i,i", a, b)


def minimize(
    loss_fn: LossFunction,
    initial_params: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Find the minimizing parameters with L-BFGS. ``loss_fn`` returns the loss and its gradient."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            next_loss, next_gradient = loss_fn(params + step)
            if next_loss <= loss + 1e-4 * dot(gradient, step):
                break
            step = step / 2
        else:
            return params
        if dot(grad_diff := next_gradient - gradient, step) > 0:
            history.append((step, grad_diff))
        improvement = loss - next_loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * max(1.0, abs(loss)):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    if not history:
        return gradient / max(1.0, dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= dot(step, grad_diff) / dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - dot(grad_diff, direction) / dot(step, grad_diff)
        ) * step
    return direction
