"""Training utilities for small text classifiers: bounded sampling of labelled documents and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clickloom.functions.columns import aggregate, create_small_dataframe
from clickloom.llm.tables import TEXT_KEY, checkpoint_rows
from clickloom.llm.texts import Texts

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 6
_MIN_STEP_SIZE = 1e-8


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of rows and text bytes per class in a training sample."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Full texts with 0 or 1 `labels`. The `weights` restore the original class proportions and have a mean of 1."""

    texts: Texts
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> Sample:
    """Return a stratified sample of the distinct texts labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Texts are selected in hash order, so the sample does not depend on partitioning. Duplicate texts count once and
    take the highest label if their labels conflict. Other labels and null ids are ignored.
    """
    sizes = documents.selectExpr(
        "doc_id", f"{TEXT_KEY} AS text_key", "coalesce(octet_length(text), 0) AS bytes"
    )
    valid_labels = (
        labels.selectExpr("doc_id", "int(label) AS label")
        .filter("label IN (0, 1)")
        .distinct()
    )
    agg_exprs = {"label": "max(label)", "bytes": "max(bytes)"}
    population = checkpoint_rows(
        aggregate(sizes.join(valid_labels, "doc_id"), ["text_key"], agg_exprs)
    )

    sampled_rows = []
    for label, class_count in sorted(population.groupBy("label").count().collect()):
        eligible = population.filter(f"label = {label} AND bytes <= {limit.text_bytes}")
        rows = eligible.orderBy("text_key").limit(limit.rows).collect()
        within_limit = rows[
            : np.searchsorted(
                np.cumsum([row.bytes for row in rows]), limit.text_bytes, side="right"
            )
        ]
        sampled_rows += [
            (row.text_key, label, class_count / len(within_limit))
            for row in within_limit
        ]
    if not sampled_rows:
        return Sample(Texts.of([]), np.zeros(0), np.zeros(0))

    sample = broadcast(
        create_small_dataframe(
            documents.sparkSession,
            sampled_rows,
            "text_key long, label long, weight double",
        )
    )
    texts = documents.selectExpr(
        f"{TEXT_KEY} AS text_key", "binary(coalesce(text, '')) AS text"
    )
    table = texts.join(sample, "text_key").distinct().toArrow().sort_by("text_key")
    weights = table["weight"].to_numpy()
    return Sample(
        Texts.of(table["text"].combine_chunks()),
        table["label"].to_numpy(),
        weights / weights.mean(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logistic_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted cross-entropy loss and its gradient with respect to the logits."""
    return weights @ (np.logaddexp(0, logits) - targets * logits), weights * (
        sigmoid(logits) - targets
    )


def minimize(
    objective: Objective, x0: np.ndarray, max_iterations: int, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with backtracking line search. `objective` returns a value and its gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = _compute_descent_direction(gradient, history)
        step = 1.0
        while (trial := objective(x + step * direction))[0] > value + 1e-4 * step * (
            gradient @ direction
        ):
            step /= 4
            if step < _MIN_STEP_SIZE:
                return x
        delta_x = step * direction
        delta_grad = trial[1] - gradient
        improvement = value - trial[0]
        x, (value, gradient) = x + delta_x, trial
        if improvement <= tolerance * abs(value):
            break
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
    return x


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1e-12)
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append((delta_x @ direction) / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= (delta_x @ delta_grad) / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - (delta_grad @ direction) / (delta_x @ delta_grad)
        ) * delta_x
    return direction
