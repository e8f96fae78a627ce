"""Single-machine reference implementations used to verify the distributed algorithms."""

import hashlib
from decimal import Decimal, getcontext, localcontext

import numpy as np
import pandas as pd


def hash_order(row_ids, salt):
    """Return row indices sorted by a seeded hash of the row ID."""
    return np.argsort(
        [hashlib.md5(f"42:{salt}:{id_}".encode()).hexdigest() for id_ in row_ids]
    )


def train_mask(row_ids, labels):
    """Return a boolean mask of the training rows in a stratified 75/25 split."""
    n_train = len(labels) - -(-len(labels) // 4)
    quotas, remainders = np.divmod(
        np.bincount(labels, minlength=2) * n_train, len(labels)
    )
    quotas[remainders.argmax()] += n_train - quotas.sum()
    order = hash_order(row_ids, "split")
    mask = np.zeros(len(labels), bool)
    for label, quota in enumerate(quotas):
        mask[order[labels[order] == label][:quota]] = True
    return mask


def fold_positions(row_ids, labels):
    """Return each row's position in the ordering used for fold assignment."""
    order = hash_order(row_ids, "fold")
    return np.argsort(order[np.argsort(labels[order], kind="stable")])


def yeo_johnson_scores(train_values, values):
    """Fit the textbook Yeo-Johnson transform; return its exponent and the z-scores of ``values``.

    Uses high-precision decimals to avoid catastrophic cancellation.
    """

    def signed_log1p(column):
        return [
            (Decimal(abs(x)) + 1).ln().copy_sign(Decimal(x)) for x in map(float, column)
        ]

    def transform(signed_logs, exponent):
        return [
            (
                ((exponent * u).exp() - 1) / exponent
                if u >= 0
                else (((exponent - 2) * u).exp() - 1) / (exponent - 2)
            )
            for u in signed_logs
        ]

    def weighted_mean(numbers):
        return sum(int(n) * number for n, number in zip(counts, numbers)) / len(
            train_values
        )

    def moments(exponent):
        # Use enough precision to distinguish exp(exponent * u) - 1 from -1 for every value.
        getcontext().prec = 35 + int(max(abs(exponent * u) for u in train_logs)) // 2
        transformed = transform(train_logs, exponent)
        mean = weighted_mean(transformed)
        return mean, weighted_mean((y - mean) ** 2 for y in transformed)

    def cost(exponent):
        return moments(exponent)[1].ln() / 2 - exponent * weighted_mean(train_logs)

    with localcontext(prec=35):
        unique, counts = np.unique(train_values, return_counts=True)
        train_logs = signed_log1p(unique)
        low, mid, high = Decimal("-0.77"), Decimal("0.9"), Decimal("3.1")
        while cost(low) < cost(mid):
            low, mid, high = 2 * low, low, mid
        while cost(high) < cost(mid):
            low, mid, high = mid, high, 2 * high
        best_cost = cost(mid)
        while high - low > Decimal("1e-8") * max(1, abs(mid)):
            far_bound = high if high - mid > mid - low else low
            trial = mid + (far_bound - mid) * Decimal("0.382")
            if (trial_cost := cost(trial)) < best_cost:
                mid, trial, best_cost = trial, mid, trial_cost
            low, high = (trial, high) if trial < mid else (low, trial)
        mean, variance = moments(mid)
        unique, inverse = np.unique(values, return_inverse=True)
        scores = [
            float((y - mean) / variance.sqrt())
            for y in transform(signed_log1p(unique), mid)
        ]
    return float(mid), np.array(scores)[inverse]


def sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features, targets, c):
    """Fit L2 logistic regression with damped Newton steps; return the weights and intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], 1 / c), 0)
    weights = np.zeros(len(penalty))
    for iteration in range(80):
        p = sigmoid(design @ weights)
        hessian = design.T * (p * (1 - p)) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (p - targets) + penalty * weights)
        weights -= step * (0.5 if iteration < 3 else 1)
        if np.abs(step).max() < 1e-12:
            break
    return weights[:-1], weights[-1]


def fit_lda(features, labels):
    """Fit linear discriminant analysis; return the weights and intercept."""
    means = np.array([features[labels == label].mean(axis=0) for label in (0, 1)])
    residuals = features - means[labels]
    pooled_cov = residuals.T @ residuals / (len(features) - 2)
    weights = np.linalg.pinv(pooled_cov, rcond=1e-12) @ (means[1] - means[0])
    return (
        weights,
        np.log(labels.mean() / (1 - labels.mean())) - weights @ means.sum(axis=0) / 2,
    )


def fit_platt(margins, labels):
    """Fit Platt scaling on smoothed labels; return the slope, intercept and mean log loss."""
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    centre = np.median(margins)
    scale = np.ptp(margins)
    scaled_margins = (margins - centre) / scale
    (slope,), intercept = fit_logistic(scaled_margins[:, None], targets, np.inf)
    logits = slope * scaled_margins + intercept
    loss = np.mean(np.logaddexp(0, logits) - targets * logits)
    return slope / scale, intercept - slope * (centre / scale), loss


def nearest(queries, points, ids, k, metric):
    """Return indices and distances of each query's k nearest neighbours, breaking ties by ID."""
    id_order = np.argsort(ids)
    points = np.ascontiguousarray(points[id_order])
    indices, distances = [], []
    for query in queries:
        dist = np.linalg.norm(
            points - query, ord={"euclidean": 2, "manhattan": 1}[metric], axis=1
        )
        candidates = np.flatnonzero(
            dist <= np.partition(dist, min(k, len(dist)) - 1)[:k].max()
        )
        top_k = candidates[np.argsort(dist[candidates], kind="stable")[:k]]
        indices.append(id_order[top_k])
        distances.append(dist[top_k])
    return np.array(indices), np.array(distances)


def knn_vote(labels, distances, weighting):
    """Return the weighted fraction of class 1 among each query's neighbours."""
    weights = np.ones_like(distances)
    if weighting == "distance":
        is_zero = distances == 0
        weights = np.where(
            is_zero.any(axis=1, keepdims=True), is_zero, 1 / (distances + is_zero)
        )
    return (weights * labels).sum(axis=1) / weights.sum(axis=1)


def exact_svm_margins(points, labels, queries, c, gamma):
    """Fit an exact RBF-kernel SVM by sequential minimal optimisation; return the query margins."""

    def rbf_kernel(x):
        sq_dists = (
            (x**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * x @ points.T
        )
        return np.exp(-gamma * sq_dists)

    gram, signs = rbf_kernel(points), 2.0 * labels - 1
    weights = np.zeros(len(points))
    errors = signs.copy()
    while True:
        max_incr = np.maximum(c * signs, 0) - weights
        max_decr = weights - np.minimum(c * signs, 0)
        i = np.where(max_incr > 1e-12, errors, -np.inf).argmax()
        violations = np.where(max_decr > 1e-12, errors[i] - errors, 0).clip(0)
        if violations.max() < 1e-2:
            return rbf_kernel(queries) @ weights + errors[i]
        curvatures = np.maximum(2 - 2 * gram[i], 1e-12)
        j = (violations**2 / curvatures).argmax()
        step = min(violations[j] / curvatures[j], max_incr[i], max_decr[j])
        weights[[i, j]] += step, -step
        errors -= step * (gram[i] - gram[j])


def auc(labels, scores):
    """Compute the area under the ROC curve from mid-ranks."""
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = labels.sum()
    return (
        (ranks[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def confusion_counts(labels, predictions):
    """Return the confusion matrix counts as [TP, FP, TN, FN]."""
    cells = ((1, 1), (0, 1), (0, 0), (1, 0))
    return [
        int(((labels == label) & (predictions == pred)).sum()) for label, pred in cells
    ]
