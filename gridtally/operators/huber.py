"""Per-group robust linear regression that finds the exact minimum of the Huber loss.

Each iteration evaluates damped candidate steps ranging from an iteratively reweighted least
squares (IRLS) step, which always descends, to a Newton step, which converges once the outlier set
is correct. An iteration only needs sums over the points, so a group can be split into chunks of
bounded size. A single-chunk group converges within its task; larger groups take one Spark pass
per iteration.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from gridtally.operators.reshape import union_all
from gridtally.operators.skew import join_lookup
from gridtally.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_POINTS = 100_000

# Weight of the outlier term in each candidate step's Hessian: 1 is IRLS, 0 would be Newton.
_DAMPINGS = (1.0, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-4, 1e-6, 1e-10)
_CANDIDATES = len(_DAMPINGS) + 1


def fit_huber(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    delta: float,
    spread_by: str,
    chunk_size: int = CHUNK_POINTS,
) -> DataFrame:
    """Fit each group and return its `points` count, minimum `loss`, `intercept` and `slopes`.

    The loss is quadratic for residuals up to `delta` and linear beyond. `varies` is true if any
    feature is non-constant. `df` is read twice. `spread_by` is a column that distinguishes rows
    within a group and is hashed to assign them to chunks.
    """
    keys = list(keys)
    group_stats_df = df.groupBy(*keys).agg(
        count("*").alias("points"),
        ceil(count("*") / chunk_size).alias("chunks"),
        array(*[(F.min(name) + F.max(name)) / 2 for name in features]).alias("centre"),
        array_max(array(*[F.min(name) < F.max(name) for name in features])).alias(
            "varies"
        ),
    )
    point = array(*[col(name).cast("double") for name in (*features, target)])
    chunks_df = checkpoint(
        join_lookup(df, group_stats_df, keys, spread_by)
        .groupBy(
            *group_stats_df.columns, pmod(xxhash64(spread_by), "chunks").alias("chunk")
        )
        .agg(flatten(collect_list(point)).alias("cells"))
        .drop("chunk")
    )

    def evaluate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [_evaluate_chunk(chunk, delta) for chunk in batch.itertuples()]
            yield batch.drop(columns="cells").assign(
                candidates=[candidates.ravel() for candidates, _ in results],
                sums=[sums.ravel() for _, sums in results],
            )

    def update_group_state(group_pdf: pd.DataFrame) -> pd.DataFrame:
        candidates = group_pdf["candidates"].iloc[0].reshape(_CANDIDATES, -1)
        candidates, loss, converged = _optimizer_step(
            candidates, sum(group_pdf["sums"]).reshape(_CANDIDATES, -1)
        )
        state_pdf = group_pdf.iloc[:1].drop(columns="sums")
        return state_pdf.assign(
            candidates=[candidates.ravel()], loss=loss, done=converged
        )

    base_schema = f"{group_stats_df.schema.toDDL()}, candidates array<double>"
    initial_candidates = array_repeat(lit(0.0), _CANDIDATES * (len(features) + 1))
    pending_df = chunks_df.withColumn("candidates", initial_candidates)
    converged_dfs = []
    while True:
        states_df = checkpoint(
            pending_df.mapInPandas(
                evaluate_batches, f"{base_schema}, sums array<double>"
            )
            .groupBy(*keys)
            .applyInPandas(
                update_group_state, f"{base_schema}, loss double, done boolean"
            )
        )
        converged_dfs.append(states_df.where("done"))
        unconverged_df = states_df.where(~col("done")).select(*keys, "candidates")
        if unconverged_df.isEmpty():
            break
        pending_df = chunks_df.join(unconverged_df, keys)

    slopes = F.slice("candidates", 2, len(features))
    intercept = col("candidates")[0] - dot(slopes, col("centre"))
    return union_all(converged_dfs).select(
        *keys,
        "points",
        "varies",
        "loss",
        intercept.alias("intercept"),
        slopes.alias("slopes"),
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two array columns."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _evaluate_chunk(chunk, delta: float) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's candidates and loss terms, first solving single-chunk groups locally."""
    points = chunk.cells.reshape(-1, len(chunk.centre) + 1)
    design_matrix = np.c_[np.ones(len(points)), points[:, :-1] - chunk.centre]
    target = points[:, -1]
    candidates = chunk.candidates.reshape(_CANDIDATES, -1)
    while True:
        loss_terms = np.array(
            [
                _compute_loss_terms(
                    design_matrix, target - design_matrix @ coefs, delta
                )
                for coefs in candidates
            ]
        )
        if chunk.chunks > 1:
            return candidates, loss_terms
        next_candidates, _, converged = _optimizer_step(candidates, loss_terms)
        if converged:
            return candidates, loss_terms
        candidates = next_candidates


def _compute_loss_terms(
    design_matrix: np.ndarray, residuals: np.ndarray, delta: float
) -> np.ndarray:
    """Concatenate the loss, negative gradient, inlier Hessian and reweighted outlier Hessian."""
    clipped_residuals = residuals.clip(-delta, delta)
    is_inlier = np.abs(residuals) <= delta
    outliers = design_matrix[~is_inlier]
    return np.concatenate(
        [
            [np.sum(clipped_residuals * (residuals - clipped_residuals / 2))],
            clipped_residuals @ design_matrix,
            (design_matrix[is_inlier].T @ design_matrix[is_inlier]).ravel(),
            ((outliers.T * (delta / np.abs(residuals[~is_inlier]))) @ outliers).ravel(),
        ]
    )


def _optimizer_step(
    candidates: np.ndarray, loss_terms: np.ndarray
) -> tuple[np.ndarray, float, bool]:
    """Return the next candidates (current best first), the best loss and a convergence flag."""
    num_coefs = candidates.shape[1]
    best_index = loss_terms[:, 0].argmin()
    loss = loss_terms[best_index, 0]
    neg_gradient = loss_terms[best_index, 1 : num_coefs + 1]
    inlier_hessian, outlier_hessian = loss_terms[best_index, num_coefs + 1 :].reshape(
        2, num_coefs, num_coefs
    )
    scale = np.sqrt(np.diag(inlier_hessian + outlier_hessian))
    scale[scale == 0] = 1
    hessians = [
        (inlier_hessian + damping * outlier_hessian) / np.outer(scale, scale)
        for damping in _DAMPINGS
    ]
    steps = np.linalg.pinv(hessians, rcond=1e-13) @ (neg_gradient / scale) / scale
    next_candidates = candidates[best_index] + np.vstack([np.zeros(num_coefs), steps])
    stalled = loss_terms[0, 0] - loss <= 1e-14 * loss + 1e-18
    is_first_step = not candidates.any() and next_candidates.any()
    return next_candidates, loss, bool(stalled and not is_first_step)
