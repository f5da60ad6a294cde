"""Top-k maximum inner product search within one tile of users and movies."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BEST = pa.schema(
    {
        "user_id": pa.int64(),
        "place": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
)
USERS_AT_ONCE = 2_048
ITEMS_AT_ONCE = 256
# Safety factor that keeps rounding error in a vector norm from ending the search too early.
LENGTH_SLACK = 1 + 1e-9


def recommend_unseen(users: pa.Table, items: pa.Table, n_places: int) -> pa.Table:
    """Return each user's top ``n_places`` movies, excluding those in their ``seen`` list."""
    if not len(users) or not len(items):
        return BEST.empty_table()
    item_factors = _to_factor_matrix(items)
    norm_order = np.argsort(-np.linalg.norm(item_factors, axis=1))
    item_ids, item_factors = (
        items["item_id"].to_numpy()[norm_order],
        item_factors[norm_order],
    )
    return pa.concat_tables(
        _search_top_k(
            users.slice(start, USERS_AT_ONCE), item_ids, item_factors, n_places
        )
        for start in range(0, len(users), USERS_AT_ONCE)
    )


def _search_top_k(
    users: pa.Table, item_ids: np.ndarray, item_factors: np.ndarray, n_places: int
) -> pa.Table:
    """Find each user's top-k movies by scanning them in descending order of vector norm.

    A score is bounded by the product of the two norms, so a user's search stops once that bound
    falls below their k-th best score (Teflioudi, Gemulla and Mykytiuk, 2015).
    """
    user_factors = _to_factor_matrix(users)
    user_norm_bounds = np.linalg.norm(user_factors, axis=1) * LENGTH_SLACK
    seen_user_idx = np.repeat(
        np.arange(len(user_factors)), pc.list_value_length(users["seen"]).fill_null(0)
    )
    seen_item_idx = (
        pc.index_in(pc.list_flatten(users["seen"]), pa.array(item_ids))
        .fill_null(-1)
        .to_numpy()
    )
    top_scores = np.full((len(user_factors), n_places), np.finfo(float).min)
    candidates = []
    for start in range(0, len(item_factors), ITEMS_AT_ONCE):
        is_active = (
            user_norm_bounds * np.linalg.norm(item_factors[start]) >= top_scores[:, 0]
        )
        if not is_active.any():
            break
        scores = user_factors[is_active] @ item_factors[start : start + ITEMS_AT_ONCE].T
        seen_mask = (
            is_active[seen_user_idx]
            & (seen_item_idx >= start)
            & (seen_item_idx < start + ITEMS_AT_ONCE)
        )
        scores[
            np.cumsum(is_active)[seen_user_idx[seen_mask]] - 1,
            seen_item_idx[seen_mask] - start,
        ] = -np.inf
        merged_scores = np.hstack([top_scores[is_active], scores])
        top_scores[is_active] = np.partition(merged_scores, -n_places)[:, -n_places:]
        row, column = np.nonzero(scores >= top_scores[is_active, :1])
        candidates.append(
            (
                np.flatnonzero(is_active)[row],
                item_ids[start + column],
                scores[row, column],
            )
        )

    user_idx, item_id, score = map(np.concatenate, zip(*candidates))
    order = np.lexsort((item_id, -score, user_idx))
    rank = np.arange(len(order)) - np.searchsorted(user_idx[order], user_idx[order]) + 1
    top_idx = order[rank <= n_places]
    user_ids = users["user_id"].to_numpy()[user_idx[top_idx]]
    return pa.table(
        [user_ids, rank[rank <= n_places], item_id[top_idx], score[top_idx]],
        schema=BEST,
    )


def _to_factor_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["factors"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
