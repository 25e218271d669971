"""Brute-force references for logic that SQL cannot express. Ratings are (user, item, rating, ...) tuples."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

USER, ITEM = 0, 1


def group_ratings(ratings, side):
    groups = defaultdict(list)
    for rating in ratings:
        groups[rating[side]].append(rating)
    return dict(groups)


def solve_side(ratings, side, fixed_factors, reg_param=0.1):
    """Solve the ridge regression for each user or item as an augmented least-squares problem."""
    factors = {}
    for entity_id, rows in group_ratings(
        [row for row in ratings if row[1 - side] in fixed_factors], side
    ).items():
        design = np.array([fixed_factors[row[1 - side]] for row in rows])
        penalty = np.sqrt(reg_param * len(rows)) * np.eye(design.shape[1])
        targets = [row[2] for row in rows] + [0.0] * len(penalty)
        factors[entity_id] = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
    return factors


def run_als(ratings, items, n_iterations, reg_param=0.1):
    """Return user and item factors after ``n_iterations`` ALS iterations, each solving users and then items."""
    for _ in range(n_iterations):
        users = solve_side(ratings, USER, items, reg_param)
        items = solve_side(ratings, ITEM, users, reg_param)
    return users, items


def warm_start(ratings, items, n_iterations):
    return run_als([row for row in ratings if row[ITEM] in items], items, n_iterations)


def fit(ratings, initial_factors, params):
    """Train from the initial item factors and return user and item factors, solving users last."""
    initial_factors = {
        item: vector[: params.rank] for item, vector in initial_factors.items()
    }
    _, items = run_als(ratings, initial_factors, params.max_iter, params.reg_param)
    return solve_side(ratings, USER, items, params.reg_param), items


def errors(ratings, users, items):
    return np.array(
        [
            users[u] @ items[i] - rating
            for u, i, rating, *_ in ratings
            if u in users and i in items
        ]
    )


def rmse(values):
    return float(np.sqrt(np.mean(np.square(values))))


def compute_held_out_metrics(train, held_out, users, items):
    """Return the count of scorable held-out ratings, and the model and training-mean baseline RMSEs on them."""
    scorable = [row for row in held_out if row[USER] in users and row[ITEM] in items]
    train_mean = np.mean([row[2] for row in train])
    return (
        len(scorable),
        rmse(errors(scorable, users, items)),
        rmse([row[2] - train_mean for row in scorable]),
    )


def lists(users, items, ratings, catalog, k):
    """Return each user's top k unseen catalog items, comparing scores rounded to 9 decimal places."""
    seen = {row[:2] for row in ratings}
    rows = []
    for user, vector in users.items():
        scores = {
            i: float(vector @ items[i])
            for i in items
            if i in catalog and (user, i) not in seen
        }
        top_k = sorted(scores, key=lambda item: (-np.rint(scores[item] * 1e9), item))[
            :k
        ]
        rows += [
            {"user_id": user, "rec_rank": n, "item_id": i, "score": scores[i]}
            for n, i in enumerate(top_k, 1)
        ]
    schema = {
        "user_id": pa.int64(),
        "rec_rank": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
    return pa.Table.from_pylist(rows, pa.schema(schema))


def find_connected_components(ratings):
    """Return sorted (min item ID, n_users, n_items, n_ratings) per component, using depth-first search."""
    adjacency = (group_ratings(ratings, USER), group_ratings(ratings, ITEM))
    unvisited_items = {row[ITEM] for row in ratings}
    components = []
    while unvisited_items:
        visited, stack = set(), [(ITEM, min(unvisited_items))]
        while stack:
            side, node = stack.pop()
            if (side, node) not in visited:
                visited.add((side, node))
                stack += [(1 - side, row[1 - side]) for row in adjacency[side][node]]
        items = {node for side, node in visited if side == ITEM}
        components.append(
            (
                min(items),
                len(visited) - len(items),
                len(items),
                sum(len(adjacency[ITEM][i]) for i in items),
            )
        )
        unvisited_items -= items
    return sorted(components)
