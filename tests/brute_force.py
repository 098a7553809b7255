"""Brute-force reference implementations of the algorithms, written directly from their definitions."""

import csv
import io
import json
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd

from tests.support import read_pandas, read_rows


def finite_points(data_dir):
    points = read_pandas(data_dir, "points")
    return points[np.isfinite(points.x) & np.isfinite(points.y)].sort_values(
        "point_id", ignore_index=True
    )


def distances(a, b):
    with np.errstate(over="ignore"):
        return np.sqrt(sum(np.square(p[:, None] - q) for p, q in zip(a.T, b.T)))


def dbscan(positions, params):
    """Return the neighbour count, role and cluster label of each point, given points in id order."""
    distance_matrix = distances(positions, positions)
    is_neighbour = (
        distance_matrix <= params.eps
        if params.inclusive
        else distance_matrix < params.eps
    )
    is_core = is_neighbour.sum(axis=1) >= params.min_points
    labels = np.full(len(positions), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] == -1:
            cluster_id = max(labels.max(), 0) + 1
            frontier = [start]
            while len(frontier):
                reached = is_neighbour[frontier].any(axis=0) & (labels == -1)
                labels[reached] = cluster_id
                frontier = np.flatnonzero(reached & is_core)
    return (
        is_neighbour.sum(axis=1),
        np.where(is_core, "core", np.where(labels > 0, "border", "noise")),
        labels,
    )


def lloyd_kmeans(vectors, centres, max_steps):
    """Run Lloyd's algorithm and return the final labels and centres."""
    centres = np.array(centres, float)
    previous_labels = None
    for _ in range(max_steps):
        labels = distances(vectors, centres).argmin(axis=1)
        if np.array_equal(labels, previous_labels):
            break
        for cluster_id in set(labels):
            centres[cluster_id] = vectors[labels == cluster_id].mean(axis=0)
        previous_labels = labels
    return distances(vectors, centres).argmin(axis=1), centres


def sse(positions):
    return np.square(positions - positions.mean(axis=0)).sum()


def linkage_cost(a, b, linkage):
    if linkage == "merged_sse":
        return sse(np.vstack([a, b]) - a[0])
    if linkage == "ward":
        return (
            len(a)
            * len(b)
            / (len(a) + len(b))
            * np.square((a - a[0]).mean(axis=0) - (b - a[0]).mean(axis=0)).sum()
        )
    return {"single": np.min, "complete": np.max, "average": np.mean}[linkage](
        distances(a, b)
    )


def lattice_cost(a, b, linkage):
    """Return the linkage cost for integer coordinates, as a fraction or rounded so that ties compare equal."""

    def exact_sse(points):
        int_points = points.astype(int)
        return int(np.square(int_points).sum()) - Fraction(
            int(np.square(int_points.sum(axis=0)).sum()), len(int_points)
        )

    if linkage in ("merged_sse", "ward"):
        return exact_sse(np.vstack([a, b])) - (
            exact_sse(a) + exact_sse(b) if linkage == "ward" else 0
        )
    return round(linkage_cost(a, b, linkage), 10)


def agglomerative_clustering(positions, k, linkage, cost_fn=linkage_cost):
    """Return zero-based labels ordered by first member, and the merges as (cluster id, cluster id, size, cost)."""
    members = {i: [i] for i in range(len(positions))}
    merges = []
    costs = {
        (a, b): cost_fn(positions[[a]], positions[[b]], linkage)
        for a, b in combinations(members, 2)
    }
    while len(members) > k:
        cost, (a, b) = min((cost, pair) for pair, cost in costs.items())
        members[a] += members.pop(b)
        merges.append((a, b, len(members[a]), float(cost)))
        costs = {
            (p, q): (
                cost_fn(positions[members[p]], positions[members[q]], linkage)
                if a in (p, q)
                else cost
            )
            for (p, q), cost in costs.items()
            if b not in (p, q)
        }
    labels = np.empty(len(positions), int)
    for label, cluster_id in enumerate(sorted(members)):
        labels[members[cluster_id]] = label
    return labels, merges


def kruskal_single_linkage(positions, k):
    """Run single linkage over all pairs sorted by distance, then ids. Return zero-based labels ordered by first member."""
    src, dst = np.triu_indices(len(positions), 1)
    cluster_ids = np.arange(len(positions))
    n_clusters = len(positions)
    for edge in np.argsort(distances(positions, positions)[src, dst], kind="stable"):
        if n_clusters == k:
            break
        a, b = sorted((cluster_ids[src[edge]], cluster_ids[dst[edge]]))
        if a != b:
            cluster_ids[cluster_ids == b], n_clusters = a, n_clusters - 1
    return np.unique_inverse(cluster_ids)[1]


def weighted_log_densities(vectors, weights, means, covariances):
    columns = []
    for weight, mean, covariance in zip(weights, means, covariances):
        deviations = vectors - mean
        squared_mahalanobis = (
            deviations * np.linalg.solve(covariance, deviations.T).T
        ).sum(axis=1)
        columns.append(
            np.log(weight)
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + squared_mahalanobis) / 2
        )
    return np.column_stack(columns)


def moments(vectors, responsibilities):
    """Return the weights, means and regularised covariances, given a column of responsibilities per component."""
    ridge = 1e-6 * np.eye(vectors.shape[1])
    means = [
        np.average(vectors, axis=0, weights=column) for column in responsibilities.T
    ]
    covariances = [
        np.cov(vectors.T, aweights=column, bias=True) + ridge
        for column in responsibilities.T
    ]
    return responsibilities.mean(axis=0), np.array(means), np.array(covariances)


def expectation_maximisation(vectors, model, tolerance, compare_to_initial):
    """Fit a Gaussian mixture with EM and return the final model, iteration count and log-likelihood."""
    log_densities = weighted_log_densities(vectors, *model)
    previous_log_likelihood = (
        np.logaddexp.reduce(log_densities, axis=1).sum()
        if compare_to_initial
        else -np.inf
    )
    for step in range(1, 101):
        model = moments(
            vectors,
            np.exp(
                log_densities
                - np.logaddexp.reduce(log_densities, axis=1, keepdims=True)
            ),
        )
        log_densities = weighted_log_densities(vectors, *model)
        log_likelihood = np.logaddexp.reduce(log_densities, axis=1).sum()
        if abs(log_likelihood - previous_log_likelihood) < tolerance:
            break
        previous_log_likelihood = log_likelihood
    return model, step, log_likelihood


def add_intercept_column(matrix):
    return np.column_stack([matrix, np.ones(len(matrix))])


def logistic_probabilities(x_train, y_train, x_test, c=1.0):
    """Fit L2-regularised logistic regression with Newton's method and return the probabilities for ``x_test``."""
    design_matrix = add_intercept_column(x_train)
    ridge = np.append(np.ones(x_train.shape[1]), 0)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = c * (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + np.diag(ridge)
        step = np.linalg.solve(
            hessian, c * design_matrix.T @ (probabilities - y_train) + ridge * weights
        )
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return 1 / (1 + np.exp(-add_intercept_column(x_test) @ weights))


def load_census_matrix(data_dir):
    """Return the valid census rows in id order with a label column, and their feature matrix."""
    numeric_cols = [
        "age",
        "fnlwgt",
        "education_num",
        "capital_gain",
        "capital_loss",
        "hours_per_week",
    ]
    census = (
        read_pandas(data_dir, "census")
        .dropna(subset=numeric_cols)
        .query("origin in ('train', 'test')")
    )
    census = census.sort_values("row_id", ignore_index=True)
    categoricals = census.drop(
        columns=["row_id", "origin", "income", *numeric_cols]
    ).apply(lambda column: column.str.strip(" "))
    label = census.income.str.strip(" ").isin([">50K", ">50K."])
    return census.assign(label=label), pd.concat(
        [census[numeric_cols], pd.get_dummies(categoricals)], axis=1
    ).astype(float)


def load_rating_matrix(data_dir):
    """Return the valid ratings in id order with a split column, and their features encoded with the training categories."""
    ratings = (
        read_pandas(data_dir, "ratings")
        .dropna()
        .query("1 <= rating <= 5 and origin in ('train', 'test')")
    )
    ratings = ratings.sort_values(
        ["origin", "rated_at", "rating_id"], ascending=[False, True, True]
    )
    is_train = np.arange(len(ratings)) < (ratings.origin == "train").sum() * 4 // 5
    ratings["split"] = np.where(
        is_train, "train", ratings.origin.replace("train", "val")
    )
    viewers = read_pandas(data_dir, "viewers")
    viewers["age"] = (viewers.age - viewers.age.mean()) / viewers.age.std(ddof=0)
    ratings = ratings.merge(viewers, how="left").sort_values(
        "rating_id", ignore_index=True
    )

    genre_flags = {
        row[0]: ([flag or 0 for flag in row[-1] or []] + [0] * 19)[:19]
        for row in read_rows(data_dir, "movies")
    }
    feature_blocks = [
        ratings.age.fillna(0),
        np.array(
            [genre_flags.get(movie_id, [0] * 19) for movie_id in ratings.movie_id]
        ),
    ]
    for column in ("user_id", "movie_id", "gender", "occupation"):
        feature_blocks.append(
            ratings[column].to_numpy()[:, None]
            == ratings[column][ratings.split == "train"].dropna().unique()
        )
    return ratings, np.column_stack(feature_blocks).astype(float)


def load_embedding_matrix(data_dir):
    """Return the records with a valid embedding in id order, and their embedding matrix."""
    valid_records, vectors = [], []
    for record_id, _, taxon, cohort, layers in sorted(
        read_rows(data_dir, "protein_embeddings")
    ):
        vector = np.array(dict(layers or []).get("6") or [], float)
        if len(vector) == 64 and np.isfinite(vector).all():
            valid_records.append(
                (record_id, taxon, {"low": 0, "med": 1}.get(cohort, -1))
            )
            vectors.append(vector)
    return pd.DataFrame(
        valid_records, columns=["record_id", "taxonomy_id", "label"]
    ), np.array(vectors)


def compute_saved_network_logits(data_dir):
    """Return the records with a valid embedding, and their logits from the saved network."""
    (content,) = (
        content
        for path, _, content in read_rows(data_dir, "landed_files")
        if path == "models/network.json"
    )
    records, activations = load_embedding_matrix(data_dir)
    for layer in json.loads(content)["layers"]:
        logits = activations @ np.array(layer["weights"]).T + layer["bias"]
        activations = np.maximum(logits, 0)
    return records, logits


def read_csv_files(data_dir, suffix):
    """Yield the path, header and records of each landed CSV file."""
    for path, _, content in read_rows(data_dir, "landed_files"):
        if path.endswith(suffix):
            reader = csv.reader(
                io.StringIO(content.decode(errors="replace"), newline="")
            )
            header, *records = [
                fields
                for fields in reader
                if len(fields) > 1 or "".join(fields).strip(" \t")
            ] or [[]]
            yield path, header, records


def number(text):
    """Parse a finite decimal number, returning None if the text is not one."""
    match = re.fullmatch(r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", text, re.ASCII)
    return float(text) if match and np.isfinite(float(text)) else None


def support_vector_scores(x_train, y_train, x_test, c):
    """Solve the squared-hinge SVM dual exactly with an active-set method and return the scores for ``x_test``."""
    centre = x_train.mean(axis=0)
    signs = 2.0 * y_train - 1
    signed_features = (x_train - centre) * signs[:, None]
    kernel = signed_features @ signed_features.T + np.eye(len(x_train)) / (2 * c)
    alphas = np.zeros(len(x_train))
    is_free = np.isin(np.arange(len(x_train)), [signs.argmin(), signs.argmax()])
    while True:
        kkt_matrix = np.block(
            [
                [kernel[np.ix_(is_free, is_free)], signs[is_free, None]],
                [signs[is_free], 0],
            ]
        )
        *target_alphas, intercept = np.linalg.solve(
            kkt_matrix, np.append(np.ones(is_free.sum()), 0)
        )
        direction = target_alphas - alphas[is_free]
        step_limits = np.where(
            np.less(target_alphas, 0), alphas[is_free], np.inf
        ) / np.maximum(-direction, 1e-300)
        alphas[is_free] += min(1, step_limits.min()) * direction
        violations = np.where(is_free, 0, 1 - kernel @ alphas - signs * intercept)
        if step_limits.min() < 1:
            is_free[np.flatnonzero(is_free)[step_limits.argmin()]] = False
        elif violations.max() > 1e-9:
            is_free[violations.argmax()] = True
        else:
            return (x_test - centre) @ (alphas @ signed_features) + intercept


def ward_merges(vectors):
    """Return all merges as (cluster id, cluster id, size, cost), using Lance-Williams updates on the full cost matrix."""
    costs = np.array(
        [np.square(vectors - vector).sum(axis=1) / 2 for vector in vectors]
    )
    np.fill_diagonal(costs, np.inf)
    sizes = np.ones(len(vectors))
    min_costs = costs.min(axis=1)
    merges = []
    for _ in range(len(vectors) - 1):
        b = costs[a := min_costs.argmin()].argmin()
        merges.append((a, b, sizes[a] + sizes[b], costs[a, b]))
        is_stale = ((costs[a] == min_costs) | (costs[b] == min_costs)) & (
            min_costs < np.inf
        )
        weighted_costs = (
            (sizes + sizes[a]) * costs[a]
            + (sizes + sizes[b]) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = weighted_costs / (sizes + sizes[a] + sizes[b])
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
        min_costs[is_stale] = costs[is_stale].min(axis=1)
    return merges


def parse_fasta_records(text):
    """Return the line number, header and sequence of each FASTA record."""
    records = []
    for line_no, line in enumerate(text.split("\n"), 1):
        if (line := line.strip(" \t\x0b\f\r")).startswith(">"):
            records.append([line_no, line[1:], ""])
        elif records:
            records[-1][2] += line
    return records
