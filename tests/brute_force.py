"""Reference implementation of the hybrid recommender using a dense matrix and exact SVD. Slow but easy to verify."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from slatemill.queries.inputs_sql import landed_before, build_statement
from tests.support import run_sql


class DenseReferenceModel:
    def __init__(self, folder: str, as_of: str | None = None, n_factors: int = 64):
        self.folder = folder
        self._steps = {"flagged": landed_before(as_of)} if as_of else {}
        self.entries = self.select(
            "SELECT user_id, item_id, rating, event_ts, confidence FROM weighted"
        )
        self.users = {
            row["user_id"]: row
            for row in self.select("FROM trained_users ORDER BY user_id")
        }
        self.items = {
            row["item_id"]: row for row in self.select("FROM popular ORDER BY item_id")
        }
        self.row = {user: index for index, user in enumerate(self.users)}
        self.column = {item: index for index, item in enumerate(self.items)}

        self.matrix = np.zeros((len(self.users), len(self.items)))
        self.seen = defaultdict(set)
        self.truth = defaultdict(set)
        for entry in self.entries:
            self.matrix[self.row[entry["user_id"]], self.column[entry["item_id"]]] = (
                entry["confidence"]
            )
            self.seen[entry["user_id"]].add(entry["item_id"])
        for pair in self.select("FROM truth"):
            self.truth[pair["user_id"]].add(pair["item_id"])

        self.k = min(n_factors, min(self.matrix.shape) - 1)
        _, values, vectors = np.linalg.svd(self.matrix, full_matrices=False)
        self.singular_values, self.factors = values[: self.k], vectors[: self.k].T
        self.popularity = np.array([item["popularity"] for item in self.items.values()])
        self.categories = np.array([item["category"] for item in self.items.values()])

    def select(self, sql: str) -> list[dict]:
        return run_sql(build_statement(sql, **self._steps), self.folder).to_pylist()

    def adopt_factors(self, factors: Mapping[int, Sequence[float]]) -> None:
        """Replace the item factors with a fitted model's, so its slates can be compared row by row."""
        self.factors = np.array([factors[item] for item in self.items])

    def captured_share(self, factors: np.ndarray) -> float:
        return ((self.matrix @ factors) ** 2).sum() / (self.singular_values**2).sum()

    def scores(self, user: int, cold_start_min: int = 3) -> np.ndarray:
        if user not in self.users:
            return self.popularity
        if len(self.seen[user]) < cold_start_min:
            return 0.5 * self.popularity + 0.5 * (
                self.categories == self.users[user]["preferred_category"]
            )
        return self.factors @ (self.matrix[self.row[user]] @ self.factors)

    def best(
        self, scores: np.ndarray, n: int, excluded: Iterable[int] = ()
    ) -> list[int]:
        excluded, ids = set(excluded), list(self.items)
        order = np.argsort(-scores, kind="stable")[: n + len(excluded)]
        return [ids[column] for column in order if ids[column] not in excluded][:n]

    def slates(self, n: int, cold_start_min: int = 3) -> dict[int, list[int]]:
        return {
            user: self.best(self.scores(user, cold_start_min), n, self.seen[user])
            for user in self.users
        }

    def assert_is_best(
        self,
        slate: Sequence[dict],
        scores: np.ndarray,
        n: int,
        excluded: Iterable[int] = (),
    ) -> None:
        """Assert that ``slate`` ranks and scores the top ``n`` eligible items correctly, ignoring near-tie order."""
        items = [row["item_id"] for row in slate]
        expected_scores = scores[
            [self.column[item] for item in self.best(scores, n, excluded)]
        ]
        assert [row["slate_rank"] for row in slate] == list(
            range(1, len(expected_scores) + 1)
        )
        assert len(set(items) - set(excluded)) == len(items)
        np.testing.assert_allclose(
            scores[[self.column[item] for item in items]], expected_scores, atol=1e-8
        )
        np.testing.assert_allclose(
            [row["score"] for row in slate], expected_scores, atol=1e-6
        )

    def metrics(
        self,
        slates: Mapping[int, Sequence[int]],
        k: int,
        users: Iterable[int] | None = None,
    ) -> dict:
        """Return mean precision, recall, MAP, NDCG and diversity over ``users`` (default: all evaluated users)."""
        per_user = []
        for user in users or list(self.truth):
            top_k, truth = slates.get(user, [])[:k], self.truth[user]
            hit_ranks = [
                rank for rank, item in enumerate(top_k, start=1) if item in truth
            ]
            max_hits = min(len(truth), k)
            categories = [
                self.items[item]["category"] for item in top_k if item in self.items
            ]
            dissimilarities = [
                a != b for i, a in enumerate(categories) for b in categories[:i]
            ]
            per_user.append(
                (
                    len(hit_ranks) / k,
                    len(hit_ranks) / len(truth),
                    sum(hits / rank for hits, rank in enumerate(hit_ranks, start=1))
                    / max_hits,
                    sum(1 / math.log2(r + 1) for r in hit_ranks)
                    / sum(1 / math.log2(r + 2) for r in range(max_hits)),
                    sum(dissimilarities) / max(len(dissimilarities), 1),
                )
            )
        return dict(
            zip(
                ("precision", "recall", "map", "ndcg", "diversity"),
                np.mean(per_user, axis=0),
            )
        )

    def popularity_ndcg(self) -> float:
        return self.metrics(
            {
                user: self.best(self.popularity, 10, self.seen[user])
                for user in self.users
            },
            10,
        )["ndcg"]


def group_slates(table: pa.Table, key: str = "user_id") -> dict[int, list[dict]]:
    """Group rows by ``key``, ordered by slate rank."""
    slates = defaultdict(list)
    for row in table.sort_by("slate_rank").to_pylist():
        slates[row[key]].append(row)
    return dict(slates)


def get_items_by_user(table: pa.Table) -> dict[int, list[int]]:
    return {
        user: [row["item_id"] for row in slate]
        for user, slate in group_slates(table).items()
    }
